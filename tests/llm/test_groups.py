"""Large groups of near copies, cut into small blocks, against plain union of all linked pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from logmill.llm import ngramjoin


@pytest.mark.parametrize("block", [4, 9, 1000])
def test_blocks_find_every_link(spark, block):
    rng = np.random.default_rng(block)
    base = rng.integers(0, 2**62, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(60) > 0.13], rng.integers(0, 2**62, 4, dtype=np.uint64)])) for _ in range(60)]
    linked = ngramjoin.similar_pairs(sets, 75)
    want = list(range(60))
    for _ in want:
        want = [min(want[j] for j in np.flatnonzero(linked[i])) for i in range(60)]
    rows = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "set long, shingles binary")
    got = {r.node: r.component for r in ngramjoin.link_groups(rows, rows.selectExpr("set", "7L as group"), 75, block=block, hubs=2).collect()}
    assert [got.get(i, i) for i in range(60)] == want
    assert 1 < len(set(want)) < 60


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (31, 30)]
    got = {r.node: r.component for r in ngramjoin.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} | {200: 200, 30: 30, 31: 30}


def test_stars_lead_to_the_smallest_node():
    nodes, least = ngramjoin.stars(np.array([5, 4, 9, 7, 20]), np.array([4, 3, 7, 9, 20]))
    assert dict(zip(nodes.tolist(), least.tolist())) == {3: 3, 4: 3, 5: 3, 7: 7, 9: 7, 20: 20}


@pytest.mark.parametrize("paired", [False, True])
def test_meetings_have_one_row_for_each_set_and_slice(spark, paired):
    # A chain of sets: each shares one shingle with the next, and neighbouring shingles lie in different slices.
    shingles = np.arange(1, 42, dtype=np.uint64) * np.uint64(2) | np.arange(41, dtype=np.uint64) % np.uint64(2) << np.uint64(32)
    rows = spark.createDataFrame([(i, bytearray(shingles[i:i + 2].tobytes())) for i in range(40)], "set long, shingles binary").repartition(3)

    def first(batch):
        return [(k, np.frombuffer(s, np.uint64)) for k, s in zip(batch["set"].to_pylist(), batch["shingles"].to_pylist())]

    met = ngramjoin.meetings(rows, first, 1, paired).collect()
    assert sorted(r.a for r in met) == list(range(40))
    if paired:
        assert {r.b for r in met} == {0}
    else:
        assert all(r.a == r.b and r.n >= (1 if r.a in (0, 39) else 2) for r in met)
    met = ngramjoin.meetings(rows, first, 2, paired).collect()
    assert max(Counter(r.a for r in met).values()) <= 2
