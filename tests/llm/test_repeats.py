"""Repeated passages: how suffixes are picked, and how often the texts are read for them."""

from __future__ import annotations

import tracemalloc

import numpy as np

from logmill.llm import repeats


def test_each_text_is_read_once_for_its_spans(spark):
    """Dealing the suffixes to tasks needs no second scan of all texts."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    passage = " ".join(f"shared{i}" for i in range(12))
    docs = spark.createDataFrame([(i, f"own{i} {passage} tail{i * i}") for i in range(400)], "id long, text string")
    spans = repeats.repeated_spans(docs.mapInPandas(count, "id long, text string"))
    before = read.value
    found = spans.collect()
    assert read.value - before == 400
    assert {r.id for r in found} == set(range(1, 400))


def test_suffix_starts_depend_on_the_passage_alone():
    """Wherever a text is cut into stretches, the same bytes give the same starts."""
    data = np.random.default_rng(5).integers(97, 101, 3 * repeats.STRETCH + 20, dtype=np.uint8)
    whole = repeats.suffix_starts(data, np.array([0, len(data)]), 50)
    assert np.diff(whole).max() <= 35 and whole[0] <= 34 and whole[-1] >= len(data) - 50
    for a in (0, *(k * repeats.STRETCH - b for k in (1, 2, 3) for b in (700, 350, 1)), len(data) - 1000):
        part = data[a:a + 1000]
        starts = repeats.suffix_starts(part, np.array([0, len(part)]), 50) + a
        # Runs that leave the part are known to the whole text only.
        inner = lambda s: s[(s >= a + 34) & (s < a + len(part) - 50)].tolist()
        assert inner(starts) == inner(whole)


def test_picking_suffixes_takes_little_memory():
    data = np.random.default_rng(6).integers(97, 123, 4_000_000, dtype=np.uint8)
    tracemalloc.start()
    try:
        repeats.suffix_starts(data, np.array([0, len(data)]), 50)
        assert tracemalloc.get_traced_memory()[1] < 3 * len(data)
    finally:
        tracemalloc.stop()
