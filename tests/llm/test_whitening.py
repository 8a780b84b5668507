"""Whitened vectors against an eigendecomposition of the whole covariance matrix."""

from __future__ import annotations

import os

import numpy as np
import pytest

from logmill.llm import queries, whitening


def plain(rows, most=8):
    """``{(id, component): (n, deviation, whitened)}`` and the explained shares, from the full covariance."""
    kept = [(k, v) for k, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    width = max(len(v) for _, v in kept)
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in [*v, *[0] * (width - len(v))]] for _, v in kept])
    c = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(c.T @ c / len(x))
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    deviation = ((len(x) * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        return [k for k, _ in kept], len(x), deviation, c @ axes / np.sqrt(values), values / np.trace(c.T @ c / len(x))


def check(df, rows, components):
    got = {}
    for r in df.collect():
        got.setdefault(r[0], []).append(r)
    ids, n, deviation, whitened, share = plain(rows)
    assert got.keys() == set(ids) and all([r.component for r in sorted(v, key=lambda r: r.component)] == list(range(1, components + 1)) for v in got.values())
    values = np.array([[r.whitened for r in sorted(got[k], key=lambda r: r.component)] for k in ids], float)
    assert [(got[k][0].n, int(got[k][0].deviation)) for k in ids] == [(n, d) for d in deviation]
    signs = np.sign((values * whitened).sum(axis=0))
    assert np.abs(values * signs - whitened).max() < 1e-9
    assert np.allclose([r.explained for r in sorted(got[ids[0]], key=lambda r: r.component)], share[:components], rtol=1e-9)
    assert all(r.identity_error < 1e-9 for v in got.values() for r in v)


def test_sample_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    check(queries.whitened_embeddings(spark, folder), rows, 8)


def test_odd_rows(spark):
    random = np.random.default_rng(3)
    rows = [(i, [float(c) for c in random.normal(0, 1 + np.arange(5))]) for i in range(60)]
    rows += [(60, None), (61, [1.0, None, 0.0, 0.0, 0.0]), (62, [float("nan")] * 5), (63, [0.0, float("inf"), 0.0, 0.0, 0.0]), (64, [0.5, 0.5]), (65, []), (66, rows[0][1]), (67, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as x", "1 as width", "2 as ids").repartition(3)
    check(whitening.whiten(df), rows, 5)


def test_huge_entries_are_exact(spark):
    rows = [(i, [1e9 * i, 1e9 * (i % 3)]) for i in range(50)]
    check(whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), rows, 2)


def test_repeated_singular_values(spark):
    """Twelve equally strong directions among forty: one start vector alone sees a repeated value once."""
    scale = [3.0] * 12 + [1.0] * 28
    rows = [(2 * i + s, [(1 - 2 * s) * scale[i] if j == i else 0.0 for j in range(40)]) for i in range(40) for s in (0, 1)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert np.allclose(got.explained, 9 / (12 * 9 + 28), rtol=1e-9) and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [None])]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_equal_vectors_have_no_components_to_measure(spark):
    got = whitening.whiten(spark.createDataFrame([(i, [0.3, 0.7]) for i in range(5)], "vec_id long, embedding array<float>")).collect()
    assert {(r.component, r.deviation, r.whitened, r.explained) for r in got} == {(1, 0, None, None), (2, 0, None, None)}
