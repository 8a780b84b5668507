"""Whitening of embeddings: Golub-Kahan-Lanczos bidiagonalisation of the centred vectors.

Each step multiplies the matrix C of centred rows by a short vector, takes the part of the result that is
new among the left vectors, and multiplies that by C transposed.  After a few dozen steps the singular
values and vectors of a small bidiagonal matrix give those of C, and so the principal components.

The rows never leave their tasks, and the covariance matrix is never formed.  A left vector has one entry
for each row, so it isn't stored either: it is C times a short vector that the driver keeps, and each task
works out its own part again.  Hence one pass over the rows serves both products and the inner products
with all earlier left vectors, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.session import work_path

EPS = np.finfo(float).eps
SCALE, SHIFT = 1024, 100_000


def pack(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``ids, width, x``: whole vectors as matrices of long integers, stored in the working folder.

    An entry c becomes ``floor(1024 * c) + 100000``, where c counts as at most 2**40 either way.  Vectors that
    are null or hold a null or non-finite entry are left out.  A shorter vector is filled up with entries of 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widest = max(1, *np.asarray(batch["vector"].value_lengths())) if len(batch) else 1
            for a in range(0, len(batch), max(1, 1_000_000 // int(widest))):
                part = batch.slice(a, max(1, 1_000_000 // int(widest)))
                sizes = np.asarray(part["vector"].value_lengths(), np.int64)
                entries = part["vector"].flatten().to_numpy(zero_copy_only=False).astype(float)
                row, finite = np.repeat(np.arange(len(sizes)), sizes), np.isfinite(entries)
                good = np.ones(len(sizes), bool)
                good[row[~finite]] = False
                x = np.full((len(sizes), sizes.max()), SHIFT, np.int64)
                x[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]] += np.floor(SCALE * np.clip(np.where(finite, entries, 0), -2.0**40, 2.0**40)).astype(np.int64)
                ids = part["id"].filter(pa.array(good))
                if len(ids):
                    lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                    yield pa.RecordBatch.from_arrays([lists, pa.array([x.shape[1]]), pa.array([x[good].tobytes()], pa.binary())], names=["ids", "width", "x"])

    path = work_path(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("vector is not null")
    rows.mapInArrow(run, f"ids array<{vectors.schema[id_col].dataType.simpleString()}>, width long, x binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def matrices(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and the matrix of each packed row, filled up to ``width`` columns."""
    for i, (own, data) in enumerate(zip(batch["width"].to_pylist(), batch["x"])):
        x = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, own) if own else np.empty((len(batch["ids"][i]), 0), np.int64)
        yield batch["ids"][i].values, np.pad(x, ((0, 0), (0, width - own)), constant_values=SHIFT) if own < width else x


def summed(packed: DataFrame, width: int, numbers: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all matrices of the array that ``numbers`` makes of each.

    A task returns one array.  With more than a hundred tasks, these are first added up in groups, so the
    driver receives at most as many as the square root of the number of tasks.
    """
    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for a in arrays:
            total = a if total is None else total + a
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.dtype.str]), pa.array([total.tobytes()], pa.binary())], names=["kind", "sums"])

    read = lambda batches: (np.frombuffer(s, k) for b in batches for k, s in zip(b["kind"].to_pylist(), b["sums"].to_pylist()))
    parts = packed.select("ids", "width", "x").mapInArrow(lambda batches: add(numbers(x) for b in batches for _, x in matrices(b, width)), "kind string, sums binary")
    tasks = packed.rdd.getNumPartitions()
    if tasks > 100:
        parts = parts.repartition(isqrt(tasks)).mapInArrow(lambda batches: add(read(batches)), "kind string, sums binary")
    return sum(read(parts.toArrow().to_batches()))


def _new_direction(v: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The part of ``v`` at right angles to all columns of ``known``; taken twice, since once leaves rounding errors."""
    for _ in range(2):
        v = v - known @ (known.T @ v)
    return v


def bidiagonalise(products: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]], width: int,
                  most: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """The ``most`` largest singular values of C, and their right vectors as columns, at right angles to ``known``.

    The last value tells whether the steps spanned the whole space, so that no value can be missing.

    ``products(w, left)`` gives, for u = C w, its squared length, its inner products with the columns of
    C ``left``, and C' u.  Steps go on until the bidiagonal matrix holds the wanted values to double
    precision, or spans the whole space.
    """
    random = np.random.default_rng(7)
    right, left, images = known, np.empty((width, 0)), np.empty((width, 0))
    alphas, betas, beta, largest = [], [], 0.0, 0.0
    fresh = lambda: (lambda v: v / np.linalg.norm(v))(_new_direction(random.standard_normal(width), right))
    v = fresh()
    while True:
        right = np.column_stack([right, v])
        w = v - beta * left[:, -1] if alphas else v
        square, inner, image = products(w, left)
        w, image = w - left @ inner, image - images @ inner
        alpha = np.sqrt(max(square - inner @ inner, 0.0))
        largest = max(largest, alpha, beta)
        if alpha <= width * EPS * largest:
            alpha, w, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            w, image = w / alpha, image / alpha
        left, images = np.column_stack([left, w]), np.column_stack([images, image])
        alphas.append(alpha)
        rest = _new_direction(image - alpha * v, right)
        beta = np.linalg.norm(rest)
        p, values, q = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        # Past half the space, going on to its end takes fewer passes than looking for repeated values afterwards.
        early = known.shape[1] > 0 or 2 * len(alphas) < width
        whole = right.shape[1] == width
        if whole or early and len(alphas) >= most and np.all(beta * np.abs(p[-1, :most]) <= EPS * values[0]):
            return values[:most], (right[:, known.shape[1]:] @ q.T)[:, :most], whole
        if beta <= width * EPS * largest:
            beta, v = 0.0, fresh()
        else:
            v = rest / beta
        betas.append(beta)


def components(packed: DataFrame, width: int, mean: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``most`` largest singular values of the centred rows, their right vectors and the sum of all squares."""
    squares = 0.0

    def products(w: np.ndarray, left: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        nonlocal squares

        def numbers(x: np.ndarray) -> np.ndarray:
            c = x - mean
            u = c @ w
            return np.concatenate([[np.einsum("ij,ij", c, c), u @ u], (c @ left).T @ u, c.T @ u])

        sums = summed(packed, width, numbers)
        squares = float(sums[0])
        return float(sums[1]), sums[2:2 + left.shape[1]], sums[2 + left.shape[1]:]

    values, vectors, whole = bidiagonalise(products, width, most, np.empty((width, 0)))
    # One start vector finds a repeated value only once.  What is left of C shows whether one is missing.
    while not whole and vectors.shape[1] < width and squares - values @ values > values[-1] ** 2:
        value, vector, _ = bidiagonalise(products, width, 1, vectors)
        if value[0] <= values[-1] * (1 + 1e-12):
            break
        order = np.argsort(-np.append(values, value), kind="stable")[:most]
        values, vectors = np.append(values, value)[order], np.column_stack([vectors, vector])[:, order]
    return values, vectors, squares


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 8) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``: a row per whole vector and component.

    Components are numbered from 1 by falling variance; there are ``most``, or as many as the vectors have
    entries.  ``n`` is the number of whole vectors and ``deviation`` the exact sum over the entries x of
    (n x - S) squared, S being the sum of x over all vectors; it is null beyond 38 digits.  ``whitened`` is the
    centred vector along the component in standard deviations, and null where all vectors agree along it.
    ``explained`` is the component's share of the variance (null if there is none).  ``identity_error`` is the
    largest absolute difference between the covariance of ``whitened`` and the identity, measured over all rows.

    Vectors that are null or hold a null or non-finite entry have no rows; equal vectors count each time.
    Without any whole vector, the result is empty.
    """
    spark = vectors.sparkSession
    packed = pack(vectors, id_col, vector_col)
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    found = packed.agg(F.max("width").alias("width"), F.sum(F.size("ids")).alias("n")).first()
    if not found.width:
        return spark.createDataFrame([], schema)
    width, n = found.width, found.n
    sums = summed(packed, width, lambda x: x.sum(axis=0))
    mean = sums / n
    values, axes, squares = components(packed, width, mean, min(most, width))
    # Below this, a value may come from rounding the mean alone.
    spread = values > width * EPS * max(values[0], np.sqrt(n) * np.abs(mean).max())
    scale = axes[:, spread] * (np.sqrt(n) / values[spread])

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scale
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    k = int(spread.sum())
    measured = summed(packed, width, moments) / n
    error = float(np.abs(measured[k:].reshape(k, k) - np.outer(measured[:k], measured[:k]) - np.eye(k)).max()) if k else None
    share = [float(v * v / squares) if squares else None for v in values]

    def deviations(x: np.ndarray) -> list[int | None]:
        """In Python's integers wherever 64 bits might not do."""
        reach = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
        d = n * x - sums if reach < 2**62 else n * x.astype(object) - sums.astype(object)
        if reach >= 2**62 or int(np.abs(d).max(initial=0)) ** 2 * width >= 2**63:
            d = d.astype(object)
        return [int(v) if v < 10**38 else None for v in (d * d).sum(axis=1)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in matrices(batch, width):
                y = np.full((len(x), len(values)), np.nan)
                y[:, :k] = (x - mean) @ scale
                each = np.repeat(np.arange(len(x)), len(values))
                exact = pa.array(deviations(x), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                     exact.take(pa.array(each)), pa.array(y.ravel(), from_pandas=True), pa.array(share * len(x), pa.float64()), pa.array([error] * len(each), pa.float64())],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return packed.mapInArrow(rows, schema)
