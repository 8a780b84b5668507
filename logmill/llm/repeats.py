"""Removal of long repeated passages, found by sorting suffixes in range partitions.

A suffix array of a large corpus cannot be sorted in one place, and needs not be whole.  Suffixes start
only where a hash of their first bytes is the least for some stretch of text: any two equal passages of
the asked length then start a suffix at the same spot inside.  Suffixes whose surroundings occur in one
document alone are left out.  The others are range-partitioned by their first bytes with sampled
splitters, sorted, and compared with those that begin alike, also across batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.words import blocks, mix
from logmill.operators.planning import broadcast_if_small
from logmill.session import checkpoint_root

LEAD = 16
BASE = 0x9E3779B97F4A7C15 | 1
STRETCH = 1 << 15
BLOCK = 1_000_000


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins and the last ends."""
    texts = pa.compute.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _words(data: np.ndarray, at: int, n: int, step: int = 1) -> np.ndarray:
    """The ``n`` eight-byte numbers that begin at ``at`` and each ``step`` bytes on; they may overlap."""
    return np.ndarray(n, np.dtype("<u8"), data, at, (step,))


def _rows(x: np.ndarray) -> pa.Array:
    """The rows of a byte matrix as binary values."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(x.shape[1]), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())


def _chosen(data: np.ndarray, width: int) -> np.ndarray:
    """For each start in ``data``, whether its first bytes have the least hash in some run of ``width`` starts."""
    n = len(data) - LEAD + 1
    mixed = _words(data, 0, n) * np.uint64(BASE)
    mixed ^= mixed >> np.uint64(32)
    mixed += _words(data, 8, n)
    # Half of the hash is enough to choose by: starts that tie are all chosen.
    lead = (mix(mixed) >> np.uint64(32)).astype(np.uint32)
    # Least hash of each run, by doubling.
    runs, least, size = n - width + 1, lead, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:runs], least[width - size:width - size + runs])
    # A start is chosen if a run that contains it has it as its least.
    edge = np.zeros(width - 1, np.uint32)
    most, size = np.concatenate([edge, least, edge]), 1
    while 2 * size <= width:
        most = np.maximum(most[:-size], most[size:])
        size *= 2
    return lead <= np.maximum(most[:n], most[width - size:width - size + n])


def suffix_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Chosen suffix starts.

    Each passage of ``length`` bytes in one text contains the start, and first bytes, of a suffix that is
    chosen by the passage alone.  The bytes are worked on in stretches that fit a processor's cache.
    """
    if len(data) < length:
        return np.empty(0, np.int64)
    width, found = length - LEAD + 1, []
    for a in range(0, len(data) - LEAD + 1, STRETCH):
        # All runs that contain one of these starts.
        low = max(min(a - width + 1, len(data) - length), 0)
        found.append(np.flatnonzero(_chosen(data[low:a + STRETCH + length - 1], width)[a - low:a - low + STRETCH]) + a)
    starts = np.concatenate(found)
    ends = offsets[np.searchsorted(offsets, starts, "right")]
    return starts[starts + LEAD <= ends]


def surroundings(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the half passage after each start and of the one before it, and which of them lie in one text.

    A passage that contains a suffix start contains at least one of the two, so a suffix matters only if
    one of its halves recurs.  The first row of both results is for the half after.
    """
    half = (length - LEAD) // 2
    size = LEAD + half
    doc = np.searchsorted(offsets, starts, "right") - 1
    out = np.zeros((2, len(starts)), np.uint64)
    if len(starts):
        padded = np.concatenate([np.zeros(half, np.uint8), data, np.zeros(half + LEAD, np.uint8)])
        around = np.lib.stride_tricks.sliding_window_view(padded, size + half)[starts]
        for row, at in zip(out, (half, 0)):
            for k in (*range(0, size - 8, 8), size - 8):
                row ^= _words(around, at + k, len(starts), size + half)
                row *= np.uint64(BASE)
                row ^= row >> np.uint64(32)
    return mix(out), np.stack([starts + LEAD + half <= offsets[doc + 1], starts - half >= offsets[doc]])


def range_borders(docs: DataFrame, length: int, parts: int) -> np.ndarray:
    """First bytes of suffixes that part all suffixes into about ``parts`` ranges of like size.

    They come from the suffixes of some texts, so that the others need not be read twice.  They decide only
    which task compares which suffixes.
    """

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch, "text", BLOCK):
                data, offsets = _bytes(batch["text"].slice(a, b - a))
                starts = suffix_starts(data, offsets, length)
                if len(starts):
                    yield pa.RecordBatch.from_arrays([_rows(np.lib.stride_tricks.sliding_window_view(data, LEAD)[starts])], names=["lead"])

    some = docs.select("text").sample(min(1.0, 20 * parts / max(docs.count(), 1)), seed=1)
    rows = some.mapInArrow(leads, "lead binary").orderBy(F.rand(1)).limit(100 * parts).collect()
    found = np.sort(np.array([bytes(r["lead"]) for r in rows], f"S{LEAD}"))
    return np.unique(found[len(found) * np.arange(1, parts) // parts]) if len(found) else found


def recurring(docs: DataFrame, length: int, bits: int) -> np.ndarray:
    """A bitmap over hashes of half passages: set where one occurs in two documents or more.

    It has 2**``bits`` bits whatever the corpus.  A bit may also be set by chance, which only costs time.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = 1 << min(10, max(parts - 1, 1).bit_length())

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch, "text", BLOCK):
                data, offsets = _bytes(batch["text"].slice(a, b - a))
                starts = suffix_starts(data, offsets, length)
                halves, inside = surroundings(data, offsets, starts, length)
                lead, doc = halves[inside] >> np.uint64(17) << np.uint64(17), np.broadcast_to(np.searchsorted(offsets, starts, "right"), inside.shape)[inside]
                order = np.argsort(lead)
                lead, doc = lead[order], doc[order]
                new = np.ones(len(lead), bool)
                new[1:] = lead[1:] != lead[:-1]
                first = np.flatnonzero(new)
                # Of each hash 47 bits travel, and one that tells that two documents of this block have it.
                several = np.maximum.reduceat(doc, first) > np.minimum.reduceat(doc, first) if len(first) else new
                keys = lead[first] | several.astype(np.uint64) << np.uint64(16)
                cuts = np.searchsorted(keys, np.arange(1, slices, dtype=np.uint64) << np.uint64(64 - slices.bit_length() + 1))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(slices)), pa.array([k.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for k in np.split(keys, cuts)], pa.binary())], names=["slice", "keys"])

    def bitmap(key: tuple, g: pd.DataFrame) -> pd.DataFrame:
        sent = np.frombuffer(b"".join(g["keys"]), np.uint8).reshape(-1, 6)
        keys = np.sort(np.pad(sent, ((0, 0), (2, 0))).view(np.uint64).ravel())
        plain = keys >> np.uint64(17)
        shared = (keys >> np.uint64(16) & np.uint64(1)).astype(bool)
        shared[1:] |= plain[1:] == plain[:-1]
        size = (1 << bits) // slices
        out = np.zeros(size, np.uint8)
        out[(keys[shared] >> np.uint64(64 - bits)).astype(np.int64) - int(key[0]) * size] = 1
        return pd.DataFrame({"slice": [key[0]], "bits": [np.packbits(out).tobytes()]})

    rows = docs.select("text").mapInArrow(heads, "slice long, keys binary").groupBy("slice").applyInPandas(bitmap, "slice long, bits binary").collect()
    whole = {r["slice"]: r["bits"] for r in rows}
    return np.frombuffer(b"".join(whole.get(i, bytes((1 << bits) // slices // 8)) for i in range(slices)), np.uint8)


def repeated_spans(docs: DataFrame, length: int = 50, bits: int = 28) -> DataFrame:
    """``id, start, end`` (bytes) of stretches that a document with a smaller id holds too; they may overlap.

    ``docs`` has ``id`` and ``text``.  Every byte of a ``length``-byte string that also starts in a smaller
    document is in some stretch.
    """
    reach = length - LEAD
    marks = docs.sparkSession.sparkContext.broadcast(recurring(docs, length, bits))
    borders = range_borders(docs, length, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch, "text", BLOCK):
                data, offsets = _bytes(batch["text"].slice(a, b - a))
                starts = suffix_starts(data, offsets, length)
                halves, inside = surroundings(data, offsets, starts, length)
                bit = (halves >> np.uint64(64 - bits)).astype(np.int64)
                starts = starts[(((marks.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1) & inside).any(axis=0)]
                doc = np.searchsorted(offsets, starts, "right") - 1
                padded = np.concatenate([np.zeros(reach, np.uint8), data, np.zeros(length, np.uint8)])
                around = np.lib.stride_tricks.sliding_window_view(padded, reach + length)[starts]
                lead = np.ascontiguousarray(around[:, reach:reach + LEAD]).view(f"S{LEAD}").ravel()
                ids = np.asarray(batch["id"].slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [_rows(around[:, reach:]), _rows(around[:, :reach]), pa.array(ids[doc]), pa.array((starts - offsets[doc]).astype(np.int32)),
                     pa.array(np.minimum(offsets[doc + 1] - starts, length).astype(np.int32)),
                     pa.array(np.searchsorted(borders, lead, "right").astype(np.int32))], names=["suffix", "before", "id", "at", "left", "range"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            same = batch["suffix"][0].as_py()[:LEAD] == batch["suffix"][-1].as_py()[:LEAD] if len(batch) else True
            if same:  # its last group may have begun earlier and go on
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            last = rows["suffix"][-1].as_py()[:LEAD]
            n = len(rows)
            while n and rows["suffix"][n - 1].as_py()[:LEAD] == last:
                n -= 1
            yield _covered(rows.slice(0, n), length)
            held = rows.slice(n).to_batches()
        if held:
            yield _covered(pa.Table.from_batches(held), length)

    found = docs.select("id", "text").mapInArrow(suffixes, "suffix binary, before binary, id long, at int, left int, range int")
    sorted_ = found.repartitionById(len(borders) + 1, F.col("range")).sortWithinPartitions("suffix")
    return sorted_.mapInArrow(compare, "id long, start int, end int")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Binary values of one length as the rows of a byte matrix."""
    data = column.combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    return np.frombuffer(data.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(len(data), -1)


def _covered(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Stretches of sorted suffixes that a smaller document shares; all suffixes with the same first bytes are there."""
    reach, m = length - LEAD, len(rows)
    ids, at, left = (rows[c].to_numpy() for c in ("id", "at", "left"))
    low, high = np.full(m, length), np.full(m, -1)
    if m:
        # One row for each place, so that a step reads bytes that lie side by side.
        text = np.concatenate([_matrix(rows[c]).T for c in ("before", "suffix")])
        sums, top = np.zeros(m, np.uint64), np.uint64(pow(BASE, length, 2**64))
        # The hash of each window of ``length`` bytes follows from that of the window before.
        for k in range(length):
            sums = sums * np.uint64(BASE) + text[k]
        for j in range(reach + 1):
            if j:
                sums = sums * np.uint64(BASE) + text[j + length - 1] - text[j - 1] * top
            valid = np.flatnonzero((at - reach + j >= 0) & (left >= j + LEAD))
            if not len(valid):
                continue
            order = np.argsort(sums[valid])
            valid = valid[order]
            h, own = sums[valid], ids[valid]
            new = np.concatenate([[True], h[1:] != h[:-1]])
            least = np.minimum.reduceat(own, np.flatnonzero(new))[np.cumsum(new) - 1]
            hit = valid[least < own]
            low[hit], high[hit] = np.minimum(low[hit], j), j
    some = high >= 0
    start = (at - reach)[some]
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array((start + low[some]).astype(np.int32)), pa.array((start + high[some] + length).astype(np.int32))],
                                      names=["id", "start", "end"])


def _merged(spans: Column) -> Column:
    """Sorted stretches with those that touch made one: each opens where no earlier one reaches."""
    reach = F.array().cast("array<struct<start:int,end:int>>")

    def step(a: Column, s: Column) -> Column:
        last = F.try_element_at(a, F.lit(-1))
        joined = F.concat(F.slice(a, F.lit(1), F.greatest(F.size(a) - 1, F.lit(0))), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        return F.when(s["start"] <= last["end"], joined).otherwise(F.concat(a, F.array(s)))

    return F.aggregate(spans, reach, step)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept_sha256, kept``: one row per input row, ``kept`` the remaining bytes.

    The first document in order of id keeps a passage.  A null text counts as empty; a text without an id
    takes part in no comparison.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = repeated_spans(texts.where("id is not null"), length).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("s"))
    spans = found.select("id", _merged(F.col("s")).alias("s")).select("id", F.col("s.start").alias("starts"), F.col("s.end").alias("ends")).checkpoint()
    checked = broadcast_if_small(spans, 2_000_000) if (spans.agg(F.sum(F.size("starts"))).first()[0] or 0) < 5_000_000 else spans

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for key, text, starts, ends in zip(b["id"], b["text"], b["starts"], b["ends"]):
                data = np.frombuffer(text.encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if starts is not None:
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, ends, -1)
                gone = np.cumsum(depth)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append((key, len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0,
                             hashlib.sha256(kept).hexdigest(), kept))
            out = pd.DataFrame(rows, columns=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            yield out.astype({id_col: "Int64"})

    return texts.join(checked, "id", "left").mapInPandas(cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
