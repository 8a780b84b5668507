"""Benchmark decontamination with a positional inverted index over the training texts.

The index is built once and serves any number of benchmarks.  Documents are indexed in segments: for each
word of a segment, the places where it stands.  A benchmark passage is then looked up in every segment by
its rarest words: their places, shifted back by their offset in the passage, give the few positions where
the passage could begin, and the places of the other words confirm it.  The index finds exact phrases,
and near matches, where most of the passage's rarest words stand close together in any order.  Those are the
rarest of the whole index, so a near match does not depend on how documents are dealt into segments.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.columns import let
from logmill.llm.words import NOT_ALPHANUMERIC, blocks, hash_words

MATCH = "segment string, document int, item_id string, kind string, start int, end int"


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of ``docs`` to ``path`` and return it: one row per segment of about 4 MB of text.

    ``ids`` and ``n_words`` hold the segment's documents; ``terms`` its distinct word hashes in order,
    ``ends`` where each term's places end, and ``places`` the places themselves.  Documents are one place
    apart, so no phrase runs from one into the next.  A null text has no words.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"segment string, ids array<{kind}>, n_words array<int>, terms binary, ends binary, places binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch, text_col):
                words, bounds = hash_words(batch[text_col].slice(a, b - a), NOT_ALPHANUMERIC)
                sizes = np.diff(bounds)
                order = np.argsort(words, kind="stable")
                terms, first = np.unique(words[order], return_index=True)
                places = (np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes))[order].astype(np.int32)
                ends = np.append(first[1:], len(words)).astype(np.int32) if len(terms) else np.empty(0, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), pa.array([batch[id_col].slice(a, b - a).to_pylist()], pa.list_(batch[id_col].type)),
                     pa.array([sizes.astype(np.int32)], pa.list_(pa.int32())), *(pa.array([x.tobytes()]) for x in (terms, ends, places))],
                    names=["segment", "ids", "n_words", "terms", "ends", "places"])

    docs.select(id_col, text_col).mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Segment:
    """One segment's postings."""

    def __init__(self, terms: bytes, ends: bytes, places: bytes):
        self.terms, self.ends = np.frombuffer(terms, np.uint64), np.frombuffer(ends, np.int32)
        self.places = np.frombuffer(places, np.int32)

    def postings(self, words: np.ndarray) -> list[np.ndarray]:
        """The places of each word, in order; empty where the segment lacks it."""
        if not len(self.terms):
            return [self.places] * len(words)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[at] == words
        starts = np.where(at > 0, self.ends[at - 1], 0)
        return [self.places[s:e] if k else self.places[:0] for s, e, k in zip(starts, self.ends[at], known)]

    def phrases(self, places: list[np.ndarray], width: int) -> Iterator[tuple[int, int]]:
        """Maximal runs (first place, end) of at least ``width`` consecutive passage words."""
        n = len(places)
        sizes = np.array([len(p) for p in places])
        spans = np.lib.stride_tricks.sliding_window_view(sizes, width)
        rarest = np.unique((spans.argmin(axis=1) + np.arange(n - width + 1))[spans.min(axis=1) > 0])
        if not len(rarest):
            return
        begins = np.unique(np.concatenate([places[i].astype(np.int64) - i for i in rarest]))
        run = np.zeros(len(begins), np.int64)
        for i in range(n + 1):
            if i < n and len(places[i]):
                at = np.minimum(np.searchsorted(places[i], begins + i), len(places[i]) - 1)
                hit = places[i][at] == begins + i
            else:
                hit = np.zeros(len(begins), bool)
            for k in np.flatnonzero(~hit & (run >= width)):
                yield int(begins[k] + i - run[k]), int(begins[k] + i)
            run = np.where(hit, run + 1, 0)

    def near(self, places: list[np.ndarray], borders: np.ndarray, reach: int) -> Iterator[tuple[int, int]]:
        """Stretches (first place, end) of one document that hold most of some words within ``reach`` words of one of them.

        ``places`` are those of each word, rarest first; ``borders`` the first place of each document and the
        end of the last.
        """
        most = len(places) // 2 + 1
        found = set()
        # Most of the words cannot all lie among the last ones, so one of the first is always there.
        for k, own in enumerate(places[:len(places) - most + 1]):
            if sum(len(p) > 0 for p in places) < most or not len(own):
                continue
            base = own.astype(np.int64)
            document = np.searchsorted(borders, base, "right")
            low, high, n = base.copy(), base.copy(), np.ones(len(base), np.int64)
            for p in (p.astype(np.int64) for i, p in enumerate(places) if i != k and len(p)):
                at = np.searchsorted(p, base)
                sides = np.stack([p[np.maximum(at - 1, 0)], p[np.minimum(at, len(p) - 1)]])
                away = np.where(np.searchsorted(borders, sides, "right") == document, abs(sides - base), reach + 1)
                nearest, hit = np.where(away[0] <= away[1], *sides), away.min(axis=0) <= reach
                n += hit
                low, high = np.where(hit, np.minimum(low, nearest), low), np.where(hit, np.maximum(high, nearest), high)
            found.update(zip(low[n >= most].tolist(), (high[n >= most] + 1).tolist()))
        yield from sorted(found)


def rarest_words(index: DataFrame, items: list[tuple[str, np.ndarray]], terms: int) -> list[np.ndarray]:
    """Of each passage the ``terms`` distinct words with the fewest places in the whole index, rarest first.

    A passage with fewer distinct words has none.
    """
    wanted = np.unique(np.concatenate([words for _, words in items])) if items else np.empty(0, np.uint64)
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                known, own = np.frombuffer(row["terms"], np.uint64), np.diff(np.frombuffer(row["ends"], np.int32), prepend=0)
                _, at, of = np.intersect1d(shared.value, known, assume_unique=True, return_indices=True)
                total[at] += own[of]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    counts = np.zeros(len(wanted), np.int64)
    for word, n in index.select("terms", "ends").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    shared.unpersist()
    own = (np.unique(words) for _, words in items)
    return [w[np.argsort(counts[np.searchsorted(wanted, w)], kind="stable")[:terms]] if len(w) >= terms else w[:0] for w in own]


def search(index: DataFrame, items: list[tuple[str, np.ndarray]], width: int = 10, near_terms: int = 4, reach: int = 30) -> DataFrame:
    """Phrase and near matches of the passages ``items`` (id, word hashes) in every segment.

    A passage of fewer than ``width`` words matches as a whole.  Starts and ends count the document's
    words from 0, end exclusive.
    """
    rare = rarest_words(index, items, near_terms)
    shared = index.sparkSession.sparkContext.broadcast([(*item, few) for item, few in zip(items, rare)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part, found = Segment(row["terms"], row["ends"], row["places"]), []
                sizes = np.array(row["n_words"], np.int64)
                firsts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]) if len(sizes) else np.zeros(0, np.int64)
                borders = np.append(firsts, sizes.sum() + len(sizes))
                for item_id, words, few in shared.value:
                    places = part.postings(words)
                    for kind, hits in (("phrase", part.phrases(places, min(width, len(words)))), ("near", part.near(part.postings(few), borders, reach))):
                        for a, b in hits:
                            d = int(np.searchsorted(firsts, a, "right")) - 1
                            if b - firsts[d] <= sizes[d]:
                                found.append((row["segment"], d, item_id, kind, a - int(firsts[d]), b - int(firsts[d])))
                columns = list(zip(*found)) or [[]] * 6
                types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["segment", "document", "item_id", "kind", "start", "end"])

    return index.select("segment", "n_words", "terms", "ends", "places").mapInArrow(run, MATCH)


def passages(benchmark: DataFrame, block_chars: int = 50_000_000) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The benchmark's passages with at least one word, in blocks of about ``block_chars`` characters.

    A block goes to every task, so its size is bounded; a larger benchmark takes several searches.
    """
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n = int(total // block_chars) + 1
    for k in range(n):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        words, bounds = hash_words(pa.array([r.text for r in rows], pa.string()), NOT_ALPHANUMERIC)
        yield [(r.item_id, words[a:b]) for r, a, b in zip(rows, bounds[:-1], bounds[1:]) if b > a]


def contamination(docs: DataFrame, benchmark: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", width: int = 10) -> DataFrame:
    """``id, n_words, matches`` (item_id, kind, start, end): one row per input row, indexed at ``path``."""
    index = build_index(docs, path, id_col, text_col)
    found = reduce(DataFrame.union, [search(index, block, width) for block in passages(benchmark)])
    each = found.groupBy("segment", "document").agg(F.collect_set(F.struct("item_id", "kind", "start", "end")).alias("matches"))
    documents = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("document", "d")).select("segment", "document", "d.*")
    return documents.join(each, ["segment", "document"], "left").select(
        F.col("ids").alias(id_col), F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("matches", F.array().cast("array<struct<item_id:string,kind:string,start:int,end:int>>")).alias("matches"))


def covered_words(matches):
    """Number of words that lie in any of the matches."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    step = lambda a, m: F.struct(F.greatest(a["end"], m["end"]).alias("end"),
                                 (a["n"] + F.greatest(m["end"] - F.greatest(a["end"], m["start"]), F.lit(0))).alias("n"))
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["end"])))
    return let(spans, lambda s: F.aggregate(s, zero, step)["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents without any benchmark phrase; documents that share an id stay or go together."""
    hit = contamination(docs, benchmark, path, id_col).where(F.exists("matches", lambda m: m["kind"] == "phrase"))
    return docs.join(hit.select(id_col).distinct(), id_col, "left_anti").select(*docs.columns)
