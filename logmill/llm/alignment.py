"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Both tokenizers encode the whole text.  Most of their tokens start words, and nearly every word occurs many
times.  So each text is split before tokens that begin with a space, wherever the tokens of both sides end
at the same byte there, and each window between two such places is aligned by its token ids: equal ids give
equal alignments, which are looked up instead of being worked out again.

Two tokens are linked if they end at the same byte.  Then the bytes of one end with those of the other, and
so there are at most as many linked pairs of ids as the two vocabularies have bytes, however large the
corpus is.  The table of pairs is therefore small enough for every task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.bpe import codec
from logmill.llm.ngramjoin import saved
from logmill.llm.words import blocks


#: Ids as stored; both vocabularies must have at most 65,536.
ID = np.uint16


def without_special(vocabulary: str) -> str:
    """The vocabulary file's text without special tokens, so that their names in a text are ordinary text."""
    return json.dumps(json.loads(vocabulary) | {"added_tokens": []})


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + size - 1`` of each range, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Aligner:
    """Both tokenizers, their tokens' bytes, and the windows aligned so far.

    ``known`` holds up to about ``most`` windows by their token ids.  Each has the text of its groups and the ids
    that it links, A and B in turn, as bytes.
    """

    def __init__(self, vocabulary: str, model: bytes, most: int = 200_000):
        self.a, self.b = codec(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
        ranks = self.a.bpe._mergeable_ranks
        bytes_a = [b""] * (max(ranks.values()) + 1)
        if max(len(bytes_a), self.b.get_piece_size()) > np.iinfo(ID).max + 1:
            raise ValueError("a vocabulary has more ids than can be stored")
        for token, i in ranks.items():
            bytes_a[i] = token
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_b = [piece(i) for i in range(self.b.get_piece_size())]
        self.sizes = [np.array([len(t) for t in table]) for table in (bytes_a, self.bytes_b)]
        self.spaced = [np.array([t.startswith(b" ") for t in table]) for table in (bytes_a, self.bytes_b)]
        # Each id in decimal with room for a separator, and how many characters that takes.
        numbers = [f"{i}," for i in range(max(map(len, self.sizes)))]
        self.digits = np.array(numbers, "S6").view(np.uint8).reshape(-1, 6)
        self.n_digits = np.array([len(x) for x in numbers])
        self.known, self.most = {}, most

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text by both tokenizers; none where the text is empty or the bytes of either side's tokens differ from it.

        A has a token for every byte and changes none, so only B's can differ.
        """
        out, none = [], (np.empty(0, ID),) * 2
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = text and b"".join(map(self.bytes_b.__getitem__, b)) == f" {text}".encode()
            out.append((self.a.encode(f" {text}").astype(ID), np.array(b, ID)) if whole else none)
        return out

    def align(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[bytes, bytes]]:
        """Groups and links of each text's tokens; the texts are cut into windows all at once."""
        texts = [p for p in pairs if len(p[0])]
        if texts:
            sides = [np.concatenate(x) for x in zip(*texts)]
            last = [np.cumsum([len(x) for x in ids]) for ids in zip(*texts)]
            cuts = self._anchors(sides, last)
            found = self._windows(sides, cuts)
            stops = iter((np.searchsorted(cuts[0], last[0]) + 1).tolist())
        at = 0
        for a, _ in pairs:
            if not len(a):
                yield b"", b""
                continue
            to = next(stops)
            groups, links = zip(*found[at:to])
            yield b"".join(groups)[:-1], b"".join(links)
            at = to

    def _anchors(self, sides: list[np.ndarray], last: list[np.ndarray]) -> list[np.ndarray]:
        """How many tokens of each side lie before each anchor: a shared end before a space on both sides, or a text's end."""
        counts, ends = [], []
        for ids, sizes, spaced, texts in zip(sides, self.sizes, self.spaced, last):
            stop = np.append(spaced[ids[1:]], True)
            stop[texts - 1] = True
            counts.append(np.flatnonzero(stop) + 1)
            ends.append(np.cumsum(sizes[ids])[stop])
        _, *shared = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        return [c[i] for c, i in zip(counts, shared)]

    def _windows(self, sides: list[np.ndarray], cuts: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """The alignment of each window; windows with the same ids are aligned once and remembered."""
        n = [np.diff(c, prepend=0) for c in cuts]
        starts = [c - k for c, k in zip(cuts, n)]
        # A window's key: the number of A's ids as two short numbers, A's ids, B's ids.
        size = n[0] + n[1] + 2
        to = np.cumsum(size)
        keys = np.empty(size.sum(), ID)
        keys[to - size], keys[to - size + 1] = n[0] & 0xFFFF, n[0] >> 16
        keys[_ranges(to - size + 2, n[0])], keys[_ranges(to - n[1], n[1])] = sides
        raw, to = keys.tobytes(), (2 * to).tolist()
        keys = [raw[x:y] for x, y in zip([0, *to], to)]
        fresh = {k: i for i, k in enumerate(keys) if k not in self.known}
        if fresh:
            new = np.fromiter(fresh.values(), np.int64, len(fresh))
            self.known.update(zip(fresh, self._aligned(*[(ids[_ranges(s[new], k[new])], k[new]) for ids, s, k in zip(sides, starts, n)])))
        found = list(map(self.known.__getitem__, keys))
        if len(self.known) > self.most:
            self.known.clear()
        for k in fresh:
            if len(k) > 200:
                self.known.pop(k, None)
        return found

    def _aligned(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> list[tuple[bytes, bytes]]:
        """Groups and links of windows, given as the ids of all and their number in each, for both sides."""
        (ids_a, n_a), (ids_b, n_b) = a, b
        _, end_a, end_b = np.intersect1d(np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b]), assume_unique=True, return_indices=True)
        group_a, group_b = np.searchsorted(end_a, np.arange(len(ids_a))), np.searchsorted(end_b, np.arange(len(ids_b)))
        # The ids in the order of the text: a group's ids of A, then those of B.
        place_a = np.arange(len(ids_a)) + np.append(0, end_b + 1)[group_a]
        place_b = np.arange(len(ids_b)) + (end_a + 1)[group_b]
        ids = np.empty(len(ids_a) + len(ids_b), ID)
        ids[place_a], ids[place_b] = ids_a, ids_b
        length, text = self.n_digits[ids], self.digits[ids]
        for places, mark in ((place_a[end_a], b"|"), (place_b[end_b], b";")):
            text[places, length[places] - 1] = ord(mark)
        text = text[np.arange(6) < length[:, None]].tobytes()
        windows_a = np.cumsum(n_a)
        to = np.cumsum(length)[windows_a + np.cumsum(n_b) - 1].tolist()
        links = np.column_stack([ids_a[end_a], ids_b[end_b]]).tobytes()
        linked = (4 * (np.searchsorted(end_a, windows_a - 1) + 1)).tolist()
        return [(text[w:x], links[y:z]) for w, x, y, z in zip([0, *to], to, [0, *linked], linked)]


@lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """One for each worker process."""
    return Aligner(vocabulary, model)


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = False) -> DataFrame:
    """``id, n_a, n_b, n_links, groups_sha256, links`` and, if asked, ``groups``: one row per input row.

    Tokenizer A is the byte-level ``vocabulary``, B the sentencepiece ``model``; A sees the text behind a space,
    which B adds itself.  ``groups`` lists the ids between shared ends as ``a1,a2|b1;a3|b2``.  Special tokens' names
    are ordinary text.  ``links`` holds the linked ids, A and B in turn.  Texts that are null or empty, or whose
    tokens don't give back their bytes on both sides, have no tokens and an empty digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast((without_special(vocabulary), model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*shared.value)
        for batch in batches:
            for a, b in blocks(batch, "text", 1_000_000):
                pairs = both.tokens(batch["text"].slice(a, b - a).to_pylist())
                groups, links = zip(*both.align(pairs))
                columns = [pa.array([len(p[k]) for p in pairs], pa.int64()) for k in (0, 1)]
                columns.append(pa.array([len(x) // 4 for x in links], pa.int64()))
                columns.append(pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups], pa.string()))
                columns.append(pa.array(links, pa.binary()))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(a, b - a), *columns, *[pa.array([g.decode() for g in groups])] * with_groups], names=names)

    names = ["id", "n_a", "n_b", "n_links", "groups_sha256", "links"] + ["groups"] * with_groups
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_links long, groups_sha256 string, links binary" + ", groups string" * with_groups
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def link_table(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair of ids in order, A's id in the low half of the number, and how many links hold it."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.uint32), np.empty(0)
        for batch in batches:
            found, n = np.unique(_pairs(batch), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts.astype(np.int64))], names=["pair", "n"])

    table = aligned.select("links").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, n = (table[c].to_numpy() for c in ("pair", "n"))
    order = np.argsort(pairs)
    return pairs[order].astype(np.uint32), n[order]


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """All links of a batch, each as one number."""
    return np.frombuffer(b"".join(batch["links"].to_pylist()), "<u4")


def alignment_strength(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: how usual each text's links are.

    A pair of ids counts once for each link that holds it anywhere in the corpus.  ``n_best`` is the number of the
    text's links whose count is the highest of their B id, and ``count_sum`` the sum of their counts.  Each group
    ends in one link.  Texts without tokens (see ``align_tokens``) have zeros.
    """
    aligned = align_tokens(docs, vocabulary, model, id_col, text_col).transform(saved)
    pairs, counts = link_table(aligned)
    highest = np.zeros(np.iinfo(ID).max + 1, np.int64)
    np.maximum.at(highest, pairs >> 16, counts)
    shared = docs.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[pairs >> 16]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            at = np.searchsorted(pairs, _pairs(batch))
            ends = np.cumsum(np.asarray(batch["n_links"]))
            sums = [np.diff(np.append(0, np.append(0, np.cumsum(v[at]))[ends])) for v in (best.astype(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in (id_col, "n_a", "n_b", "n_links", "n_links")], *map(pa.array, sums), batch["groups_sha256"]], names=names)

    names = [id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = docs.schema[id_col].dataType.simpleString()
    return aligned.mapInArrow(run, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
