"""Byte-pair encoding of whole texts, long unsplit stretches by tree concatenation.

A tokenizer cuts a text at word boundaries and merges bytes inside each piece.  A piece without any
boundary (a base64 blob, a line of a million letters) would be one long merge.  Here it is cut into
leaves that are encoded in parallel, and neighbours are joined pairwise: a window of tokens around the
join is encoded anew and grows until its first token equals the left side's and its last token the right
side's.  Merging is local (a token sequence is the encoding of its text if each two neighbours are the
encoding of theirs), so such agreement makes the result exact.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

#: How byte-level vocabularies cut a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder of one vocabulary file (JSON, byte-level BPE)."""

    def __init__(self, vocabulary: str, leaf: int = 4096):
        spec = json.loads(vocabulary)
        alphabet, special = _byte_alphabet(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.special, self.leaf = special, leaf
        self.long = re.compile(rf"\S{{{leaf},}}|\s{{{leaf},}}")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text; the strings of special tokens become those tokens."""
        if not self.long.search(text):
            return np.asarray(self.bpe.encode_to_numpy(text, allowed_special="all"), dtype=np.uint32)
        parts, at = [], 0
        for start, end, after_space in self._long_pieces(text):
            # The last white-space character before a word is a piece of its own, which the text before the word does not show.
            for part in (text[at:start - after_space], text[start - after_space:start]):
                parts.append(self.bpe.encode_to_numpy(part, allowed_special="all"))
            parts.append(self.encode_piece(text[start:end]))
            at = end
        parts.append(self.bpe.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts).astype(np.uint32)

    def _long_pieces(self, text: str) -> Iterator[tuple[int, int, bool]]:
        """Start and end of each piece that the vocabulary's own cutting leaves longer than a leaf.

        The third value tells whether the piece begins with a non-space right after white space.
        """
        import regex

        names, after_space = "|".join(map(re.escape, self.special)), regex.compile(r"(?<=\s)(?=\S)")
        at = 0
        for part in re.split(f"({names})", text) if names else [text]:
            if part not in self.special:
                yield from ((at + m.start(), at + m.end(), bool(after_space.match(part, m.start())))
                            for m in regex.finditer(PIECES, part) if m.end() - m.start() > self.leaf)
            at += len(part)

    def encode_piece(self, piece: str) -> np.ndarray:
        """Tokens of one unsplit piece: leaves in parallel, then joins level by level."""
        raw = piece.encode()
        leaves = [raw[i:i + self.leaf] for i in range(0, len(raw), self.leaf)]
        with ThreadPoolExecutor(2) as pool:
            level = list(pool.map(self._merge, leaves))
            while len(level) > 1:
                pairs = [level[i:i + 2] for i in range(0, len(level), 2)]
                level = list(pool.map(lambda p: self.join(*p) if len(p) > 1 else p[0], pairs))
        return np.array(level[0], dtype=np.uint32)

    def _merge(self, raw: bytes) -> list[int]:
        return self.bpe._encode_single_piece(raw)

    def join(self, left: list[int], right: list[int], reach: int = 8) -> list[int]:
        """Encoding of the joined texts of two encodings."""
        while True:
            a, b = left[-reach:], right[:reach]
            window = self._merge(self.bpe.decode_bytes(a + b))
            left_agrees = reach >= len(left) or window[0] == a[0]
            if left_agrees and (reach >= len(right) or window[-1] == b[-1]):
                return left[:-reach] + window + right[reach:]
            reach *= 2

    def decode(self, ids: np.ndarray) -> str:
        return self.bpe.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """One codec per worker process and vocabulary."""
    return Codec(vocabulary)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read where the job starts and sent to the tasks with the function."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256`` and, if asked, ``ids``: one row per input row.

    Ids are hashed as little-endian unsigned 32-bit integers, the decoded text in UTF-8.  A null text is
    encoded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = codec(shared.value)
        for batch in batches:
            rows = []
            for key, text in zip(batch[id_col], batch[text_col]):
                ids = c.encode(text or "")
                row = (key, len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                       hashlib.sha256(c.decode(ids).encode()).hexdigest())
                rows.append((*row, ids.astype(np.int32)) if with_ids else row)
            yield pd.DataFrame(rows, columns=columns)

    columns = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(id_col, text_col).mapInPandas(run, schema)
