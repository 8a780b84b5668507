"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The texts of a batch lie end to end in one byte array; word borders, hashes and windows of words are then
a few array operations, with no Python object per word.  Two words with the same hash are taken as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

_RANDOM = np.random.default_rng(20_011)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64, kept between calls."""
    if base not in _powers or len(_powers[base]) < n:
        p = np.full(max(n, 1), base, dtype=np.uint64)
        p[0] = 1
        _powers[base] = np.multiply.accumulate(p)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch | dict[str, pa.Array], column: str, most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch with about ``most`` bytes of text each; a longer text stands alone."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0))
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if total and total + n > most:
            yield start, i
            start, total = i, 0
        total += int(n)
    if start < len(sizes):
        yield start, len(sizes)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words up to each text (length + 1).

    Letters A to Z count as lower case; a word is a run of bytes outside ``separators``.  A null has none.
    About a million bytes are worked on at a time, since that takes some fifty times their memory.
    """
    texts = pa.compute.fill_null(texts, "").cast(pa.large_string())
    parts = [_hashed(texts.slice(a, b - a), separators) for a, b in blocks({"text": texts}, "text", 1_000_000)]
    before = np.cumsum([0, *[len(words) for words, _ in parts]])
    counts = [bounds[1:] + n for (_, bounds), n in zip(parts, before)]
    return np.concatenate([np.empty(0, np.uint64), *[words for words, _ in parts]]), np.concatenate([np.zeros(1, np.int64), *counts])


def _hashed(texts: pa.LargeStringArray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``hash_words`` of texts that are few enough to be worked on at once."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    fold = np.arange(256)
    fold[65:91] += 32
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    word = inside[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    borders = offsets[1:-1][offsets[1:-1] < len(data)]
    first[borders] = word[borders]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[fold][data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive words; of all words at once where there are fewer."""
    if len(words) <= n:
        n = max(len(words), 1)
    total = np.zeros(max(len(words) - n + 1, 0) if len(words) else 0, np.uint64)
    for i in range(n if len(words) else 0):
        total = total * np.uint64(_BASE) + words[i:i + len(total)]
    return mix(total + np.uint64(n))
