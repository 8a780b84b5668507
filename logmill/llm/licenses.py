"""Licence scan: ordered signature rules with keyword gates and suppression of contained detections.

A text is reduced to lower-case words joined by single spaces.  A rule's pattern is tried only if the
text contains its keyword, and a keyword of several words is searched for only if one of them is among
the text's words, so most texts cost a few plain searches.  Where detections overlap, the rule
that stands earlier wins: a detection that lies inside one of higher or equal priority is suppressed.
The three exact phrases are reported apart, every place of them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from logmill.llm.license_rules import GROUPS

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Upper-case letters to lower case, every other ASCII character but letters and digits to a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Rule(NamedTuple):
    priority: int
    label: str
    group: str
    weight: float
    keyword: bytes
    pattern: re.Pattern


@lru_cache(maxsize=1)
def rules() -> dict[bytes, list[Rule]]:
    """All rules by keyword; a rule's priority is its place in the list, 0 first."""
    out: dict[bytes, list[Rule]] = {}
    n = 0
    for group, lines, weight in GROUPS:
        for line in lines.strip().splitlines():
            label, keyword, pattern = (x.strip() for x in line.split(" | "))
            whole = re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")
            out.setdefault(keyword.encode(), []).append(Rule(n, label, group, weight, keyword.encode(), whole))
            n += 1
    return out


@lru_cache(maxsize=1)
def keywords() -> dict[bytes, list[bytes]]:
    """All keywords by a word that stands whole in each text with a match: the longest but for the last, which may go on.

    Those of a single word stand under the empty word.
    """
    out: dict[bytes, list[bytes]] = {b"": []}
    for keyword in rules():
        out.setdefault(max(keyword.split()[:-1], key=len, default=b""), []).append(keyword)
    return out


def scan(text: str) -> tuple[int, list[tuple[int, int, str]], list[tuple[int, int, str, str, float]]]:
    """Number of words, phrase places ``(start, end, label)`` and detections ``(start, end, label, group, weight)``.

    Starts and ends count words from 0, end exclusive.
    """
    words = text.encode().translate(FOLD).split()
    flat = b" ".join(words)
    likely = (keyword for word in {b""} | (keywords().keys() & words) for keyword in keywords()[word] if keyword in flat)
    found = sorted((m.start(), m.end(), r.priority, r) for keyword in likely for r in rules()[keyword] for m in r.pattern.finditer(flat))
    phrases = []
    for phrase, label in PHRASES.items():
        if phrase.encode() in flat:
            whole = re.compile(rb"(?<![^ ])(?=" + phrase.encode() + rb"(?![^ ]))")
            phrases += [(m.start(), m.start() + len(phrase), label) for m in whole.finditer(flat)]
    if not found and not phrases:
        return len(words), [], []
    starts = [0]
    for w in words[:-1]:
        starts.append(starts[-1] + len(w) + 1)
    word = lambda at: bisect_right(starts, at) - 1
    kept = [(word(a), word(b - 1) + 1, r.label, r.group, r.weight) for a, b, r in _outermost(found)]
    return len(words), sorted((word(a), word(b - 1) + 1, label) for a, b, label in phrases), kept


def _outermost(found: list[tuple[int, int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """The detections that lie inside none of higher priority, by start."""
    kept: list[tuple[int, int, int, Rule]] = []
    for _, same in groupby(sorted(found, key=lambda x: (x[2], x[0])), key=lambda x: x[2]):
        kept.sort(key=lambda x: x[0])
        starts, reach = [x[0] for x in kept], list(accumulate((x[1] for x in kept), max))
        kept += [x for x in same if not (k := bisect_right(starts, x[0])) or reach[k - 1] < x[1]]
    return [(a, b, r) for a, b, _, r in sorted(kept, key=lambda x: x[:3])]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, phrases, detections``: one row per input row; a null text counts as empty."""
    place = "start: long, end: long, label: string"
    schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, "
              f"phrases array<struct<{place}>>, detections array<struct<{place}, rule_group: string, weight: double>>")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [scan(t or "") for t in b[text_col]]
            yield pd.DataFrame({id_col: b[id_col], "n_words": [f[0] for f in found],
                                "phrases": [[dict(zip(("start", "end", "label"), p)) for p in f[1]] for f in found],
                                "detections": [[dict(zip(("start", "end", "label", "rule_group", "weight"), d)) for d in f[2]] for f in found]})

    return docs.select(id_col, text_col).mapInPandas(run, schema)
