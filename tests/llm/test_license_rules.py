"""Every licence rule can be reached: its keyword stands in all texts that its pattern matches."""

from __future__ import annotations

import re
from itertools import product
from re import _constants as op
from re import _parser

import pytest

from logmill.llm import licenses


def matches(parsed):
    """Texts that a pattern matches: every choice of branches and optional parts, the shortest of each gap."""
    parts = []
    for kind, value in parsed:
        if kind is op.LITERAL:
            parts.append([chr(value)])
        elif kind is op.IN:
            parts.append([chr(c) for k, v in value for c in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))])
        elif kind is op.ANY:
            parts.append(["x"])
        elif kind is op.BRANCH:
            parts.append([t for branch in value[1] for t in matches(branch)])
        elif kind is op.SUBPATTERN:
            parts.append(list(matches(value[-1])))
        else:
            low, high, inner = value
            parts.append([t * n for n in sorted({low, min(high, low + 1)}) for t in matches(inner)])
    return ("".join(p) for p in product(*parts))


def test_keywords_stand_in_all_matches():
    lost = {}
    for rule in (r for rules in licenses.rules().values() for r in rules):
        pattern = rule.pattern.pattern.decode().removeprefix("(?<![^ ])(?:").removesuffix(")(?![^ ])")
        for text in matches(_parser.parse(pattern)):
            assert re.fullmatch(pattern, text)
            if rule.keyword.decode() not in text:
                lost[rule.label, rule.keyword.decode()] = text
    assert not lost


def test_keywords_are_filed_under_a_whole_word_of_all_matches():
    filed = {keyword: word for word, same in licenses.keywords().items() for keyword in same}
    assert filed.keys() == licenses.rules().keys()
    assert all(word or b" " not in keyword for keyword, word in filed.items())
    lost = {}
    for rule in (r for rules in licenses.rules().values() for r in rules):
        pattern = rule.pattern.pattern.decode().removeprefix("(?<![^ ])(?:").removesuffix(")(?![^ ])")
        for text in matches(_parser.parse(pattern)):
            if filed[rule.keyword] and filed[rule.keyword].decode() not in text.split():
                lost[rule.label, rule.keyword.decode()] = text
    assert not lost


def test_texts_without_words_or_licences(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n- "), (3, "plain words"), (None, "MIT License")], "doc_id long, text string")
    got = sorted((r.n_words, r.doc_id or 0, [d.label for d in r.detections]) for r in licenses.scan_licenses(docs).collect())
    assert got == [(0, 1, []), (0, 2, []), (0, 3, []), (2, 0, ["mit"]), (2, 3, [])]


@pytest.mark.parametrize("text, label, weight", [
    ("under the terms of the GNU General Public License version 2 as published by", "gpl-2", 0.95),
    ("To the extent possible under law, the author has waived all copyright and related rights", "cc0", 0.95),
    ("released under MIT license", "mit", 0.8), ("beerware license", "beerware", 0.6),
])
def test_common_notices(text, label, weight):
    assert (label, weight) in {(d[2], d[4]) for d in licenses.scan(text)[2]}
