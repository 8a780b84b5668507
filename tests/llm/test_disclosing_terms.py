"""Words that give the owner of a phone number or an address away."""

from __future__ import annotations

from logmill.llm import pii

COMMON = "please ask for our friend by phone at any time today or later and leave a message there"
# Made-up names; the numbers are from ranges kept for fiction.
ONCE = f"{COMMON} please ask for Ottokar at +44 20 7946 0958 today or later"
TWICE = f"{COMMON} please ask for Mathilda at +44 20 7946 0123 today or later"


def marked(spark, texts):
    """Kind and word of the term spans of each text, among a hundred others with common words only."""
    rows = list(enumerate([*texts, *[COMMON] * 100]))
    found = pii.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: sorted((s.start, s.kind, rows[r.doc_id][1][s.start:s.end]) for s in r.terms) for r in found}
    assert not any(spans[i] for i in range(len(texts), len(rows)))
    return [[s[1:] for s in spans[i]] for i in range(len(texts))]


def test_entities_of_one_or_two_documents(spark):
    once, *twice = marked(spark, [ONCE, TWICE, TWICE + " again"])
    assert once == [("term", "Ottokar")]
    assert all(("term", "Mathilda") in t or ("drop", "Mathilda") in t for t in twice)


def test_every_occurrence_in_the_document(spark):
    far, edge = marked(spark, [f"Ottokar wrote. {COMMON} {COMMON} please ask at +44 20 7946 0958 today. {COMMON} {COMMON} ottokar",
                               "Mathilda +44 20 7946 0123"])
    assert far == [("term", "Ottokar"), ("term", "wrote"), ("term", "ottokar")]
    assert edge == [("term", "Mathilda")]
