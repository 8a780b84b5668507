"""Near matches of benchmark passages: one changed word, and no influence of how documents are dealt out."""

from __future__ import annotations

import pytest

from logmill.llm import contamination

# Made-up passage and documents.
PASSAGE = "the grey heron Ottilie waits beside a frozen canal until the lamplighter brings her bread"
FILLER = "the a her until beside waits and so on " * 5
TEXTS = {
    "renamed": FILLER + PASSAGE.replace("Ottilie", "Mathilda") + " " + FILLER,
    "unrelated": FILLER * 3,
    "begins it": FILLER + "grey heron Ottilie",
    "ends it": "waits beside a frozen canal lamplighter " + FILLER,
}


@pytest.mark.parametrize("parts", [1, 4])
def test_near_match_survives_a_changed_name(spark, tmp_path, parts):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id string, text string").coalesce(1)
    docs = docs.repartition(parts, "doc_id") if parts > 1 else docs
    benchmark = spark.createDataFrame([("p", PASSAGE)], "item_id string, text string")
    got = {r.doc_id: {m.kind for m in r.matches} for r in contamination.contamination(docs, benchmark, str(tmp_path / "index"), width=14).collect()}
    assert got == {"renamed": {"near"}, "unrelated": set(), "begins it": set(), "ends it": set()}
