"""The operators applied to whole tables of a folder, each returning one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm import alignment, bpe, contamination, licenses, ngramjoin, pii, quality, repeats, secrets, tokencounts, warc, whitening
from logmill.llm.columns import count_kind, in_order, span_list
from logmill.plans.tables import table
from logmill.session import work_path

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document, with the strength of the best evidence."""
    found = licenses.scan_licenses(table(spark, folder, "documents"))
    labels = lambda *arrays: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(a, lambda x: x["label"]) for a in arrays]))), ",")
    best = F.array_max(F.transform("detections", lambda d: d["weight"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["start"])).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "detections").alias("labels"),
        F.coalesce(F.greatest(best, F.when(F.size("phrases") > 0, 0.8)), F.lit(0.0)).alias("score"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens by source, language and tokenizer.

    Totals estimated from text lengths are committed first, so that they can be used at once; the exact
    counts then arrive as revisions of those estimates.
    """
    docs, rollup = table(spark, folder, "documents"), work_path(spark, "token-totals")
    estimate = docs.select("source", "lang", F.lit(VOCABULARY).alias("tokenizer"), F.lit(1).cast("bigint").alias("n_docs"),
                           F.floor(F.coalesce(F.length("text"), F.lit(0)) / 4).alias("n_tokens"))
    tokencounts.commit(estimate, rollup, "estimate")
    exact = tokencounts.count_tokens(docs, vocabulary(), VOCABULARY)
    tokencounts.commit(tokencounts.revisions(estimate, exact), rollup, "exact")
    return tokencounts.totals(spark, rollup)


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, limits and verdict of every document."""
    found = quality.quality_verdicts(table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and the words that disclose it, as spans of every document."""
    found = pii.personal_spans(table(spark, folder, "documents"))
    return found.select("doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(in_order("base", "terms")).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, from a ledger of distinct contents."""
    found = secrets.secrets_by_path(table(spark, folder, "documents"), work_path(spark, "secret-ledger"), "documents")
    base = F.filter("_findings", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *[count_kind(F.col("_findings"), k).alias(f"n_{k}") for k in secrets.BASE_KINDS],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("_findings")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that occur in each document, and how many of its words they cover."""
    found = contamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), work_path(spark, "word-index"))
    exact = found.withColumns({"phrases": F.filter("matches", lambda m: m["kind"] == "phrase"), "near": F.filter("matches", lambda m: m["kind"] == "near")})
    items = lambda c: F.array_sort(F.array_distinct(F.transform(c, lambda m: m["item_id"])))
    hit = contamination.covered_words(F.col("phrases"))
    return exact.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items("phrases")).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items("phrases"), ","), 256).alias("items_sha256"), (F.size("phrases") > 0).alias("contaminated"),
                        F.size(items("near")).cast("bigint").alias("n_near_items"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back by its index entry."""
    out = work_path(spark, "archives")
    index = warc.write_archives(warc.with_first_copies(table(spark, folder, "pages")), out)
    return warc.read_records(index, out, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of documents before it, and the digest of the rest."""
    return repeats.remove_repeats(table(spark, folder, "documents")).drop("kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngramjoin.near_duplicates(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    return bpe.encode_documents(table(spark, folder, "documents"), vocabulary(), with_ids=False)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight strongest principal components, in standard deviations."""
    found = whitening.whiten(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        model = f.read()
    return alignment.alignment_strength(table(spark, folder, "documents"), vocabulary(), model)
