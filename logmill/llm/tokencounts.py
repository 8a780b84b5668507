"""Token totals by source, language and tokenizer version, kept current by signed changes.

Counting a corpus anew for every change is wasteful.  Instead each batch of changes carries signed
counts: an inserted document adds its tokens, a deleted one subtracts them, and a revised count is the
new number less the old.  Totals are sums, so batches may arrive in any order and be folded together.
A batch is stored under its name; committing it again replaces its own rows and changes nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.bpe import codec

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, vocabulary: str, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens`` of each document; a null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = codec(shared.value)
        for b in batches:
            yield pd.DataFrame({"source": b["source"], "lang": b["lang"], "n_tokens": [len(c.encode(t or "")) for t in b["text"]]})

    return (docs.select("source", "lang", F.col(text_col).alias("text")).mapInPandas(run, "source string, lang string, n_tokens long")
            .select("source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("bigint").alias("n_docs"), "n_tokens"))


def deletions(counted: DataFrame) -> DataFrame:
    """The changes that take counted documents out of the totals."""
    return counted.withColumns({"n_docs": -F.col("n_docs"), "n_tokens": -F.col("n_tokens")})


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that replace earlier counts by later ones."""
    return deletions(before).unionByName(after)


def commit(changes: DataFrame, rollup: str, batch: str) -> None:
    """Add one batch of signed changes to the rollup stored at ``rollup``.

    Changes are summed before they are written, so a batch holds one row per key however many documents
    it covers.  The same ``batch`` name overwrites itself, which makes retries safe.
    """
    sums = changes.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    sums.write.mode("overwrite").parquet(f"{rollup}/batch={batch}")


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current totals; keys whose documents are all gone have no row."""
    schema = "source string, lang string, tokenizer string, n_docs long, n_tokens long, batch string"
    return (spark.read.schema(schema).parquet(rollup).groupBy(*KEYS)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0 or n_tokens <> 0"))


def compact(spark: SparkSession, rollup: str, target: str) -> None:
    """Write the totals so far as the single batch ``base`` of a new rollup at ``target``."""
    commit(totals(spark, rollup), target, "base")
