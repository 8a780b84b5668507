"""Word counts and token histograms over tables of text lines.

Counting is ``explode`` then ``groupBy().count()``: each map task pre-aggregates its tokens, so a word
that makes up a third of the corpus sends one partial count per task through the shuffle, not one row
per occurrence.  :func:`salted_word_count` additionally spreads each word over ``salts`` reducers for
the first stage, for skew that outlives partial aggregation (for example very many distinct words in
few partitions alongside a few dominant ones).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions.text import is_blank, split_drop_trailing, split_keep

# Punctuation characters removed from words by the cleaned word count.
PUNCTUATION = ",'\"!.:;-"


def words(lines: DataFrame, col: str = "value", sep: str = " ") -> DataFrame:
    """One row per token of ``col`` split on ``sep``; trailing empty tokens dropped, NULL lines skipped."""
    return lines.select(F.explode(split_drop_trailing(F.col(col), sep)).alias("word"))


def count_words(tokens: DataFrame, col: str = "word", out: str = "count", sort: bool = True) -> DataFrame:
    """Occurrences per distinct token, optionally most frequent first."""
    counts = tokens.groupBy(col).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.col(out).desc(), F.col(col)) if sort else counts


def word_count(lines: DataFrame, col: str = "value", sort: bool = True) -> DataFrame:
    """``word, count``: case-sensitive counts of space-separated tokens; empty tokens count."""
    return count_words(words(lines, col), sort=sort)


def clean_words(tokens: DataFrame, col: str = "word", strip: str = PUNCTUATION) -> DataFrame:
    """Drop blank tokens, then delete the ``strip`` characters anywhere in each token."""
    return tokens.where(~is_blank(F.col(col))).select(F.translate(F.col(col), strip, "").alias(col))


def word_count_clean(lines: DataFrame, col: str = "value", sort: bool = True) -> DataFrame:
    """Word count without blank tokens and with punctuation removed from words."""
    return count_words(clean_words(words(lines, col)), sort=sort)


def word_count_strict(lines: DataFrame, col: str = "value", punctuation: str = PUNCTUATION, sort: bool = True) -> DataFrame:
    """Word count without blank tokens and without any token that contains a punctuation character."""
    toks = words(lines, col)
    has_punct = F.length(F.translate(F.col("word"), punctuation, "")) < F.length(F.col("word"))
    return count_words(toks.where(~is_blank(F.col("word")) & ~has_punct), sort=sort)


def salt_of(*cols: Column, salts: int) -> Column:
    """A deterministic salt in ``0..salts-1`` from a hash of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(salts))


def salted_word_count(lines: DataFrame, col: str = "value", salts: int = 10, sort: bool = True) -> DataFrame:
    """Two-stage word count: per (word, salt), then per word.  Equal to :func:`word_count`.

    The salt is a separate column hashed from a row number and the token's position, so equal lines
    spread too, and the line itself is not carried along with its words.
    """
    rows = lines.select(F.monotonically_increasing_id().alias("_row"), split_drop_trailing(F.col(col), " ").alias("_words"))
    toks = rows.select("_row", F.posexplode("_words").alias("_pos", "word"))
    salted = toks.select("word", salt_of(F.col("_row"), F.col("_pos"), salts=salts).alias("_salt"))
    partial = salted.groupBy("word", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    counts = partial.groupBy("word").agg(F.sum("_n").cast("bigint").alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("word")) if sort else counts


def token_histogram(*tables: DataFrame, col: str = "value", sep: str = ",", sort: bool = False) -> DataFrame:
    """``token, count`` over the ``sep``-separated tokens of one or more line tables.

    NULL lines and tokens that are empty or only characters up to U+0020 are skipped; other tokens are
    kept unchanged.  Histograms of several tables merge by adding counts.
    """
    lines = tables[0].select(col)
    for t in tables[1:]:
        lines = lines.unionByName(t.select(col))
    toks = lines.where(F.col(col).isNotNull()).select(F.explode(split_keep(F.col(col), sep)).alias("token"))
    counts = toks.where(~is_blank(F.col("token"))).groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), "token") if sort else counts
