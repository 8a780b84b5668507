"""Named text and key-value queries over ``word_lines`` and ``score_lines`` of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmill.operators import keyvalues, text
from logmill.plans.tables import table
from logmill.session import checkpoint_root
from logmill.sinks import files as file_sinks
from logmill.sources import files as file_sources


def word_count_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts without blank tokens and with punctuation removed."""
    return text.word_count_clean(table(spark, folder, "word_lines"))


def word_count_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the tokens that are not blank and contain no punctuation."""
    return text.word_count_strict(table(spark, folder, "word_lines"))


def salted_word_count(spark: SparkSession, folder: str, salts: int = 10) -> DataFrame:
    """Word counts computed in two salted stages; equal to the plain word count."""
    return text.salted_word_count(table(spark, folder, "word_lines"), salts=salts)


def token_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of comma-separated tokens of the corpus lines."""
    return text.token_histogram(table(spark, folder, "word_lines"))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return keyvalues.parse_key_values(table(spark, folder, "score_lines"), keep=("src_file", "line_no"))


def top_values_per_key(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` largest integer values of each key, duplicates kept."""
    return keyvalues.top_values_per_key(_pairs(spark, folder), k)


def sum_valid_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the whole-integer value fields, with the distinct fields that are not integers."""
    return keyvalues.sum_valid_integers(table(spark, folder, "score_lines"))


def sum_of_bucket_max(spark: SparkSession, folder: str, floor: int = 35) -> DataFrame:
    """Per key, the sum over source files of max(floor, largest value in the file)."""
    return keyvalues.sum_of_bucket_max(_pairs(spark, folder), "src_file", floor)


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of each key's values in file and line order."""
    out = keyvalues.running_total(_pairs(spark, folder))
    return out.select("src_file", "line_no", "key", "value", "running")


def word_count_job(spark: SparkSession, src: str, out_path: str, line_end: str | None = None) -> DataFrame:
    """Count the words of the text files under ``src`` and write ``(word,count)`` lines to ``out_path``."""
    checkpoint_root(spark)
    counts = text.word_count(file_sources.scan_text(spark, src, line_end)).checkpoint()
    file_sinks.write_text(counts, out_path, file_sinks.tuple_line(["word", "count"]))
    return counts


def top_values_list(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """``key, values``: the ``k`` largest integer values of each key as one ascending list."""
    return keyvalues.top_values_list(_pairs(spark, folder), k)
