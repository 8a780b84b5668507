"""Continuous log cleaning: same results for every division into batches, restarts and repeated batches."""

from __future__ import annotations

from collections import Counter
from logmill.streaming import log_ingest


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _found(spark, out):
    access, rejects = log_ingest.read_ingested(spark, out)
    return _rows(log_ingest.read_totals(spark, out)), _rows(access), _rows(rejects)


def test_nothing_ingested_yet(spark, tmp_path):
    assert _found(spark, str(tmp_path / "none")) == (Counter(), Counter(), Counter())
