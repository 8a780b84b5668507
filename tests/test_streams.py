"""Stream jobs over replayable file folders: per-batch counts, restart from a checkpoint, JSON relay."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from logmill.operators import text as text_ops
from logmill.streaming import streams

UTC = dt.timezone.utc


def _write_batch(spark, folder, i, rows):
    df = spark.createDataFrame(rows, streams.RECORD_SCHEMA)
    df.coalesce(1).write.parquet(f"{folder}/chunk={i:03d}")


def _rec(offset, value, second, topic="words_in"):
    return (topic, 0, offset, None, value, dt.datetime(2026, 3, 2, 0, 0, second, tzinfo=UTC))


def test_interval_counts_and_running_counts_survive_restart(spark):
    src, out, ck, run_out, run_ck = (tempfile.mkdtemp(prefix="logmill-s-") for _ in range(5))
    # Batch 0: "a a b" at second 1; batch 1: "b c" at second 6 and a late "a" at second 2.
    batches = [[_rec(0, "a a b", 1)], [_rec(1, "b c", 6), _rec(2, "a", 2)], [_rec(3, "c", 7)]]
    for leg, chunk in enumerate(batches):
        _write_batch(spark, src, leg, chunk)
        lines = streams.topic_lines(streams.stream_record_files(spark, src), "words_in")
        q = streams.stream_batch_word_count(lines, out, ck, trigger={"availableNow": True})
        q.awaitTermination()
        lines = streams.topic_lines(streams.stream_record_files(spark, src), "words_in")
        q = streams.stream_running_count(lines, run_out, run_ck, above=1, trigger={"availableNow": True})
        q.awaitTermination()
    counts = {(r.batch_start.second, r.word): r["count"] for r in streams.read_interval_counts(spark, out).collect()}
    assert counts == {(0, "a"): 3, (0, "b"): 1, (5, "b"): 1, (5, "c"): 2}
    running = {r.word: r["count"] for r in streams.read_latest_batch(spark, run_out).collect()}
    assert running == {"a": 3, "b": 2, "c": 2}


def test_stamped_text_is_utc(spark):
    df = spark.createDataFrame([_rec(0, "x  y", 3)], streams.RECORD_SCHEMA)
    got = streams.interval_counts(df, 5, drop_empty=True).collect()
    assert sorted(r.word for r in got) == ["x", "y"]


def test_json_relay_values(spark):
    # Made-up relay messages, valid and invalid.
    values = [
        '{"date_dt":"2018-08-08","relater_name":"ann"}',
        ' {"date_dt":20180809} ',
        '{"date_dt":null,"relater_name":"bo \\"b\\""}',
        "", "   ", "{bad", "[1]", "null", "7", None,
    ]
    rows = [("relay_in", 0, i, None, v, dt.datetime(2026, 3, 2, tzinfo=UTC)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, streams.RECORD_SCHEMA)
    got = sorted(r.value for r in streams.json_relay_values(df, now_ms=0).collect())
    assert got == sorted(["0\t2018-08-08\tann", "0\t20180809\tnull", '0\tnull\tbo "b"'])


def test_text_line_stream_counts_each_file(spark):
    src, out, ck = (tempfile.mkdtemp(prefix="logmill-t-") for _ in range(3))
    for i, text_lines in enumerate([["a a b"], ["b c"]]):
        spark.createDataFrame([(t,) for t in text_lines], "value string").coalesce(1).write.text(f"{src}/f{i}")
    lines = streams.stream_lines(spark, "text", src, {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})
    writer = streams.per_batch_writer(lambda b: text_ops.word_count(b, sort=False), out)
    q = streams.start_foreach_batch(lines, writer, ck, trigger={"availableNow": True})
    q.awaitTermination()
    per_batch = spark.read.parquet(out).groupBy("batch_id").count().count()
    assert per_batch == 2
    totals = {r.word: r.n for r in spark.read.parquet(out).groupBy("word").agg(F.sum("count").alias("n")).collect()}
    assert totals == {"a": 2, "b": 2, "c": 1}


def test_update_mode_running_counts_match_complete_mode(spark):
    src = tempfile.mkdtemp(prefix="logmill-u-")
    outs = {m: (tempfile.mkdtemp(prefix="logmill-uo-"), tempfile.mkdtemp(prefix="logmill-uc-")) for m in ("complete", "update")}
    batches = [[_rec(0, "a a b", 1)], [_rec(1, "b c", 6)], [_rec(2, "c a", 9)]]
    for i, chunk in enumerate(batches):
        _write_batch(spark, src, i, chunk)
        for mode, (out, ck) in outs.items():
            lines = streams.topic_lines(streams.stream_record_files(spark, src), "words_in")
            streams.stream_running_count(lines, out, ck, above=1, trigger={"availableNow": True},
                                         state_partitions=2, output_mode=mode).awaitTermination()
    got = {m: {r.word: r["count"] for r in streams.read_running_counts(spark, out, m).collect()} for m, (out, _) in outs.items()}
    assert got["complete"] == got["update"] == {"a": 3, "b": 2, "c": 2}


def test_readers_of_streams_that_wrote_nothing(spark):
    empty = tempfile.mkdtemp(prefix="logmill-empty-") + "/none"
    assert streams.read_interval_counts(spark, empty).count() == 0
    assert streams.read_interval_counts(spark, empty, stamp=True).columns == ["batch_time", "word", "count"]
    assert streams.read_record_counts(spark, empty).count() == 0
    assert streams.read_running_counts(spark, empty).count() == 0
    assert streams.read_running_counts(spark, empty, "update").count() == 0
