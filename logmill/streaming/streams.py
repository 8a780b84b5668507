"""Structured Streaming jobs: per-batch and running word counts, a JSON relay between topics, topic ingest.

Sources are broker topics (Kafka) or replayable file folders with the same columns, so every job can be
re-run from files.  Record streams carry ``topic, partition, offset, key, value, ts`` with string keys
and values.

Per-batch results are written by ``foreachBatch`` under their batch id with overwrite, so a replayed
micro-batch rewrites the same folder instead of adding rows.  A "batch" of the word counts is a
fixed interval of the record timestamp: each micro-batch writes partial counts per (interval, word),
and readers add the partial counts, so a late record still counts in the interval its timestamp
names, whichever micro-batch delivered it, and no state is kept between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmill.functions.text import split_drop_trailing
from logmill.functions.timefmt import epoch_seconds_to_utc_text

RECORD_SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


# ---------------------------------------------------------------------------------------------- sources


def stream_lines(spark: SparkSession, fmt: str = "text", path: str | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """An unbounded stream of text lines (``value``) from a socket (``fmt="socket"``) or a file folder."""
    reader = spark.readStream.format(fmt).options(**dict(options or {}))
    return reader.load(path) if path else reader.load()


def stream_kafka(spark: SparkSession, brokers: str, topics: str, start: str = "latest",
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Records of the comma-separated ``topics`` with string keys and values.

    Offsets are tracked only in the query's checkpoint; the Kafka source never commits them to the
    brokers, so there is no automatic offset commit.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", start)
        .options(**dict(options or {}))
        .load()
    )
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def stream_record_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Records with the Kafka columns replayed from a Parquet folder, oldest files first."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*[c.split()[0] for c in RECORD_SCHEMA.split(", ")])


# ------------------------------------------------------------------------------------- transformations


def topic_lines(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic with a non-NULL value."""
    return records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())


def interval_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval (aligned to the epoch) holding ``ts``."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def interval_counts(batch: DataFrame, seconds: int = 5, drop_empty: bool = False) -> DataFrame:
    """``batch_start, word, count`` of the records in ``batch`` (partial counts for this micro-batch)."""
    toks = batch.select(interval_start(F.col("ts"), seconds).alias("batch_start"),
                        F.explode(split_drop_trailing(F.col("value"), " ")).alias("word"))
    if drop_empty:
        toks = toks.where(F.col("word") != "")
    return toks.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def record_counts(batch: DataFrame) -> DataFrame:
    """``topic, partition, offset, word, count``: word counts within each record of ``batch``."""
    toks = batch.select("topic", "partition", "offset", F.explode(split_drop_trailing(F.col("value"), " ")).alias("word"))
    return toks.groupBy("topic", "partition", "offset", "word").agg(F.count(F.lit(1)).alias("count"))


def running_counts(records: DataFrame, above: int = 6) -> DataFrame:
    """Streaming all-time counts per word, keeping words counted more than ``above`` times.

    Run in ``complete`` mode, every trigger emits every qualifying word, changed or not; the counts
    live in the state store, checkpointed with the query, and never expire.
    """
    toks = records.select(F.explode(split_drop_trailing(F.col("value"), " ")).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > F.lit(above))


def json_relay_values(records: DataFrame, now_ms: int | Column | None = None,
                      fields: tuple[str, ...] = ("date_dt", "relater_name")) -> DataFrame:
    """``value``: ``now_ms<TAB>field1<TAB>field2`` for each record whose value is a JSON object.

    Empty, blank, invalid, array, scalar and ``null`` values are dropped.  String fields give their
    unescaped text, other values their JSON text, and missing or NULL fields the word ``null``.  Integers of any
    length stay as they are; other numbers keep their value, but may be written in another form (``1e3`` as ``1000.0``).
    ``now_ms`` defaults to the current time in epoch milliseconds.
    """
    clock = F.unix_millis(F.current_timestamp()) if now_ms is None else (
        now_ms if isinstance(now_ms, Column) else F.lit(int(now_ms))
    )
    v = F.trim(F.col("value"), F.lit(" \t\r\n"))
    # Spark's JSON functions stop after the first value, so the text is also tested inside an array and an object.
    whole = (F.json_array_length(F.concat(F.lit("["), v, F.lit(",0]"))) == 2) & F.json_object_keys(F.concat(F.lit('{"x":'), v, F.lit("}"))).isNotNull()
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_malformed"}
    parsed = F.from_json(v, ", ".join(f"`{f}` string" for f in (*fields, "_malformed")), strict)
    kept = records.where(F.col("value").isNotNull() & F.startswith(v, F.lit("{")) & whole & parsed["_malformed"].isNull())
    # A fraction would be rounded to a double there; a variant keeps up to 38 digits.
    exact = lambda f: F.coalesce(F.when(parsed[f].rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"), F.try_variant_get(F.try_parse_json(v), f"$.{f}", "string")), parsed[f])
    parts = [clock.cast("string")] + [F.coalesce(exact(f), F.lit("null")) for f in fields]
    return kept.select(F.concat_ws("\t", *parts).alias("value"))


# ---------------------------------------------------------------------------------------------- sinks


def per_batch_writer(compute: Callable[[DataFrame], DataFrame], out_path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing ``compute(batch)`` to ``out_path/batch_id=<id>``, replacing it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        compute(batch).write.mode("overwrite").format(fmt).save(f"{out_path.rstrip('/')}/batch_id={batch_id}")

    return write


def start_foreach_batch(stream: DataFrame, writer, checkpoint: str, trigger: Mapping | None = None,
                        output_mode: str = "append", name: str | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``writer``; ``trigger`` as for ``DataStreamWriter.trigger``.

    ``state_partitions`` sets how many partitions a stateful query's state is spread over.  It only
    takes effect when the query first starts: afterwards the number is read from the checkpoint.
    """
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**dict(trigger))
    if state_partitions is None:
        return w.start()
    conf = stream.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    try:
        return w.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def stream_batch_word_count(lines: DataFrame, out_path: str, checkpoint: str, seconds: int = 5,
                            trigger: Mapping | None = None) -> StreamingQuery:
    """Word counts per ``seconds``-long interval of the record time, written per micro-batch."""
    return start_foreach_batch(
        lines, per_batch_writer(lambda b: interval_counts(b, seconds), out_path), checkpoint,
        trigger or {"processingTime": f"{seconds} seconds"},
    )


def stream_record_word_count(records: DataFrame, out_path: str, checkpoint: str,
                             trigger: Mapping | None = None) -> StreamingQuery:
    """Word counts within each record, written per micro-batch."""
    return start_foreach_batch(records, per_batch_writer(record_counts, out_path), checkpoint, trigger)


def stream_stamped_word_count(lines: DataFrame, out_path: str, checkpoint: str, seconds: int = 5,
                              trigger: Mapping | None = None) -> StreamingQuery:
    """Per-interval word counts without empty words, written per micro-batch."""
    return start_foreach_batch(
        lines, per_batch_writer(lambda b: interval_counts(b, seconds, drop_empty=True), out_path), checkpoint,
        trigger or {"processingTime": f"{seconds} seconds"},
    )


def stream_running_count(records: DataFrame, out_path: str, checkpoint: str, above: int = 6,
                         trigger: Mapping | None = None, state_partitions: int | None = None,
                         output_mode: str = "complete") -> StreamingQuery:
    """All-time word counts above ``above``, each trigger's result written under its batch id.

    In ``complete`` mode every trigger writes every qualifying word, changed or not.  For very large
    vocabularies ``update`` mode writes only the words whose count changed; :func:`read_running_counts`
    reads either.  Size ``state_partitions`` before the first start, and consider the RocksDB state
    store (``make_session(rocksdb_state=True)``).
    """
    return start_foreach_batch(
        running_counts(records, above), per_batch_writer(lambda b: b, out_path), checkpoint,
        trigger or {"processingTime": "2 seconds"}, output_mode=output_mode, state_partitions=state_partitions,
    )


def write_stream_kafka(stream: DataFrame, brokers: str, topic: str, checkpoint: str,
                       trigger: Mapping | None = None) -> StreamingQuery:
    """Publish ``value`` (and ``key`` when present) to ``topic``, at least once."""
    w = (
        stream.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        w = w.trigger(**dict(trigger))
    return w.start()


def write_stream_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                       trigger: Mapping | None = None) -> StreamingQuery:
    """Append to a file table; the sink's commit log makes each micro-batch land exactly once."""
    w = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", path)
    if trigger:
        w = w.trigger(**dict(trigger))
    return w.start()


def stream_json_relay(records: DataFrame, checkpoint: str, brokers: str | None = None, topic: str | None = None,
                      path: str | None = None, now_ms: int | None = None, trigger: Mapping | None = None,
                      fields: tuple[str, ...] = ("date_dt", "relater_name")) -> StreamingQuery:
    """Relay JSON records as tab-joined text to a topic (or, with ``path``, to a file table)."""
    values = json_relay_values(records, now_ms, fields)
    if path:
        return write_stream_files(values, path, checkpoint, trigger=trigger)
    return write_stream_kafka(values, brokers, topic, checkpoint, trigger or {"processingTime": "1 second"})


def ingest_topics(records: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Land records with their metadata in a Parquet table, resuming from the checkpointed offsets."""
    return write_stream_files(records.select("topic", "partition", "offset", "key", "value", "ts"), path, checkpoint, trigger=trigger)


# ------------------------------------------------------------------------------------------- readers

INTERVAL_COUNT_SCHEMA = "batch_start timestamp, word string, count bigint, batch_id int"
RECORD_COUNT_SCHEMA = "topic string, partition int, offset bigint, word string, count bigint, batch_id int"
RUNNING_COUNT_SCHEMA = "word string, count bigint, batch_id int"


def _read_batches(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """All per-batch outputs under ``out_path``, read with ``schema``; empty before the first write."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(out_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_file_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A file table written by a stream's file sink; empty with ``schema`` before its first commit."""
    return _read_batches(spark, path, schema)


def read_interval_counts(spark: SparkSession, out_path: str, stamp: bool = False) -> DataFrame:
    """Add up the per-micro-batch partial counts into one row per (interval, word).

    With ``stamp=True`` the interval is given as ``batch_time`` text ``yyyyMMdd HH:mm:ss`` (UTC).
    """
    parts = _read_batches(spark, out_path, INTERVAL_COUNT_SCHEMA)
    total = parts.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))
    if not stamp:
        return total
    text = epoch_seconds_to_utc_text(F.unix_seconds("batch_start"), "yyyyMMdd HH:mm:ss")
    return total.select(text.alias("batch_time"), "word", "count").orderBy("batch_time", F.col("count").desc())


def read_record_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Add up per-micro-batch record counts (a record delivered twice counts twice)."""
    parts = _read_batches(spark, out_path, RECORD_COUNT_SCHEMA)
    return parts.groupBy("topic", "partition", "offset", "word").agg(F.sum("count").cast("bigint").alias("count"))


def read_running_counts(spark: SparkSession, out_path: str, output_mode: str = "complete") -> DataFrame:
    """``word, count`` as of the latest trigger of :func:`stream_running_count`.

    Complete mode: the latest batch's rows.  Update mode: counts only grow, so each word's largest
    written count is its latest.
    """
    if output_mode == "complete":
        return read_latest_batch(spark, out_path)
    return _read_batches(spark, out_path, RUNNING_COUNT_SCHEMA).groupBy("word").agg(F.max("count").alias("count"))


def read_latest_batch(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows written by the latest micro-batch under ``out_path`` (running-count rows by default)."""
    parts = _read_batches(spark, out_path, RUNNING_COUNT_SCHEMA)
    latest = parts.agg(F.max("batch_id").alias("_latest"))
    return parts.join(F.broadcast(latest), parts["batch_id"] == latest["_latest"]).drop("batch_id", "_latest")
