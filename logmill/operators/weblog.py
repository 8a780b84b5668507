"""Cleaning of web server logs into the typed ``access`` table.

Two input shapes are handled:

* raw server lines, ``ip - - [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD path HTTP/1.1" status bytes "host" "url" ...``,
  which :func:`format_access_log` reduces to ``time, url, traffic, ip``;
* formatted lines ``time<TAB>url<TAB>traffic<TAB>ip``, which :func:`classify_access_lines` validates and
  types, giving each line either a reject reason or the parsed columns.

Every step is a column expression over the line table, so parsing runs inside generated code on the
executors, and the only join (the city lookup) is a broadcast of the bounded range table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions.text import SIGNED_INT_PATTERN, parse_long, split_drop_trailing, split_keep, token
from logmill.functions.timefmt import log_clock_parts, log_clock_parts_to_wall, ntz_text
from logmill.operators.iprange import enrich_city
from logmill.operators.planning import materialize_row

SITE_PREFIX = "http://www.example.com/"

ACCESS_COLUMNS = ["url", "content_type", "content_id", "traffic", "ip", "city", "time", "day"]
ACCESS_SCHEMA = (
    "url string, content_type string, content_id bigint, traffic bigint, ip string, "
    "city string, time string, day string"
)

# Reject reasons, in the order they are tested.
REASONS = ["fields", "traffic", "url", "content_id", "time"]

RAW_MIN_TOKENS = 12


def format_access_log(lines: DataFrame, value_col: str = "value", zone: str = "UTC", keep_short: bool = False) -> DataFrame:
    """Raw server lines to ``time, url, traffic, ip`` text columns.

    Lines split on single spaces with empty tokens kept; token 0 is the ip, tokens 3-4 the clock,
    token 9 the traffic and token 11 the quoted URL (all double quotes removed).  ``time`` is the
    instant written as ``yyyy-MM-dd HH:mm:ss`` in ``zone``, or NULL when the clock is malformed.
    Lines with fewer than 12 tokens are dropped unless ``keep_short``, which keeps them with a
    ``_short`` flag for callers that report them.
    """
    # Only the first 12 tokens matter: splitting that prefix gives the same tokens 0-11, and at least
    # 12 of them exactly when the whole line has 12 or more, without tokenising long agent strings.
    head = F.substring_index(F.col(value_col), " ", RAW_MIN_TOKENS)
    df = lines.select(F.col(value_col).alias("_line"), split_keep(head, " ").alias("_t"))
    # Each stage computes a value once; later stages refer to it by name.
    texts = df.select(
        "_line",
        (F.size("_t") < RAW_MIN_TOKENS).alias("_short"),
        F.concat_ws(" ", token(F.col("_t"), 3), token(F.col("_t"), 4)).alias("_clock_text"),
        F.replace(token(F.col("_t"), 11), F.lit('"'), F.lit("")).alias("url"),
        token(F.col("_t"), 9).alias("traffic"),
        token(F.col("_t"), 0).alias("ip"),
    )
    staged = texts.select("_line", "_short", log_clock_parts(F.col("_clock_text")).alias("_clock"), "url", "traffic", "ip")
    walls = staged.select("_line", "_short", log_clock_parts_to_wall(F.col("_clock"), zone).alias("_wall"), "url", "traffic", "ip")
    out = walls.select("_line", "_short", ntz_text(F.col("_wall")).alias("time"), "url", "traffic", "ip")
    if keep_short:
        return out
    return out.where(~F.col("_short")).select("time", "url", "traffic", "ip")


def _content(path_segments: Column, exact: bool):
    """content_type, content_id and a flag for an unreadable id, from the URL path segments."""
    n = F.size(path_segments)
    seg0 = token(path_segments, 0)
    seg1 = token(path_segments, 1)
    names_content = (n == 2) if exact else (n >= 2)
    cid = parse_long(seg1, SIGNED_INT_PATTERN)
    ctype = F.when(names_content, seg0).otherwise(F.lit(""))
    cid_out = F.when(names_content, cid).otherwise(F.lit(0).cast("bigint"))
    bad_id = names_content & cid.isNull()
    return ctype, cid_out, bad_id


def extract_content(df: DataFrame, url_col: str = "url", site_prefix: str = SITE_PREFIX, exact: bool = False) -> DataFrame:
    """Add ``content_type``, ``content_id`` and ``content_ok`` from the URL path after ``site_prefix``.

    The path is split on ``/`` with trailing empty segments dropped.  Two or more segments (exactly two
    with ``exact=True``) name content: segment 0 is the type and segment 1 the id, which must be a whole
    signed integer (``content_ok`` is false otherwise).  Other paths give ``""`` and 0.  URLs outside the
    site give NULL type and id and ``content_ok`` false.
    """
    path = F.substring(F.col(url_col), len(site_prefix) + 1, 1 << 30)
    staged = df.withColumn("_segs", F.when(F.col(url_col).startswith(F.lit(site_prefix)), split_drop_trailing(path, "/")))
    ctype, cid, bad_id = _content(F.col("_segs"), exact)
    on_site = F.col("_segs").isNotNull()
    return staged.select(
        *df.columns,
        F.when(on_site, ctype).alias("content_type"),
        F.when(on_site, cid).alias("content_id"),
        (on_site & ~bad_id).alias("content_ok"),
    )


def classify_access_lines(
    lines: DataFrame,
    value_col: str = "value",
    site_prefix: str = SITE_PREFIX,
    exact: bool = False,
    line_col: str | None = None,
    time_override_col: str | None = None,
    fields_override_col: str | None = None,
) -> DataFrame:
    """Validate formatted ``time<TAB>url<TAB>traffic<TAB>ip`` lines.

    Returns ``line, reason`` plus the parsed access columns (without ``city``).  ``reason`` is NULL for an
    accepted line, else the first failing test in the order ``fields`` (fewer than 4 tab fields),
    ``traffic`` (not a whole signed 64-bit integer), ``url`` (not under ``site_prefix``), ``content_id``
    (content path whose id is not an integer), ``time`` (shorter than 10 characters).

    With ``exact=False`` a path of two or more segments names content; with ``exact=True`` only a
    path of exactly two segments does.  Any other path gives content type ``""`` and id 0.
    """
    value_type = dict(lines.dtypes).get(value_col, "string")
    f = F.col(value_col) if value_type.startswith("array") else split_keep(F.col(value_col), "\t")
    extra = [c for c in (time_override_col, fields_override_col) if c]
    df = lines.select(F.col(line_col or value_col).alias("line"), f.alias("_f"), *extra)
    url = token(F.col("_f"), 1)
    path = F.substring(url, len(site_prefix) + 1, 1 << 30)
    # Stage 1: pull the fields apart once; later stages refer to them by name.
    fields = df.select(
        "line",
        *extra,
        (F.size("_f") < 4).alias("_too_few"),
        token(F.col("_f"), 0).alias("time"),
        url.alias("url"),
        parse_long(token(F.col("_f"), 2), SIGNED_INT_PATTERN).alias("traffic"),
        token(F.col("_f"), 3).alias("ip"),
        split_drop_trailing(path, "/").alias("_segs"),
    )
    # Stage 2: content type and id from the path segments.
    ctype, cid, bad_id = _content(F.col("_segs"), exact)
    content = fields.select(
        "line", *extra, "_too_few", "time", "url", "traffic", "ip",
        ctype.alias("content_type"), cid.alias("content_id"), bad_id.alias("_bad_id"),
    )
    too_few = F.col("_too_few")
    if fields_override_col:
        too_few = too_few | F.col(fields_override_col)
    short_time = F.length("time") < 10
    if time_override_col:
        short_time = short_time | F.col(time_override_col)
    reason = (
        F.when(too_few, F.lit("fields"))
        .when(F.col("traffic").isNull(), F.lit("traffic"))
        .when(~F.col("url").startswith(F.lit(site_prefix)), F.lit("url"))
        .when(F.col("_bad_id"), F.lit("content_id"))
        .when(short_time, F.lit("time"))
    )
    classified = content.select(
        "line",
        reason.alias("reason"),
        "url",
        "content_type",
        "content_id",
        "traffic",
        "ip",
        "time",
        F.translate(F.substring("time", 1, 10), "-", "").alias("day"),
    )
    return materialize_row(classified)


def clean_access_log(
    lines: DataFrame,
    ip_ranges: DataFrame,
    value_col: str = "value",
    site_prefix: str = SITE_PREFIX,
    exact: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Formatted log lines to ``(access, rejects)``.

    ``access`` has :data:`ACCESS_COLUMNS` with the city looked up from ``ip_ranges`` (``unknown`` when
    absent); ``rejects`` has ``line, reason``.  Both are lazy; each is one scan of ``lines``.
    """
    classified = classify_access_lines(lines, value_col, site_prefix, exact)
    return accepted_access(classified, ip_ranges), rejected_lines(classified)


def accepted_access(classified: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Accepted rows of :func:`classify_access_lines` with their city, in :data:`ACCESS_COLUMNS` order."""
    ok = classified.where(F.col("reason").isNull()).drop("line", "reason")
    return enrich_city(ok, ip_ranges, ip_col="ip").select(*ACCESS_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """``line, reason`` for every rejected line."""
    return classified.where(F.col("reason").isNotNull()).select("line", "reason")


def classify_raw_log(lines: DataFrame, value_col: str = "value", site_prefix: str = SITE_PREFIX, zone: str = "UTC",
                     exact: bool = False) -> DataFrame:
    """Raw server lines through formatting and validation in one pass.

    Each line is formatted as :func:`format_access_log` does and the result is validated as
    ``time<TAB>url<TAB>traffic<TAB>ip``.  A line with fewer than 12 space tokens is rejected as
    ``fields`` and a malformed clock as ``time``, each at its place in the reason order.  ``line``
    holds the raw server line.
    """
    fmt = format_access_log(lines, value_col, zone, keep_short=True)
    # The formatted line is time<TAB>url<TAB>traffic<TAB>ip; only a token holding a tab makes its
    # fields differ from the four tokens, so the line is built and split again just in that case.
    time_text = F.coalesce(F.col("time"), F.lit(""))
    has_tab = F.concat(F.col("url"), F.col("traffic"), F.col("ip")).contains("\t")
    formatted = F.concat_ws("\t", time_text, F.col("url"), F.col("traffic"), F.col("ip"))
    staged = fmt.select(
        "_line", "_short", F.col("time").isNull().alias("_no_time"),
        F.when(has_tab, F.split(formatted, "\t", -1))
        .otherwise(F.array(time_text, F.col("url"), F.col("traffic"), F.col("ip"))).alias("_fields"),
    )
    return classify_access_lines(
        staged,
        "_fields",
        site_prefix,
        exact,
        line_col="_line",
        time_override_col="_no_time",
        fields_override_col="_short",
    )


def access_reject_summary(classified: DataFrame) -> DataFrame:
    """``outcome, lines``: accepted lines and lines per reject reason, for outcomes that occur."""
    return classified.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines")
    )
