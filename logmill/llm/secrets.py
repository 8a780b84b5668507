"""Secret scanning over every version of every document, each distinct content read once per rule set.

Contents are addressed by their SHA-256.  A ledger of Parquet files holds one row per content and rule
version: the findings, or an empty list for a clean content.  A scan looks up which contents the ledger
lacks for the current rules, searches only those, appends them as one batch, and joins findings back to
every path that holds the content.  Copies, unchanged files and old versions therefore cost one lookup.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.columns import gated, in_order, redact, regex_spans

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

_KEY = r"[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
#: What may stand between the lines of a key: white space, quoting and comment marks, escaped line ends.
_BETWEEN = r"""(?:\\[nrt]|[\s\\"'+/>|#*,;])*+"""
#: A key from its first line to its last.  Where the last is missing, the key ends with its header fields and
#: base64: long runs anywhere, shorter ones where they end a line or a quoted one.
PRIVATE_KEY = (
    rf"-----BEGIN {_KEY}(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END {_KEY}"
    rf"|(?:{_BETWEEN}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):(?:(?!\\[nr])[^\r\n])*+)*+"
    rf"""(?:{_BETWEEN}[A-Za-z0-9+/=]{{16,}}+|{_BETWEEN}[A-Za-z0-9+/=]++(?=[ \t"'+,;]*+(?:\\|[\r\n]|\z))"""
    rf"""|(?:\\[nr]|[\r\n]){_BETWEEN}[A-Za-z0-9+/=]++(?=["']\s*+[^:\s]))*+)""")

#: Kind, pattern and texts one of which must occur, of credentials with a fixed shape.
SHAPED = [
    ("private_key", PRIVATE_KEY, ["PRIVATE KEY-----", "PRIVATE KEY BLOCK-----"]),
    ("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", ["eyJ"]),
    ("code_host", r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20})\b", ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "glpat-"]),
    ("chat", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", ["xox"]),
    ("cloud", r"\bAIza[A-Za-z0-9_-]{35}", ["AIza"]),
    ("payment", r"\b[rs]k_live_[A-Za-z0-9]{16,}", ["k_live_"]),
    ("url_login", r"://[^\s:/@]++:[^\s:/@]{3,}+@", ["://"]),
]
BASE_KINDS = ("assign", "access", "hex")
RULES_VERSION = "4"
#: Findings as stored: where a secret stands and of which kind it is, never the secret itself.
FINDINGS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def find_secrets(text: Column) -> Column:
    """Spans of assigned passwords, access keys, long hexadecimal strings and the shaped credentials."""
    base = [
        regex_spans(text, ASSIGN, "assign", 0, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 8),
        gated(text, ["AKIA"], regex_spans(text, "AKIA[A-Z0-9]{12,}", "access", 1)),
        regex_spans(text, "[0-9a-f]{32,}", "hex", 2),
    ]
    found = in_order(*base, *[gated(text, t, regex_spans(text, p, k, 3 + i)) for i, (k, p, t) in enumerate(SHAPED)])
    return F.transform(found, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind")]))


def _ledger(spark, path: str, version: str) -> DataFrame:
    """Contents scanned under ``version``; a ledger that does not exist yet is empty."""
    schema = f"blob string, findings {FINDINGS}, rules string, batch string"
    try:
        seen = spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return seen.where(F.col("rules") == version)


def scan_new(docs: DataFrame, ledger: str, batch: str, text_col: str = "text", version: str = RULES_VERSION) -> DataFrame:
    """Scan the contents of ``docs`` that ``ledger`` lacks for ``version`` and append them as ``batch``.

    A repeated ``batch`` replaces its own rows, so a job that failed half-way can simply run again.
    Returns the ledger's rows for ``version``.  A null text counts as empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    seen = _ledger(spark, ledger, version).where(F.col("batch") != batch)
    (blobs.join(seen.select("blob"), "blob", "left_anti").dropDuplicates(["blob"]).select("blob", find_secrets(F.col("text")).alias("findings"))
     .write.mode("overwrite").parquet(f"{ledger}/rules={version}/batch={batch}"))
    return _ledger(spark, ledger, version).select("blob", "findings")


def secrets_by_path(docs: DataFrame, ledger: str, batch: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_findings``, one row per input row, copies of a content sharing its findings."""
    found = scan_new(docs, ledger, batch, text_col)
    keyed = docs.withColumn("_blob", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return keyed.join(found.select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings")), "_blob", "left").drop("_blob")


def mask_secrets(docs: DataFrame, ledger: str, batch: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[SECRET]``; other columns stay."""
    found = secrets_by_path(docs, ledger, batch, text_col)
    clean = redact(F.col(text_col), F.col("_findings"), lambda s: F.lit("[SECRET]"))
    return found.withColumn(text_col, clean).select(*docs.columns)
