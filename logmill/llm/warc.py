"""Web archives with an index written first: records are found by offset, not by reading archives through.

Each task appends its pages to an archive of its own, one compressed member per record, and returns one
index row per record: archive, offset, length, URL and digest.  A reader picks index rows, sorts them by
place and fetches neighbouring records with one ranged read.  Payloads that occur again are stored once;
later pages get a ``revisit`` record that names the first.

Archives lie in the shared folder of the session's checkpoints.  A task that runs twice writes a second
archive, which no index row names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CRLF = b"\r\n"
INDEX = "page_id long, url string, archive string, offset long, length long, payload_digest string, record_type string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One archive record: a response with its payload, or a revisit with the response's headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"), b"WARC-Record-ID: <urn:page:%d>" % page_id,
            b"WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A").encode(), b"WARC-Payload-Digest: sha1:" + digest(payload).encode(),
            b"Content-Type: application/http;msgtype=response", b"Content-Length: %d" % len(block)]
    if refers_to is not None:
        head += [b"WARC-Refers-To: <urn:page:%d>" % refers_to, b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return CRLF.join(head) + CRLF + CRLF + block + CRLF + CRLF


def parse(raw: bytes) -> dict:
    """Headers and payload of one uncompressed record; ``payload_bytes`` is that of the full payload."""
    head, _, rest = raw.partition(CRLF + CRLF)
    fields = dict(x.split(b": ", 1) for x in head.split(CRLF)[1:])
    http, _, payload = rest[:int(fields[b"Content-Length"])].partition(CRLF + CRLF)
    sizes = [x for x in http.split(CRLF) if x.startswith(b"Content-Length: ")]
    number = lambda name: int(fields[name][10:-1]) if name in fields else None
    return {"page_id": number(b"WARC-Record-ID"), "url": fields[b"WARC-Target-URI"].decode(), "payload_bytes": int(sizes[0][16:]),
            "payload_digest": fields[b"WARC-Payload-Digest"][5:].decode(), "record_type": fields[b"WARC-Type"].decode(),
            "refers_to": number(b"WARC-Refers-To"), "payload": payload}


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, first``: ``first`` is the smallest page id with the same payload, where another page has it.

    Payloads under ``least_bytes`` are never shared.  A null page is an empty one.  Only payloads that occur
    twice are joined back, so most pages meet no partner.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("_key"))
    shared = (keyed.where(F.octet_length("html") >= least_bytes).groupBy("_key")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    return keyed.join(shared, "_key", "left").drop("_key")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page under ``folder`` and return the index (see the module text), saved beside the archives."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        store.create_dir(root)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for b in batches:
                rows = []
                for page_id, url, html, first in zip(b["page_id"], b["url"], b["html"], b["first"]):
                    payload, refers_to = html.encode(), None if pd.isna(first) or first == page_id else int(first)
                    member = gzip.compress(record(page_id, url, payload, refers_to), 1, mtime=0)
                    out.write(member)
                    rows.append((page_id, url, name, offset, len(member), digest(payload), "response" if refers_to is None else "revisit"))
                    offset += len(member)
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    pages.select("page_id", "url", "html", "first").mapInPandas(run, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def ranges(rows: pd.DataFrame, gap: int, most: int) -> Iterator[pd.DataFrame]:
    """Rows of one archive, sorted by offset, cut where the gap or the range would grow too large."""
    start = 0
    for i in range(1, len(rows) + 1):
        end = i == len(rows)
        if end or rows["offset"].iat[i] > rows["offset"].iat[i - 1] + rows["length"].iat[i - 1] + gap \
                or rows["offset"].iat[i] + rows["length"].iat[i] - rows["offset"].iat[start] > most:
            yield rows.iloc[start:i]
            start = i


def read_records(selected: DataFrame, folder: str, gap: int = 65_536, most: int = 8_388_608, with_payload: bool = True) -> DataFrame:
    """The records that the index rows ``selected`` name, in ranged reads of at most ``most`` bytes.

    Records up to ``gap`` bytes apart are read together.  Stretches of an archive go to different tasks.
    """
    kinds = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema = kinds + ", payload binary" * with_payload

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        for b in batches:
            for archive, rows in b.groupby("archive", sort=False):
                with store.open_input_file(f"{root}/{archive}") as f:
                    for part in ranges(rows, gap, most):
                        start = int(part["offset"].iat[0])
                        raw = f.read_at(int(part["offset"].iat[-1] + part["length"].iat[-1]) - start, start)
                        found = [parse(gzip.decompress(raw[a - start:a - start + n])) for a, n in zip(part["offset"], part["length"])]
                        out = pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])
                        yield out.astype({"refers_to": "Int64"})

    stretch = F.floor(F.col("offset") / (8 * most))
    placed = selected.select("archive", "offset", "length").repartition("archive", stretch).sortWithinPartitions("archive", "offset")
    return placed.mapInPandas(run, schema)
