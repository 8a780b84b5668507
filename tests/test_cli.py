"""The command-line jobs on small text inputs."""

from __future__ import annotations

import tempfile

from logmill.__main__ import main

# A view near midnight, so that its day depends on the zone; an address outside the ranges; a cut line.
RAW = [
    '11.0.3.4 - - [01/Apr/2026:03:00:00 +0800] "GET /v HTTP/1.1" 200 64 "h" "http://www.example.com/video/12" q "ua"',
    '11.9.3.4 - - [01/Apr/2026:12:00:00 +0800] "GET /v HTTP/1.1" 200 65 "h" "http://www.example.com/video/13" q "ua"',
    "11.0.3.4 - - [01/Apr",
]


def test_etl_and_wordcount_from_text(spark):
    root = tempfile.mkdtemp(prefix="logmill-cli-")
    spark.createDataFrame([(v,) for v in RAW], "value string").coalesce(1).write.text(f"{root}/raw")
    spark.createDataFrame([(184549376, 184614911, "harbour")], "ip_start long, ip_end long, city string").write.parquet(f"{root}/ranges")
    assert main(["etl", "--src", f"{root}/raw", "--ranges", f"{root}/ranges", "--out", f"{root}/access"]) == 0
    access = spark.read.schema("url string, content_type string, content_id bigint, traffic bigint, ip string, "
                               "city string, time string, day string").parquet(f"{root}/access")
    got = sorted((r.content_id, r.city, r.day) for r in access.collect())
    assert got == [(12, "harbour", "20260331"), (13, "unknown", "20260401")]
    assert spark.read.parquet(f"{root}/access_rejects").collect()[0].reason == "fields"

    assert main(["wordcount", "--src", f"{root}/raw", "--out", f"{root}/words"]) == 0
    lines = [r.value for r in spark.read.text(f"{root}/words").collect()]
    assert "(11.0.3.4,2)" in lines
