"""Masking of private keys: no part of a key stays in the text."""

from __future__ import annotations

import time

from logmill.llm import secrets

# Made-up key lines: letters and digits in order, no real key.
BODY = ["MIIEmadeUp" + "AbCd0123" * 6 + "+/", "QRSTmadeUp" + "xYz98765" * 6 + "/+", "endMadeUp=="]
RSA, PGP = "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"


def key(name, end=True, line="\n", head=()):
    return line.join([f"-----BEGIN {name}-----", *head, *BODY, *[f"-----END {name}-----"] * end])


CASES = [
    (f"before\n{key(RSA)}\nafter", "before\n[SECRET]\nafter"),
    (f"{key(PGP, head=['Version: 1', ''])} after", "[SECRET] after"),
    (f"{key(RSA, end=False)}\nText goes on here.", "[SECRET]\nText goes on here."),
    (key(RSA, end=False, head=["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]), "[SECRET]"),
    (f'{{"key": "{key(RSA, line=chr(92) + "n")}"}}', '{"key": "[SECRET]"}'),
    (f'{{"key": "{key(RSA, end=False, line=chr(92) + "n")}", "id": 1}}', '{"key": "[SECRET]", "id": 1}'),
    (f"{key(RSA, end=False, line=chr(10) + '  > ')}\n{key(PGP)}\n\nText.", "[SECRET]\n[SECRET]\n\nText."),
    # A made-up login with a very long name and password.
    ("see https://" + "n" * 300 + ":" + "p/w".replace("/", "") * 200 + "@host.example/ now", "see https[SECRET]host.example/ now"),
    ("The line -----BEGIN PRIVATE KEY----- opens a key.", "The line [SECRET] opens a key."),
    (f"-----BEGIN {RSA}-----\n" + "Ab0/" * 500_000, "[SECRET]"),
    (f"-----BEGIN {RSA}-----\n" + "Ab0/ - " * 300_000 + f"-----END {RSA}-----.", "[SECRET]."),
]


def test_whole_keys_are_masked(spark, tmp_path):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in secrets.mask_secrets(docs, str(tmp_path / "ledger"), "test").collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_a_second_scan_reads_new_texts_only_and_stores_no_secret(spark, tmp_path):
    """The credentials are made up for the test."""
    ledger = str(tmp_path / "ledger")
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    texts = ["password = madeUpWord1", "nothing here", None, "password = madeUpWord1"]
    first = secrets.secrets_by_path(table(texts), ledger, "monday").collect()
    assert [len(r._findings) for r in sorted(first)] == [1, 0, 0, 1]
    again = secrets.secrets_by_path(table([*texts, "token: anotherMadeUp2"]), ledger, "tuesday").collect()
    assert [len(r._findings) for r in sorted(again)] == [1, 0, 0, 1, 1]
    rows = spark.read.parquet(ledger).collect()
    assert sorted(r.batch for r in rows) == ["monday"] * 3 + ["tuesday"]
    assert "adeUp" not in str(rows)
    secrets.scan_new(table(texts), ledger, "wednesday", version="next")
    assert spark.read.parquet(ledger).where("rules = 'next'").count() == 3


def test_masking_takes_linear_time(spark, tmp_path):
    """A text with 100,000 made-up credentials."""
    text = "".join(f"é token={i:08d} " for i in range(100_000))
    started = time.monotonic()
    (row,) = secrets.mask_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), str(tmp_path / "ledger"), "long").collect()
    assert row.text == "é [SECRET] " * 100_000
    assert time.monotonic() - started < 60
