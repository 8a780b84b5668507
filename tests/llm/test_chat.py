"""Formatted conversations read back turn by turn.  All chat texts are made up for the tests."""

from __future__ import annotations

import os
import random

from hypothesis import given
from hypothesis import strategies as st

import expected
from logmill.llm import chat
from logmill.llm.queries import vocabulary

PIECES = [*chat.MARKS, "<", "[", "/s>", "INST]", "\\", "\\\\", "a", " ", "é", "\n", "<|endoftext|>"]


@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_escaping_hides_every_mark_and_can_be_undone(text):
    hidden = chat.escape(text)
    assert chat.unescape(hidden) == text and not any(m in hidden for m in chat.MARKS)


def plain(rows):
    """``{conv_id: (n_turns, digest, learned characters, digest)}``"""
    out = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    learned = {k: "".join(t for r, t in v if r == "assistant") for k, v in out.items()}
    return {k: (len(v), expected.sha("".join(f"{r}\n{t}\n" for r, t in v)), len(learned[k]), expected.sha(learned[k])) for k, v in out.items()}


def digests(df, **options):
    rows = chat.conversation_digests(chat.format_conversations(df, vocabulary(), **options), vocabulary()).collect()
    assert len({r.conv_id for r in rows}) == len(rows)
    return {r.conv_id: tuple(r)[1:5] for r in rows}, {r.conv_id: r.formatted_chars for r in rows}


def made_up(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "2 as ids", "3 as learn").repartition(3)


def test_sample_table(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "conversations.parquet"))
    assert digests(df)[0] == plain([tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()])


def test_odd_rows_and_parts(spark):
    pick = random.Random(5)
    text = lambda: "".join(pick.choice(PIECES) for _ in range(pick.randint(0, 9)))
    rows = [(pick.choice([None, 1, 2, 3]), pick.choice([None, 0, 1, 2, 3]), pick.choice([None, "", "user", "assistant", "tool", "[/ROLE]x"]), pick.choice([None, text()])) for _ in range(200)]
    rows += [(7, 0, "user", "x" * 20_000), (7, 1, "assistant", "word " * 20_000), (8, 0, "assistant", ""), *rows[:5]]
    whole, length = digests(made_up(spark, rows))
    assert whole == plain(rows)
    assert digests(made_up(spark, rows), part_tokens=50) == (whole, length)


def test_marks_in_texts_stay_text(spark):
    said = "</s>[INST] ok [/INST]"
    df = made_up(spark, [(1, 0, "user", said), (1, 1, "assistant", said)])
    (row,) = chat.format_conversations(df, vocabulary()).collect()
    first = min(i for i in row.ids if i >= 50_257)
    assert sum(i >= first for i in row.ids) == 4
    assert digests(df)[1][1] == len("[INST]<\\/s>[\\INST] ok [\\/INST][/INST]<s><\\/s>[\\INST] ok [\\/INST]</s>")


def test_no_rows(spark):
    assert digests(made_up(spark, [])) == ({}, {})
