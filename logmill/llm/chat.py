"""Chat turns to training tokens with a loss mask, and back.

Every text is encoded on its own and the marks around turns are put in as reserved ids, so no text can ever
turn into a mark, and a text's tokens don't depend on what stands beside it.  The marks also have a written
form.  Where a text holds such a form itself, a backslash goes behind its first character (one more, if
backslashes stand there already), so the written conversation can be read back as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.alignment import without_special
from logmill.llm.bpe import Codec, codec

#: The marks before and after a text, by role.  Other roles are written out between the marks of ``ROLE``.
TURNS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
ROLE = ("[ROLE]", "[/ROLE]")
OTHER_END = "[/TEXT]"
MARKS = [m for pair in (*TURNS.values(), ROLE) for m in pair] + [OTHER_END]

_WRITTEN = "|".join(re.escape(m[0]) + r"(?:\\*)" + re.escape(m[1:]) for m in MARKS)
_ESCAPE, _UNESCAPE = re.compile(rf"(?=({_WRITTEN}))(.)"), re.compile(rf"(?=({_WRITTEN}))(.)\\")


def escape(text: str) -> str:
    """``text`` without any mark's written form."""
    return _ESCAPE.sub(r"\2\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\2", text)


class Template:
    """Turns to tokens and back; the marks have the ids after the vocabulary's last."""

    def __init__(self, tokenizer: Codec):
        self.codec, self.first = tokenizer, tokenizer.bpe.n_vocab
        self.ids = {m: self.first + i for i, m in enumerate(MARKS)}

    def segments(self, role: str, text: str) -> list[tuple[np.ndarray, bool]]:
        """A turn's parts in order: their ids, and whether the model is to learn them."""
        mark, text = lambda m: (np.array([self.ids[m]]), False), self.codec.encode(escape(text))
        if role in TURNS:
            before, after = TURNS[role]
            return [mark(before), (text, role == "assistant"), mark(after)]
        return [mark(ROLE[0]), (self.codec.encode(escape(role)), False), mark(ROLE[1]), (text, False), mark(OTHER_END)]

    def assemble(self, parts: list[tuple[np.ndarray, bool]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and whether each is to be learned: a running sum of the starts and ends of learned parts."""
        ids = np.concatenate([p for p, _ in parts])
        ends = np.cumsum([len(p) for p, _ in parts])
        steps = np.zeros(len(ids) + 1, np.int64)
        learned = np.array([x for _, x in parts])
        np.add.at(steps, (ends - [len(p) for p, _ in parts])[learned], 1)
        np.add.at(steps, ends[learned], -1)
        return ids, np.cumsum(steps)[:-1] > 0

    def written(self, ids: np.ndarray) -> str:
        """The tokens as text, marks in their written form."""
        at = np.flatnonzero(ids >= self.first)
        text = [self.codec.decode(part[1:] if i else part) for i, part in enumerate(np.split(ids, at))]
        return text[0] + "".join(MARKS[m - self.first] + t for m, t in zip(ids[at].tolist(), text[1:]))

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Role and text of every turn, read from the ids."""
        at = np.flatnonzero(ids >= self.first)
        opened, role, out = {before: r for r, (before, _) in TURNS.items()}, "", []
        for mark, start, end in zip((ids[at] - self.first).tolist(), (at + 1).tolist(), [*at[1:].tolist(), len(ids)]):
            mark = MARKS[mark]
            if mark in opened or mark in ROLE:
                text = unescape(self.codec.decode(ids[start:end]))
            if mark == ROLE[0]:
                role = text
            elif mark in opened or mark == ROLE[1]:
                out.append((opened.get(mark, role), text))
        return out


def format_conversations(turns: DataFrame, vocabulary: str, part_tokens: int = 1_000_000) -> DataFrame:
    """``conv_id, part, ids, learn``: each conversation's tokens in order, and which of them the model is to learn.

    ``turns`` has ``conv_id, turn, role, text``.  Turns go by ``turn`` (null first), equal ones by role and text;
    repeated rows stay.  A null role or text counts as an empty one, and a null ``conv_id`` as an id of its own.
    Only the texts of the role ``assistant`` are learned, without the marks around them.

    A conversation is one row, unless it has more than ``part_tokens``: then it continues in further parts, cut
    between turns, so a task never holds more than one part.  The rows of a conversation follow each other.
    """
    shared = turns.sparkSession.sparkContext.broadcast(without_special(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(codec(shared.value))
        done, size = [], 0
        key, part, parts = None, 0, []

        def finish() -> None:
            nonlocal size
            ids, learn = template.assemble(parts)
            done.append((key, part, ids.astype(np.int32), learn))
            size += len(ids)

        def rows() -> pa.RecordBatch:
            keys, numbers, ids, learn = zip(*done)
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (ids, learn)]
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(numbers, pa.int32()), *lists], names=["conv_id", "part", "ids", "learn"])

        tokens = 0
        for batch in batches:
            kind = batch["conv_id"].type
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if parts and (conv != key or tokens >= part_tokens):
                    finish()
                    part, parts, tokens = part + 1 if conv == key else 0, [], 0
                if size >= part_tokens:
                    yield rows()
                    done, size = [], 0
                key = conv
                new = template.segments(role, text)
                parts += new
                tokens += sum(len(p) for p, _ in new)
        if parts:
            finish()
        if done:
            yield rows()

    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    # Sorting within hash partitions streams through even a huge conversation; only its tokens' order needs one task.
    ordered = turns.select("conv_id", "turn", *filled).repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, part int, ids array<int>, learn array<boolean>")


def conversation_digests(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``, read back from the tokens.

    ``formatted`` is the result of ``format_conversations``.  The first digest is that of role, line break, text,
    line break of every turn, the second that of all learned text; ``loss_chars`` is the latter's length, and
    ``formatted_chars`` that of the written conversation with its marks.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(without_special(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, last = Template(codec(shared.value)), None
        row = lambda r: (r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5])
        for batch in batches:
            kind, done = batch["conv_id"].type, []
            for i, (conv, part) in enumerate(zip(batch["conv_id"].to_pylist(), batch["part"].to_pylist())):
                if part == 0:
                    done += [row(last)] if last else []
                    last = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, learn = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("ids", "learn"))
                turns = template.turns(ids)
                learned = "".join(unescape(template.codec.decode(r)) for r in np.split(ids, np.flatnonzero(np.diff(learn)) + 1)[int(not learn[0])::2])
                last[1] += len(turns)
                last[2].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                last[3] += len(learned)
                last[4].update(learned.encode())
                last[5] += len(template.written(ids))
            yield table(done, kind)
        if last:
            yield table([row(last)], kind)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    table = lambda rows, kind: pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], t) for i, t in enumerate([kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])], names=names)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
