"""Column helpers shared by the text scans: bound values, regex spans with positions, digests, redaction.

A span is ``struct<start, end, kind, value>``: code points of the text, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,value:string>"
NO_SPANS = f"array<{SPAN}>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def running_sum(steps: Column, block: int = 256) -> Column:
    """Prefix sums of an integer array, each including its own element.

    Sums are taken block by block, so a text with very many matches costs little more than one with few.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def sums(s: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(s) - 1) / block).cast("int"))
        sizes = F.transform(blocks, lambda b: total(F.slice(s, b * block + 1, F.lit(block))))
        before = F.aggregate(
            sizes,
            F.struct(F.lit(0).cast("bigint").alias("sum"), F.array().cast("array<bigint>").alias("all")),
            lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.concat(a["all"], F.array(a["sum"])).alias("all")),
        )["all"]
        return let(before, lambda offsets: F.transform(s, lambda _, i: F.get(offsets, F.floor(i / block).cast("int"))
                   + total(F.slice(s, F.floor(i / block).cast("int") * block + 1, i % block + 1))))

    return let(steps, lambda s: F.when(F.size(s) == 0, F.array().cast("array<bigint>")).otherwise(sums(s)))


def regex_spans(text: Column, pattern: str, kind: str, rank: int,
                keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` whose text satisfies ``keep``.

    Positions come from the lengths of the matches and of the pieces between them, so no match is
    searched for twice.  Spans that start together sort by ``rank``.
    """
    def place(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        gaps = let(between, lambda b: F.transform(found, lambda m, i: F.length(F.get(b, i))
                   + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0)))
        return let(running_sum(gaps), lambda at: F.transform(found, lambda m, i: F.struct(
            F.get(at, i).alias("start"), F.lit(rank).alias("rank"), (F.get(at, i) + F.length(m)).alias("end"),
            F.lit(kind).alias("kind"), m.alias("value"))))

    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) == 0, F.array().cast(NO_SPANS)).otherwise(place(found)))
    return F.filter(spans, lambda s: keep(s["value"])) if keep else spans


def gated(text: Column, triggers: Sequence[str], spans: Column) -> Column:
    """``spans``, computed only for texts holding one of the ``triggers``."""
    hit = F.lit(False)
    for t in triggers:
        hit = hit | F.contains(text, F.lit(t))
    return F.when(hit, spans).otherwise(F.array().cast(NO_SPANS))


def in_order(*spans: Column) -> Column:
    """All spans in one array, by start and then by rank."""
    return F.array_sort(F.concat(*spans))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def running_max(values: Column, block: int = 256) -> Column:
    """The largest element up to each element of an array, found block by block as in ``running_sum``."""
    def largest(s: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(s) - 1) / block).cast("int"))
        tops = F.transform(blocks, lambda b: F.array_max(F.slice(s, b * block + 1, F.lit(block))))
        before = let(tops, lambda t: F.transform(t, lambda _, b: F.array_max(F.slice(t, F.lit(1), b))))
        return let(before, lambda t: F.transform(s, lambda _, i: F.greatest(
            F.get(t, F.floor(i / block).cast("int")), F.array_max(F.slice(s, F.floor(i / block).cast("int") * block + 1, i % block + 1)))))

    return let(values, lambda s: F.when(F.size(s) > 0, largest(s)).otherwise(s))


def redact(text: Column, spans: Column, label: Callable[[Column], Column], chunk: int = 4096) -> Column:
    """``text`` with every span replaced by ``label(span)``; of overlapping spans the first names the whole run.

    Finding a position in a string means counting its characters from the start.  So the text is cut into
    chunks once, and each piece between spans is looked for in its own chunks only.
    """
    def pieces(chunks: Column, s: Column, ends: Column) -> Column:
        def part(a: Column, b: Column) -> Column:
            first = F.floor(a / chunk).cast("int")
            near = F.array_join(F.slice(chunks, first + 1, F.floor(b / chunk).cast("int") - first + 1), "")
            return near.substr((a % chunk + 1).cast("int"), (b - a).cast("int"))

        end = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0).cast("bigint"))
        between = F.transform(s, lambda x, i: F.when(x["start"] >= end(i), F.concat(part(end(i), x["start"]), label(x))).otherwise(""))
        return F.concat(F.array_join(between, ""), part(end(F.size(s)), F.length(text).cast("bigint")))

    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    whole = let(F.array_sort(spans), lambda s: let(running_max(F.transform(s, lambda x: x["end"])), lambda ends: let(cut, lambda c: pieces(c, s, ends))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
