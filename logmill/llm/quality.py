"""Quality rules whose limits come from the corpus: quantile sketches per language and source.

Fixed cutoffs suit one language or one source and fail the next.  Here each group of documents sets its
own limits: a KLL sketch per feature and (language, source) tells what is usual there, and a document is
rejected when a feature lies far above that.  Sketches merge, so each language and the whole corpus have
limits too, and a group leans on them the more, the fewer documents it has.  Everything is a column
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.columns import let
from logmill.operators.planning import broadcast_if_small, materialize_row
from logmill.session import checkpoint_root

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"

#: Feature -> the quantile up to which values are usual, how many times its distance from the median may be
#: added to it, and what may be added in any case, so that a single symbol or line never decides.
USUAL = {"symbol_share": (0.8, 5, 0.02), "upper_share": (0.8, 5, 0.02), "repeated_line_share": (0.99, 2, 0.05)}


def _repeated_words(words: Column) -> Column:
    """Words lying in a three-word window that the text holds twice or more."""
    grams = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(words, 1, F.size(words) - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))

    def covered(g: Column) -> Column:
        ordered = F.array_sort(F.transform(g, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        twice = let(ordered, lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(places, zero, lambda a, p: F.struct(
            (p + 3).alias("end"), (a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n")))["n"]

    return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("bigint")).otherwise(covered(g)))


def text_features(text: Column) -> Column:
    """Struct of counts over the whole text: words are runs of characters other than ASCII white space.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_upper, n_lines``; all 0 for a null text.
    """
    def counts(t: Column) -> Column:
        words = let(F.btrim(t, F.lit(SPACE)), lambda b: F.when(F.length(b) == 0, F.array().cast("array<string>")).otherwise(F.split(b, SPACES)))
        lines = F.filter(F.split(t, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
        return let(words, lambda w: let(lines, lambda ls: let(F.array_join(w, ""), lambda joined: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(joined).cast("bigint").alias("word_chars"),
            (F.length(joined) - F.length(F.regexp_replace(joined, "[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            (F.length(joined) - F.length(F.regexp_replace(joined, "[A-Z]+", ""))).cast("bigint").alias("n_upper"),
            F.size(ls).cast("bigint").alias("n_lines")))))

    return let(F.coalesce(text, F.lit("")), counts)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct column ``_q``: the text's counts, its shares and the base verdict."""
    f = F.col("_f")
    share = lambda a, b: F.coalesce(F.try_divide(f[a].cast("double"), f[b].cast("double")), F.lit(0.0))
    few_or_repeated = (f["n_words"] < 50) | (100 * f["n_repeat_words"] > 50 * f["n_words"])
    return docs.withColumn("_f", text_features(F.col(text_col))).withColumn("_q", F.struct(
        "_f.*", share("n_symbols", "word_chars").alias("symbol_share"), share("n_upper", "word_chars").alias("upper_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"), few_or_repeated.alias("base_failed"))).drop("_f")


def group_limits(measured: DataFrame, lang_col: str = "lang", source_col: str = "source", steady: int = 50) -> DataFrame:
    """One row per (language, source) with a limit for each feature; a missing language or source counts as an empty one.

    Only documents within the base rules count.  A limit is a weighted mean: with n documents, a group's own
    limit weighs n and that of its language ``steady``; a language leans on the whole corpus in the same way.
    So limits move little by little as a group grows.
    """
    keys = measured.select(F.coalesce(lang_col, F.lit("")).alias("_lang"), F.coalesce(source_col, F.lit("")).alias("_source"), "_q")
    fine = ~F.col("_q.base_failed")
    sketches = keys.groupBy("_lang", "_source").agg(
        F.count_if(fine).alias("_n"), *[F.kll_sketch_agg_double(F.when(fine, F.col(f"_q.{c}")), 2000).alias(c) for c in USUAL])

    def merged(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(F.sum("_n").alias("_n"), *[F.kll_merge_agg_double(c).alias(c) for c in USUAL])

    def own(c: str) -> Column:
        level, stretch, least = USUAL[c]
        at = lambda q: F.kll_sketch_get_quantile_double(F.col(c), F.lit(q))
        return F.when(F.col("_n") > 0, at(level) + stretch * (at(level) - at(0.5)) + least)

    def leaning(df: DataFrame, wider: DataFrame, *on: str) -> DataFrame:
        """Each limit of ``df`` drawn towards that of the wider group."""
        wide = wider.select(*on, *[F.col(f"{c}_limit").alias(f"{c}_wide") for c in USUAL])
        both = df.join(wide, list(on)) if on else df.crossJoin(F.broadcast(wide))
        mean = lambda c: (F.coalesce(F.col("_n") * own(c), F.lit(0.0)) + steady * F.col(f"{c}_wide")) / (F.col("_n") + steady)
        return both.withColumns({f"{c}_limit": mean(c) for c in USUAL})

    langs = merged(sketches, "_lang")
    corpus = merged(langs).withColumns({f"{c}_limit": own(c) for c in USUAL})
    return leaning(sketches, leaning(langs, corpus), "_lang").select("_lang", "_source", *[f"{c}_limit" for c in USUAL])


def judge(measured: DataFrame, limits: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``measured`` with ``_kept``: the base verdict holds and no feature exceeds the limit of its group."""
    left = measured.withColumns({"_lang": F.coalesce(lang_col, F.lit("")), "_source": F.coalesce(source_col, F.lit(""))})
    fine = ~F.col("_q.base_failed")
    for c in USUAL:
        fine = fine & ~F.coalesce(F.col(f"_q.{c}") > F.col(f"{c}_limit"), F.lit(False))
    return left.join(limits, ["_lang", "_source"], "left").withColumn("_kept", fine).drop("_lang", "_source")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts, shares, limits and ``kept``.  A null text has no words and fails."""
    checkpoint_root(docs.sparkSession)
    measured = measure(docs.select(id_col, "lang", "source", text_col), text_col).drop(text_col).checkpoint()
    return judge(measured, group_limits(measured)).select(
        id_col, "_q.*", F.col("_kept").alias("kept"), *[f"{c}_limit" for c in USUAL])


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, every column as it was.  A null or empty text has no words and fails; equal rows fare alike.

    Texts are measured once for the limits and once for the verdict, instead of being stored in between, and
    stay where they are: the limits, a row per language and source, go to them.
    """
    checkpoint_root(docs.sparkSession)
    narrow = docs.select("lang", "source", F.col(text_col).alias("text"))
    limits = group_limits(materialize_row(measure(narrow).select("lang", "source", "_q"))).checkpoint()
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), "lang", "source", F.col(text_col).alias("_text"))
    measured = materialize_row(measure(whole, "_text").select("_doc", "lang", "source", "_q"))
    return judge(measured, broadcast_if_small(limits)).where("_kept").select("_doc.*")
