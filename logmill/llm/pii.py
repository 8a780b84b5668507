"""Personal data: exact patterns, then sanitisation of the words beside them by information theory.

Masking a phone number is not enough when the words beside it give its owner away.  The corpus itself
tells which words do: a term discloses an entity when the two occur together far more often than chance.
The measure is pointwise mutual information divided by the entity's own information content, so 1 means
that the term never occurs without the entity.  Terms beyond the first threshold are generalised to their
word class and beyond the second removed.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.columns import NO_SPANS, gated, in_order, let, redact, regex_spans
from logmill.session import checkpoint_root

# A match can begin only where a run of its first characters begins, or right after the match before it.
# Saying so keeps long runs without a match from being searched once per character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds: every second digit from the right counts twice."""
    def add(total: Column, i: Column) -> Column:
        d = digits.substr(-i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        F.split(value, r"\."), lambda p: F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255)


def find_personal_data(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, card numbers and phone numbers, by start."""
    card = lambda v: let(_digits(v), lambda d: F.length(d).between(12, 19) & passes_luhn(d))
    return in_order(
        gated(text, ["@"], regex_spans(text, EMAIL, "email", 0)),
        regex_spans(text, IP, "ip", 1, _is_ip),
        F.filter(regex_spans(text, CARD, "card", 2, lambda v: F.length(v) >= 12), lambda s: card(s["value"])),
        gated(text, ["+"], regex_spans(text, PHONE, "phone", 3, lambda v: F.length(_digits(v)).between(9, 15))),
    )


def _terms(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), NOT_WORD)), "")


def _entity(span: Column) -> Column:
    """Kind and value of personal data, the same for all its spellings."""
    return F.concat_ws(":", span["kind"], F.when(span["kind"].isin("card", "phone"), _digits(span["value"])).otherwise(F.lower(span["value"])))


def _disclosure(both: Column) -> Column:
    """How far a term in ``n_term`` of ``n`` documents gives away an entity in ``n_entity``, ``both`` of them shared.

    How likely the entity is beside the term is estimated with one more document, in which it is as likely as
    anywhere: a pair seen once then counts for less than one that always recurs.
    """
    share = F.col("n_entity") / F.col("n")
    return F.coalesce(F.try_divide(F.log((both + share) / (F.col("n_term") + 1) / share), -F.log(share)), F.lit(0.0))


def disclosing_terms(found: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """``_row, term, disclosure``: the words of each document in ``found`` that disclose an entity in it by ``least`` or more.

    All counts are numbers of documents over the whole corpus, ``docs``.  Entities that occur in the same
    documents are disclosed alike, so they are measured once, as a group.
    """
    seen = found.select("_row", F.explode(F.array_distinct(F.transform("base", lambda s: _entity(s)))).alias("entity"))
    places = seen.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.bit_xor(F.xxhash64("_row")).alias("group"),
                                        F.bit_xor(F.xxhash64("_row", F.lit(1))).alias("group2"))
    groups = seen.join(places, "entity").select("_row", "group", "group2", "n_entity").distinct()
    n = docs.agg(F.count(F.lit(1)).cast("double").alias("n"))
    n_term = docs.select(F.explode(_terms(F.col("_text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    # Frequent words cannot disclose rare entities, however often they meet.
    pairs = (found.select("_row", F.explode(_terms(F.col("_text"))).alias("term")).join(n_term, "term")
             .join(groups.join(F.broadcast(n)), "_row").where(_disclosure(F.least("n_entity", "n_term")) >= least).checkpoint())
    both = pairs.groupBy("group", "group2", "term").agg(F.count(F.lit(1)).alias("both"))
    return (pairs.join(both, ["group", "group2", "term"]).withColumn("disclosure", _disclosure(F.col("both")))
            .where(F.col("disclosure") >= least).groupBy("_row", "term").agg(F.max("disclosure").alias("disclosure")))


def _term_spans(text: Column, base: Column, kinds: Column) -> Column:
    """Spans of every occurrence of the words in the map ``kinds``, outside the personal data itself."""
    words = F.filter(regex_spans(text, WORD, "term", 9), lambda w: F.map_contains_key(kinds, F.lower(w["value"])))
    outside = F.filter(words, lambda w: ~F.exists(base, lambda o: (o["start"] < w["end"]) & (w["start"] < o["end"])))
    return F.transform(outside, lambda w: F.struct(
        w["start"].alias("start"), w["rank"].alias("rank"), w["end"].alias("end"),
        F.element_at(kinds, F.lower(w["value"])).alias("kind"), F.lower(w["value"]).alias("value")))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """``id, base, terms``: spans of personal data and of the words that disclose it, one row per input row.

    A term span has kind ``term`` (to generalise) or ``drop`` (to remove).  A null text has no spans.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("_text"))
    found = (texts.withColumn("base", find_personal_data(F.col("_text")))
             .select(id_col, "base", F.when(F.size("base") > 0, F.col("_text")).alias("_text"))
             .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    strong = disclosing_terms(found.where("_text is not null"), texts, generalise)
    kinds = strong.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct(
        "term", F.when(F.col("disclosure") >= remove, "drop").otherwise("term")))).alias("_kinds"))
    spans = F.when(F.col("_kinds").isNotNull(), _term_spans(F.col("_text"), F.col("base"), F.col("_kinds")))
    return found.join(kinds, "_row", "left").select(id_col, "base", F.coalesce(spans, F.array().cast(NO_SPANS)).alias("terms"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with personal data named by kind, disclosing terms generalised, the strongest ones removed."""
    return redact(text, spans, lambda s: F.when(s["kind"] == "drop", "").when(
        s["kind"] == "term", F.when(s["value"].rlike("^[0-9]+$"), "[NUMBER]").otherwise("[WORD]"))
        .otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
