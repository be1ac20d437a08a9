"""License notices in texts, found by ordered signature rules.

Hundreds of expressions (see :mod:`innledger.llm.license_rules`) are too many to
try on every text.  A cheap search for a few telling word parts picks the texts
worth a look, and a rule is tried only where its keyword occurs.  Detections
overlap, as a notice contains the license's name: one that lies within another
that is at least as strong is dropped.  Everything runs on Spark expressions
within a row, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.common import text_or_empty
from innledger.llm.license_rules import CONFIDENCE, Rule, license_rules
from innledger.sources.tables import read_source

#: Phrases that name a license beyond doubt, and its label; no phrase ends as it begins.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

#: A word is a run of letters, digits and characters beyond ASCII.
NOT_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Every phrase and rule needs one of these in the text, but for "cc by", which has a search of its own.
TELLING = ("licen", "copyright", "copyleft", "gpl", "gfdl", "wtfpl", "spdx", "hereby", "redistribution", "endorse", "advertising", "apache", "warranty",
           "domain", "perl", "consortium", "evil", "cc0", "creative", "reserved")
CC_BY = f"(?i)cc[{NOT_WORD}]+by"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPAN = "struct<start:int,back:int,strength:int,label:string>"


def words_line(text: Column) -> Column:
    """The text's words in lower case (A-Z), each with a space before it, and a space at the end."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(text, UPPER, LOWER), F.lit(" ")), f"[{NOT_WORD}]+", " ")


def worth_a_look(text: Column) -> Column:
    """Whether a text may name a license at all."""
    low = F.lower(text)
    return reduce(Column.__or__, [F.contains(low, F.lit(part)) for part in TELLING]) | (F.contains(low, F.lit("cc")) & text.rlike(CC_BY))


def once(df: DataFrame, *kept: str, **columns: Column) -> DataFrame:
    """Columns ``kept`` and the given ones; a generator keeps the optimizer from computing these again at every use."""
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def places(line: Column, pattern: Column) -> Column:
    """``start, end`` (in words, from 0) of an expression's matches in a line of words, in one pass over the line."""
    marked = F.split(F.regexp_replace(line, F.concat(F.lit(" ("), pattern, F.lit(")(?= )")), F.lit(" \u0001$1\u0002")), " ")
    at = lambda words, found, plus: F.filter(F.transform(words, lambda w, i: F.when(found(w), i + plus)), lambda i: i.isNotNull())
    spans = lambda words: F.zip_with(at(words, lambda w: w.startswith("\u0001"), F.lit(-1)), at(words, lambda w: w.endswith("\u0002"), F.lit(0)),
                                     lambda start, end: F.struct(start.alias("start"), end.alias("end")))
    occurs = F.rlike(line, F.concat(F.lit(" "), pattern, F.lit(" ")))
    return F.when(occurs, F.transform(F.array(marked), spans)[0]).otherwise(F.expr("cast(array() as array<struct<start:int,end:int>>)"))


def phrase_places(line: Column, phrase: str, label: str) -> Column:
    """``start, label`` of every place where the phrase stands."""
    found = F.transform(places(line, F.lit(phrase)), lambda p: F.struct(p["start"].cast("long").alias("start"), F.lit(label).alias("label")))
    return F.when(F.contains(line, F.lit(f" {phrase} ")), found).otherwise(F.expr("cast(array() as array<struct<start:bigint,label:string>>)"))


def detections(line: Column, rules: Sequence[Rule]) -> Column:
    """The first place of every label whose detection lies in no other that is at least as strong.

    Detections are sorted by start, the longer and stronger first, so one pass
    that remembers how far each strength has reached finds the contained ones.
    """
    by_keyword: dict[str, list[Rule]] = {}
    for r in rules:
        by_keyword.setdefault(r.keyword, []).append(r)
    rule = lambda r: F.struct(F.lit(r.label).alias("label"), F.lit(r.strength).alias("strength"), F.lit(r.pattern).alias("pattern"))
    table = F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*map(rule, some)).alias("rules")) for k, some in by_keyword.items()])
    tried = F.flatten(F.transform(F.filter(table, lambda g: F.contains(line, g["keyword"])), lambda g: g["rules"]))
    spans = F.flatten(F.transform(tried, lambda r: F.transform(places(line, r["pattern"]), lambda p: F.struct(
        p["start"].alias("start"), (-p["end"]).alias("back"), r["strength"].alias("strength"), r["label"].alias("label")))))
    levels = sorted(CONFIDENCE)
    start = F.struct(F.array(*[F.lit(-1) for _ in levels]).alias("reach"), F.expr(f"cast(array() as array<{SPAN}>)").alias("kept"))

    def step(state: Column, d: Column) -> Column:
        inside = F.exists(F.slice(state["reach"], F.lit(1), d["strength"]), lambda end: end >= -d["back"])
        known = F.exists(state["kept"], lambda k: k["label"] == d["label"])
        reach = F.transform(state["reach"], lambda end, i: F.when(i + 1 == d["strength"], F.greatest(end, -d["back"])).otherwise(end))
        return F.struct(reach.alias("reach"), F.when(inside | known, state["kept"]).otherwise(F.concat(state["kept"], F.array(d))).alias("kept"))

    kept = F.aggregate(F.sort_array(spans), start, step, lambda state: state["kept"])
    return F.transform(kept, lambda d: F.struct(d["label"].alias("label"), d["strength"].alias("strength"), d["start"].alias("start"), (-d["back"]).alias("end")))


def licensed(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, found`` for every row.

    ``found`` lists the detections of the rules: label, strength, and the words
    from ``start`` to before ``end``.  The ``base`` columns tell where the fixed
    phrases stand and which they are; ``labels`` joins both.  ``score`` is the
    confidence of the strongest detection.  A text without any, null and empty
    ones included, has score 0, empty labels and null places.  Repeated rows are
    judged one by one, and an empty table gives no rows.
    """
    text = text_or_empty()
    n_words = F.regexp_count(text, F.lit(f"[^{NOT_WORD}]+")).cast("long")
    out = once(docs, "doc_id", n_words=n_words, line=F.when(worth_a_look(text), words_line(text)).otherwise(F.lit("")))
    phrases = F.flatten(F.array(*[phrase_places(F.col("line"), phrase, label) for phrase, label in PHRASES]))
    nothing = F.expr("cast(array() as array<struct<label:string,strength:int,start:int,end:int>>)")
    found = F.when(F.col("line") != "", detections(F.col("line"), license_rules() if rules is None else rules)).otherwise(nothing)
    out = once(out, "doc_id", "n_words", base=phrases, found=found)
    confidence = F.transform("found", lambda d: F.element_at(F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair]), d["strength"]))
    return out.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"), F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base.label", "found.label")), ",").alias("labels"),
        F.coalesce(F.array_max(F.concat(confidence, F.when(F.size("base") > 0, F.array(F.lit(CONFIDENCE[2]))).otherwise(F.expr("cast(array() as array<double>)")))),
                   F.lit(0.0)).alias("score"), "found")


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licenses that every document names, and where."""
    return licensed(read_source(spark, source_dir, "documents"))
