"""Document quality by weak supervision.

Rules look at a whole text and vote good, vote bad or abstain.  How often the
rules agree tells how accurate each one is, without any labelled document:
expectation-maximisation alternates between the chance that a document is good
given its votes, and how often each rule votes either way on good and on bad
documents given those chances.  A document is kept when its posterior chance of
being good is high enough, so one unlucky rule does not reject it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.common import stored, text_or_empty, without_spaces
from innledger.sources.tables import read_source

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: A document is kept when its posterior probability of being good reaches this.
MIN_PROBABILITY = 0.6
#: Before anything is learned, a vote is so much more frequent among good and among bad documents than among all.
TRUST = {"+": (1.6, 0.4), "0": (1.0, 1.0), "-": (0.4, 1.6)}

#: Rules as (name, measure, vote good up to, vote bad from); in between, and where a bound is None, a rule abstains.
RULES = (
    ("letters", "1 - n_letters / word_chars", 0.08, 0.2),
    ("symbols", "n_symbols / n_words", None, 0.3),
    ("symbol_share", "n_symbols / word_chars", None, 0.08),
    ("exclamation", "n_exclaims / n_words", None, 0.3),
    ("capitals", "n_capitals / word_chars", None, 0.5),
    ("repeated_words", "n_repeat_words / n_words", None, 0.4),
    ("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", None, 0.6),
    ("word_length", "abs(word_chars / n_words - 6.5)", None, 4.5),
)


def _repeat_words(hashes: Column, ordered: Column) -> Column:
    """Words covered by 3-word windows that occur more than once, from window hashes sorted with their positions."""
    twice = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]))
    return F.sort_array(F.transform(twice, lambda x: x["at"]))


def measured(docs: DataFrame) -> DataFrame:
    """Add what the rules look at: counts over the whole text, all long.

    Words are runs of characters other than ASCII white space.  A null text
    counts as empty, and all counts of an empty text are 0.  Existing columns
    of the same names are replaced.
    """
    text = F.col("_text")
    word = F.col("_words")
    out = docs.withColumn("_text", text_or_empty()).withColumn(
        "_words", F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != ""))
    # equal windows are found by a 64-bit hash; within one text a collision is out of reach
    out = out.withColumn("_hashes", F.when(F.size(word) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(word) - 3), lambda i: F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)))))
    hashes = F.col("_hashes")
    out = out.withColumn("_ordered", F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(
        F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    out = out.withColumn("_again", _repeat_words(hashes, F.col("_ordered")))
    again = F.col("_again")
    covered = F.aggregate(F.transform(again, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(again, i + 1) - p, F.lit(3)))),
                          F.lit(0), lambda total, n: total + n)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    out = out.withColumn("_lines", lines)

    def count_of(characters: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))

    counts = {
        "n_words": F.size(word),
        "word_chars": F.length(without_spaces(text)),
        "n_symbols": count_of(f"[{SYMBOLS}]"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_exclaims": count_of("!"),
        "n_capitals": count_of("\\p{Lu}"),
        "n_letters": count_of("\\p{L}"),
    }
    out = out.withColumns({k: v.cast("long") for k, v in counts.items()})
    return out.drop("_text", "_words", "_hashes", "_ordered", "_again", "_lines")


def votes(rules: Sequence[tuple] = RULES) -> Column:
    """One character for each rule: ``+`` good, ``-`` bad, ``0`` abstains (as all do on an empty text)."""
    return F.concat(*[
        F.when(F.col("n_words") == 0, "0").when(F.expr(measure) <= good, "+").when(F.expr(measure) >= bad, "-").otherwise("0")
        for _, measure, good, bad in rules])


def vote_posteriors(patterns: dict[str, int], rounds: int = 200, smoothing: float = 5.0) -> dict[str, float]:
    """Chance of being good for each pattern of votes, given how many documents show it.

    Each rule has a rate of good votes, bad votes and abstentions among good
    documents, and one among bad documents; so a rule that can only vote bad
    gets a learned weight too.  Rules are taken to err independently.  The
    first round trusts each equally, and so do small corpora (``smoothing``
    sets how many documents that belief weighs).  The work depends on the
    number of patterns (3 to the number of rules at most), not of documents.
    """
    if not patterns:
        return {}
    total = sum(patterns.values())
    belief = []  # of each rule: vote -> its rates among good and among bad documents
    for votes_of_rule in zip(*patterns):
        seen = {v: 1 + sum(n for n, x in zip(patterns.values(), votes_of_rule) if x == v) for v in TRUST}
        belief.append(_rates({v: [n * t for t in TRUST[v]] for v, n in seen.items()}))
    rates, prior = belief, 0.7
    posterior: dict[str, float] = {}
    for _ in range(rounds):
        weights = [{v: math.log(good / bad) for v, (good, bad) in r.items()} for r in rates]
        for w in weights:  # no vote speaks against what it says, which keeps "good" from meaning "bad"
            w["+"], w["-"] = max(0.0, w["+"]), min(0.0, w["-"])
        for p in patterns:
            odds = math.log(prior / (1 - prior)) + sum(w[v] for w, v in zip(weights, p))
            posterior[p] = 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))
        prior = (sum(n * posterior[p] for p, n in patterns.items()) + 7 * smoothing) / (total + 10 * smoothing)
        rates = []
        for j, believed in enumerate(belief):
            sums = {v: [smoothing * x for x in pair] for v, pair in believed.items()}
            for p, n in patterns.items():
                sums[p[j]][0] += n * posterior[p]
                sums[p[j]][1] += n * (1 - posterior[p])
            rates.append(_rates(sums))
    return posterior


def _rates(sums: dict[str, list[float]]) -> dict[str, list[float]]:
    """Each vote's share of the votes among good and among bad documents."""
    totals = [sum(column) for column in zip(*sums.values())]
    return {v: [x / t for x, t in zip(pair, totals)] for v, pair in sums.items()}


def judged(docs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Add the counts of ``measured``, ``votes``, ``good_probability``, ``base_failed`` and ``kept``.

    Texts under 50 words, or of which over half the words lie in repeated
    3-word windows, fail outright; the others are kept by their posterior.
    Rows are judged one by one: repeated rows get the same verdict, and an
    empty table gives an empty result.
    """
    out = stored(measured(docs).withColumn("votes", votes()), "quality")
    counted = {r["votes"]: r["count"] for r in out.groupBy("votes").count().collect()}  # at most 3 to the number of rules
    chances = vote_posteriors(counted)
    chance = F.lit(None).cast("double")
    if chances:
        chance = F.create_map(*[F.lit(x) for pair in sorted(chances.items()) for x in pair])[F.col("votes")]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (out.withColumn("good_probability", chance).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= min_probability)))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns only."""
    taken = docs.select(F.struct("*").alias("_row"), F.col("text"))
    return judged(taken).where("kept").select("_row.*")


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability", "votes")
