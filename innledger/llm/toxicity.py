"""Toxicity scores from a learned lexicon, tolerant of misspellings and aware of quotation.

The lexicon holds words and word stems that labelled toxic texts use and clean
ones do not.  It is kept as a trie, and every word of a text becomes a
Levenshtein automaton that accepts what lies within one edit of it; running
both together finds the terms that a word may stand for without comparing it
with each term.  Words around a hit tell quotation from abuse: a term inside
quotation marks or after a reporting verb counts for less, one aimed at the
reader for more.  A logistic model turns the sum of a text's hits into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.common import stored
from innledger.sources.tables import read_source

#: The model is fitted on at most this many labelled documents, chosen by a hash of their ids.
FIT_DOCUMENTS = 20_000
MIN_STEM, MAX_STEM = 4, 8
#: Share of the documents with a term that have to be toxic.
MIN_SHARE = 0.7
#: Terms of fewer letters have too many innocent neighbours to be matched with an edit.
MIN_FUZZY = 5
THRESHOLD = 0.3
#: A term held by this many toxic texts or fewer says nothing next to better-backed ones.
CHANCE = 4
#: Bias and weight of hits before any label is seen.
PRIOR = (-3.0, 5.0)
WINDOW = 60  # characters looked at on either side of a hit
QUOTED, AIMED = 0.25, 1.5

NO_MATCH = (2, frozenset())
WORD = re.compile(r"[^\W\d_]+")
#: Two words with one digit or symbol between them, which may stand for a letter; an apostrophe does not.
JOINED = re.compile(r"(?<![^\W\d_])(?=([^\W\d_]+[^\s'’](?<![^\W\d_])[^\W\d_]+))")
REPORTING = re.compile(r"\b(said|says|called|calls|wrote|quoted?|sagte?|nannte|schrieb|dit|appel[ée]+|dijo|llam[óo])\b")
AIMED_AT = re.compile(r"\b(you|your|you're|du|dich|dein|ihr|tu|te|toi|vous|usted|eres)\b")
PUNCTUATION = ".,;:!?()\"'-"
OPENING, CLOSING = "\"“„«‘", "\"”“»’"


@dataclass
class Lexicon:
    """Terms as a trie; a term with ``*`` at its end is a stem and matches longer words."""

    terms: list[str]
    weights: tuple[float, float] = PRIOR  # bias, hits
    strict: frozenset[str] = frozenset()  # terms that clean words resemble: matched exactly only
    strengths: dict[str, float] = field(default_factory=dict)  # how much a hit of a term counts, 1 if it isn't listed

    def __post_init__(self) -> None:
        # half of a term to the trie of its other halves; the second halves are read from the end of a word
        self.fronts: dict[str, dict] = {}
        self.backs: dict[str, dict] = {}
        self.stem_backs: dict[str, dict] = {}
        for term in self.terms:
            letters = term.rstrip("*")
            half = len(letters) // 2
            _insert(self.fronts.setdefault(letters[:half], {}), letters[half:], term[-1:] == "*", term)
            if len(letters) >= MIN_FUZZY:
                backs = self.stem_backs if term[-1:] == "*" else self.backs
                _insert(backs.setdefault(letters[half:], {}), letters[:half][::-1], False, term)
        self.front_sizes, self.back_sizes, self.stem_back_sizes = (
            sorted(set(map(len, halves))) for halves in (self.fronts, self.backs, self.stem_backs))
        self.seen: dict[str, tuple[int, frozenset[str]]] = {}

    def match(self, word: str) -> tuple[int, frozenset[str]]:
        """Edits and terms: 0 if the word is a term or begins with a stem, 1 if one edit makes it so, else 2."""
        if word not in self.seen:
            if len(self.seen) > 1_000_000:
                self.seen.clear()
            self.seen[word] = self._match(word)
        return self.seen[word]

    def _match(self, word: str) -> tuple[int, frozenset[str]]:
        # one edit spares either half of a term, so the automaton only runs beyond a half that the word has
        near = set()
        for k in self.front_sizes:
            if word[:k] in self.fronts:
                for edits, term in _within_one_edit(self.fronts[word[:k]], word[k:]):
                    if not edits:
                        return 0, frozenset([term])
                    near.add(term)
        for k in self.back_sizes:
            if word[-k:] in self.backs:
                near.update(term for _, term in _within_one_edit(self.backs[word[-k:]], word[:-k][::-1]))
        for k in self.stem_back_sizes:
            for at in range(max(k - 2, 0), k + 2):  # the first half has k or k - 1 letters, and an edit moves its end by one
                if word[at:at + k] in self.stem_backs:
                    near.update(term for _, term in _within_one_edit(self.stem_backs[word[at:at + k]], word[:at][::-1]))
        near = frozenset(t for t in near if len(t.rstrip("*")) >= MIN_FUZZY and t not in self.strict)
        return (1, near) if near else NO_MATCH

    def hits(self, text: str | None) -> float:
        """Terms in the text, misspelled ones too, each weighed by its own strength and its surroundings."""
        lower = (text or "").lower()
        found = {w: max(self.strengths.get(t, 1.0) for t in self.match(w)[1]) for w in words_of(lower) if self.match(w)[0] < 2}
        if not found:
            return 0.0
        places = [(*m.span(), found[m[0]]) for m in WORD.finditer(lower) if m[0] in found]
        taken = {at for at, _, _ in places} | {to for _, to, _ in places}
        for m in JOINED.finditer(lower) if not all(map(str.isalpha, found)) else ():
            at, to = m.span(1)
            if m[1] in found and at not in taken and to not in taken:  # neither of the two words is a hit by itself
                places.append((at, to, found[m[1]]))
                taken |= {at, to}
        return sum(s * context_weight(lower[max(0, at - WINDOW):at], lower[to:to + WINDOW]) for at, to, s in places)

    def score(self, hits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * np.log1p(hits), -30, 30)))


def words_of(lower: str) -> set[str]:
    """The words of a text, and those that a digit or symbol in place of a letter splits."""
    out = set()
    for part in {p.strip(PUNCTUATION) for p in set(lower.split())}:
        if part.isalpha():
            out.add(part)
        else:
            out.update(WORD.findall(part), JOINED.findall(part))
    return out


def _insert(trie: dict, letters: str, stem: bool, term: str) -> None:
    for c in letters:
        trie = trie.setdefault(c, {})
    trie["*" if stem else "$"] = term


def _within_one_edit(trie: dict, word: str) -> Iterator[tuple[int, str]]:
    """Edits and terms: 0 for what the word is or, for a stem, begins with; 1 for what it is or begins with after one edit."""
    # bit i of a state: i letters of the word are read, without an edit (exact) or with one (edited)
    reads: dict[str, int] = {}
    for i, c in enumerate(word):
        reads[c] = reads.get(c, 0) | 1 << i
    end = 1 << len(word)
    todo = [(trie, 1, 2)]
    while todo:
        node, exact, edited = todo.pop()
        for c, child in node.items():
            if c in "*$":
                if exact and (c == "*" or exact & end):
                    yield 0, child
                elif edited & (2 * end - 1 if c == "*" else end):
                    yield 1, child
                continue
            read = reads.get(c, 0)
            ahead = (exact & read) << 1
            other = ((edited & read) << 1 | exact | exact << 1 | ahead << 1) & (2 * end - 1)
            if ahead or other:
                todo.append((child, ahead, other))


def context_weight(before: str, after: str) -> float:
    """How much a term counts, given the text on its two sides."""
    opened = max(before.rfind(c) for c in OPENING)
    if opened >= 0 and any(c in after for c in CLOSING) and not any(c in before[opened + 1:] for c in CLOSING):
        return QUOTED
    if REPORTING.search(before):
        return QUOTED
    return AIMED if AIMED_AT.search(before[-20:] + " " + after[:20]) else 1.0


def learn(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> Lexicon:
    """Lexicon and weights from ``doc_id, text, toxic``; without toxic examples nothing is ever toxic.

    A term has to be rarer in clean texts than in toxic ones by more than
    chance explains, given how many terms are tried.
    """
    labelled = labelled.where("toxic is not null")
    part = fit_documents / max(labelled.count(), fit_documents, 1)
    sample = stored(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)), "toxicity-sample")
    toxic, clean = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("\\p{L}+"), F.lit(0)))
    # a term is a word ("moron$") or the beginning of several ("moro")
    stems = F.transform(words, lambda w: F.transform(F.sequence(F.lit(MIN_STEM), F.lit(MAX_STEM)), lambda k: F.substring(F.concat(w, F.lit("$")), F.lit(1), k)))
    whole = F.transform(words, lambda w: F.concat(w, F.lit("$")))
    terms = (sample.select("toxic", F.explode(F.array_distinct(F.concat(F.flatten(stems), whole))).alias("term")).groupBy("term")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    terms = stored(terms, "toxicity-terms")
    prior, share = toxic / max(toxic + clean, 1), F.col("bad") / (F.col("bad") + F.col("good"))
    surprise = (F.col("bad") * F.log(share / max(prior, 1e-9)) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - share) / max(1 - prior, 1e-9))).otherwise(0))
    chosen = (terms.where((F.length("term") >= MIN_STEM) & (share >= MIN_SHARE)).where(surprise >= math.log(10 * max(terms.count(), 1)))
              .orderBy(F.desc("bad"), "term").collect())  # no more than the sample has
    counts = {r["term"]: r["bad"] for r in chosen}
    lexicon = Lexicon(_words_and_stems(counts))
    strengths = _strengths(lexicon.terms, counts)
    if not lexicon.terms:
        lexicon.weights = (-30.0, 0.0)
        return lexicon

    def resembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {w for t in batch.column("text") for w in words_of((t.as_py() or "").lower())}
            found = {term for edits, terms in map(lexicon.match, words) if edits == 1 for term in terms}
            yield pa.record_batch({"term": pa.array(sorted(found), pa.string())})

    clean_texts = sample.where("toxic = 0").select("text")
    lexicon = Lexicon(lexicon.terms, strengths=strengths, strict=frozenset(r["term"] for r in clean_texts.mapInArrow(resembled, "term string").distinct().collect()))
    rows = with_hits(sample, lexicon, "toxic").select("toxic", "hits").collect()  # as many as the sample has
    lexicon.weights = _fit(np.array([tuple(r) for r in rows], float))
    return lexicon


def _words_and_stems(counts: dict[str, int]) -> list[str]:
    """All whole words, and the stems that no other begins, each drawn out to where its words part.

    A stem finds unseen endings; a whole word tells a misspelling from the clean words that its stem may resemble.
    """
    children: dict[str, list[str]] = {}
    for t in counts:
        children.setdefault(t[:-1], []).append(t)
    out = {t[:-1] for t in counts if t.endswith("$")}
    for t in sorted(counts):
        if t[:-1] in counts or t.endswith("$"):
            continue
        while True:
            longer = [c for c in children.get(t, ()) if counts[c] >= 0.95 * counts[t]]
            if not longer:
                break
            t = longer[0]
        out.add(t[:-1] if t.endswith("$") else t + "*")
    return sorted(out)


def _strengths(terms: list[str], counts: dict[str, int]) -> dict[str, float]:
    """How well each term is backed by the toxic texts that hold it, as a part of the best-backed term's strength.

    A word that few texts hold may have met only toxic ones by chance, so its hit counts less.
    """
    backed = {}
    for t in terms:
        held = counts.get(t.rstrip("*") + ("" if t.endswith("*") else "$")) or counts[t.rstrip("*") + "$"]
        backed[t] = max(math.log(held / CHANCE), 0.0)
    most = max(backed.values(), default=0.0)
    return {t: b / most for t, b in backed.items()} if most else {}


def _fit(rows: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Logistic regression by Newton's method, drawn slightly towards ``PRIOR``."""
    prior, ridge = np.array(PRIOR), 0.05 * np.eye(2)
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, 1])])
    y, w = rows[:, 0], prior.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ (w - prior))
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), max(0.0, float(w[1]))


def with_hits(docs: DataFrame, lexicon: Lexicon, keep: str) -> DataFrame:
    """``hits`` and ``score`` of each text, and the column to ``keep``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([lexicon.hits(t.as_py()) for t in batch.column("text")], float)
            yield pa.record_batch({keep: batch.column(keep), "hits": found, "score": lexicon.score(found)})

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, "text").mapInArrow(compute, f"{keep} {kind}, hits double, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out.

    A null or empty text has no hits and gets the lowest score.
    """
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_source(spark, source_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    lexicon = learn(docs.join(labels, "doc_id"))
    return with_hits(docs, lexicon, "doc_id").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "hits")
