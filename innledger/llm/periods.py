"""Stretches of words that repeat over and over inside one text, and the text without them.

A run is a stretch of words that repeats with a period, as long as it can be.
Every run holds copies of one Lyndon word (a word smaller than all its own
endings) side by side, under the usual order of the words or the reverse one.
The first phase of Baier's suffix sorting finds the longest Lyndon word at
every position and puts positions with equal ones into one group; neighbours
within a group are the core of a run, which is then extended on both sides as
far as the words agree.  Runs are looked for only where word sequences occur
twice in a text at all, which numpy finds for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from innledger.llm.tokens import small_batches

#: A run has at least this many words and repeats its period at least this often.
MIN_WORDS = 24
MIN_PERIODS = 3

RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])


def lyndon_groups(symbols: Sequence[int]) -> Iterator[tuple[int, list[int]]]:
    """Groups of the positions with the same longest Lyndon word: its length, then the positions in order.

    ``symbols`` are numbers from 0 on without gaps.  Positions start in groups by
    symbol.  The highest group is final: its members are taken out, and each
    joins the word of the position left before it.  Those positions move to new
    groups above their old one, the higher the more members they took in.
    """
    n, kinds = len(symbols), max(symbols, default=-1) + 1
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    group, members = list(symbols), [[] for _ in range(kinds)]
    for i, s in enumerate(symbols):
        members[s].append(i)
    below, above = list(range(-1, kinds - 1)), list(range(1, kinds + 1))
    top = kinds - 1
    while top >= 0:
        final, grown = [i for i in members[top] if group[i] == top], {}
        members[top] = None
        for i in final:
            left, right = before[i], after[i]
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                grown[left] = grown.get(left, 0) + 1
        parts = {}
        for i, times in grown.items():
            parts.setdefault((group[i], times), []).append(i)
        for old, times in sorted(parts, reverse=True):
            new = len(members)
            members.append(parts[old, times])
            for i in members[new]:
                group[i] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
        if final:
            yield after[final[0]] - final[0], final
        top = below[top]


def runs_of(words: Sequence, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a list of words; ``min_periods`` is 2 or more."""
    numbers: dict = {}
    symbols = [numbers.setdefault(w, len(numbers)) for w in words]
    found = set()
    for order in (symbols, [len(numbers) - 1 - s for s in symbols]):
        for period, places in lyndon_groups(order):
            need, first = max(min_words, min_periods * period), 0
            for k in range(1, len(places) + 1):
                if k < len(places) and places[k] - places[k - 1] == period:
                    continue
                start, end, first = places[first], places[k - 1] + period, k
                if end - start + 2 * period - 2 < need:  # less than a period can follow on either side
                    continue
                while start and symbols[start - 1] == symbols[start - 1 + period]:
                    start -= 1
                while end < len(symbols) and symbols[end] == symbols[end - period]:
                    end += 1
                if end - start >= need:
                    found.add((start, end - start, period))
    return found


def repeated_stretches(texts: list[bytes], span: int) -> Iterator[tuple[int, int, int]]:
    """``text, first word, end`` of the stretches covered by sequences of ``span`` words that their text holds twice.

    Words and sequences are compared by 64-bit hashes, so a stretch may be
    reported in vain, but none is missed.  ``span`` is a power of two.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    begins, ends = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1, np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    if len(begins) <= span:
        return
    starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    text = np.searchsorted(starts, begins, "right") - 1
    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    sums = np.cumprod(np.full(len(data), base, np.uint64))
    sums *= data
    np.cumsum(sums, out=sums)
    code = sums[ends - 1] - sums[begins - 1]
    del sums
    code *= np.cumprod(np.full(len(data), inverse, np.uint64))[begins]
    code ^= code >> np.uint64(29)
    reach = 1
    while reach < span:  # each step doubles the number of words that a hash covers
        code = code[:-reach] * np.uint64(0xD1342543DE82EF95 + 2 * reach) + code[reach:]
        reach *= 2
    inside = text[:len(code)] == text[span - 1:]
    places = np.flatnonzero(inside)
    code = code[places] + text[places].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    order = np.argsort(code)
    twins = np.flatnonzero(code[order[1:]] == code[order[:-1]])
    if not len(twins):
        return
    hits = places[np.unique(np.concatenate([order[twins], order[twins + 1]]))]
    # hits of one text that touch or overlap make one stretch
    new = np.flatnonzero((np.diff(hits) > span) | (np.diff(text[hits]) > 0)) + 1
    heads = np.searchsorted(text, text[hits[np.concatenate([[0], new])]])
    for first, last, head in zip(hits[np.concatenate([[0], new])], hits[np.concatenate([new - 1, [len(hits) - 1]])], heads):
        yield int(text[first]), int(first - head), int(last + span - head)


def collapsed(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id, runs, text`` for every row: the text's runs, and its words without the repeats, joined by one space.

    ``runs`` is ordered by start, then period, and counts words from 0.  Of each
    run the first period stays.  A null or empty text has no runs and an empty
    result; repeated rows are handled one by one; an empty table gives no rows.
    """
    span = 1 << ((min_words * (min_periods - 1) // min_periods).bit_length() - 1)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            runs: list[list] = [[] for _ in texts]
            for k, first, end in repeated_stretches(texts, span):
                if end - first >= min_words:
                    runs[k] += [(first + s, n, p) for s, n, p in runs_of(texts[k].split()[first:end], min_words, min_periods)]
            out = []
            for text, found in zip(texts, runs):
                words = text.split()
                if found:
                    found.sort(key=lambda r: (r[0], r[2]))
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                out.append(b" ".join(words))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "runs": pa.array([[dict(zip(RUN.names, r)) for r in found] for found in runs],
                                 pa.list_(pa.struct([(n, pa.int64()) for n in RUN.names]))),
                "text": pa.array(out, pa.binary()).cast(pa.string())})

    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("runs", ArrayType(RUN)),
                         StructField("text", StringType())])
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the one that repeats most often, and checksums of all runs and of the collapsed text.

    Of runs that repeat equally often the first counts; without runs its columns are null.
    """
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    most = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapsed(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.lit(1000) * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
