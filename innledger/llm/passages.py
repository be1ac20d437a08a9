"""Repeated passages across documents, found by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash is
smaller than all hashes around it.  Borders so depend on the nearby text alone:
a passage is cut the same way wherever it stands, and an insertion moves only
the chunks it touches.  Chunks whose digest occurs in several documents are
repeated, and a run of repeated chunks with enough words is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innledger.llm.common import stored
from innledger.llm.tokens import small_batches
from innledger.sources.tables import read_source

#: A chunk ends where the hash is the least within this many bytes on both sides.
REACH = 20
#: Where a text repeats less than that many bytes over and over, chunks hold whole repeats of about this many bytes.
REPEATED = 64
#: Whole chunks of a passage cover it but for its two ends, of up to 10 words each or so;
#: so passages of 50 words and more are found by runs of this many covered words.
MIN_WORDS = 25

#: The gear: a number for each byte, from a multiplicative rule.
GEAR = ((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash at each byte: each earlier byte counts half as much per step, over 32 bytes of a 32-bit hash."""
    h = GEAR[data]
    for width in (1, 2, 4, 8):  # the last 16 bytes: sums of neighbours, doubled in length each time
        h[width:] += h[:-width] << np.uint32(width)
    return h


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a byte array, the last of them its length."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    h = gear_hashes(data.copy()) * np.uint32(0x85EBCA6B)  # spreads the low bits, which the near bytes decide
    low, width = h, 1
    while width < REACH:  # least hash of the REACH bytes that begin at each place
        step = min(width, REACH - width)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        width += step
    places = np.arange(REACH, n - REACH)
    if not len(places):
        return np.array([n])
    here, before = h[places], low[places - REACH]
    least = (here <= before) & (here <= low[places + 1])
    ends = places[least & (here < before)]
    again = places[least & (here == before)]
    if len(again) > 1:
        # the text repeats itself here, so the least hash comes once a period: cut at every n-th
        heads = np.flatnonzero(np.diff(again, prepend=-n) > REACH)
        run = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(again)))
        period = again[np.minimum(heads + 1, len(again) - 1)] - again[heads]
        every = np.where((period > 0) & (period <= REACH), -(-REPEATED // np.maximum(period, 1)), n)
        ends = np.sort(np.append(ends, again[(np.arange(len(again)) - heads[run]) % every[run] == 0]))
    return np.append(ends + 1, n)


def chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, number, start, length, words, digest`` of each chunk; places count bytes of UTF-8."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in small_batches(batches, "text", 4 << 20):
            texts = [(t.as_py() or "").encode() for t in batch.column("text")]
            joined = b"".join(texts)
            data = np.frombuffer(joined, np.uint8)
            spaces = (data == 32) | (data >= 9) & (data <= 13)
            begins = np.concatenate([[0], np.cumsum(~spaces & np.concatenate([[True], spaces[:-1]]))]) if len(data) else np.zeros(1, int)
            sizes = np.array([len(t) for t in texts], np.int64)
            froms = np.cumsum(sizes) - sizes
            ends = [chunk_ends(data[a:a + n]) for a, n in zip(froms, sizes)]
            counts = np.array([len(e) for e in ends])
            to = np.concatenate([e + a for e, a in zip(ends, froms)]).astype(np.int64)
            doc = np.repeat(np.arange(len(texts)), counts)
            number = np.arange(len(to)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = np.concatenate([[0], to[:-1]]).astype(np.int64)[:len(to)]
            digests = np.fromiter((xxh64_intdigest(joined[a:b]) for a, b in zip(at.tolist(), to.tolist())), "<u8", len(to))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "number": pa.array(number, pa.int32()),
                "start": pa.array(at - froms[doc], pa.int64()), "length": pa.array(to - at, pa.int32()),
                "words": pa.array(begins[to] - begins[at], pa.int32()), "digest": pa.array(digests.view("<i8"))})

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, number int, start long, length int, words int, digest long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, start, length, words, first_doc_id, is_first`` of the parts of each passage that other documents hold too.

    Places count bytes of the text in UTF-8.  A passage has ``min_words`` words
    or more, and is one part unless other documents share only some of it: a
    part ends where ``first_doc_id`` changes, the smallest id among the
    documents that hold its chunks.  ``is_first`` tells that the part stands in
    that document; removing all others leaves every text in one document at
    least.  Passages repeated within one document only are not reported.
    Null and empty texts have no chunks; rows that repeat a ``doc_id`` are one
    document; rows without an id are left out.
    """
    cut = stored(chunks(docs.where("doc_id is not null")), "passage-chunks")
    # stored, so that the join has an exchange on both sides and the rows of a very common chunk can be dealt to many tasks
    shared = stored(cut.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"))
                    .where("first_doc_id < _last").drop("_last"), "passage-shared")
    found = cut.join(shared, "digest").drop("digest").dropDuplicates(["doc_id", "number", "start"])
    # neighbours in the text keep the same distance between their number and their rank
    order = Window.partitionBy("doc_id").orderBy("number", "start")
    ranked = found.withColumns({"_run": F.col("number") - F.row_number().over(order),
                                "_new": F.when(F.col("first_doc_id") != F.lag("first_doc_id").over(order), 1).otherwise(0)})
    ranked = ranked.withColumn("_part", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    parts = ranked.groupBy("doc_id", "_run", "_part", "first_doc_id").agg(
        F.min("start").alias("start"), F.sum("length").alias("length"), F.sum("words").alias("words"))
    parts = parts.withColumn("_words", F.sum("words").over(Window.partitionBy("doc_id", "_run")))
    return (parts.where(F.col("_words") >= min_words)
            .select("doc_id", "start", "length", "words", "first_doc_id", (F.col("doc_id") == F.col("first_doc_id")).alias("is_first")))


def find_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage of the corpus that stands in several documents."""
    return repeated_passages(read_source(spark, source_dir, "documents").select("doc_id", "text"))
