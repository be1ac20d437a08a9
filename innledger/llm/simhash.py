"""Near-duplicate documents by SimHash, compared bit by bit over many fingerprints at once.

Fingerprints that differ in few bits agree on most of any cut into blocks, so
documents meet in buckets of equal blocks.  Inside a bucket the fingerprints are
stored as bit planes: one 64-bit word holds the same bit of 64 fingerprints.
A fingerprint is compared with 64 others by one exclusive-or per plane, and
carry-save counters add up the 64 distances bitwise; a word is abandoned as soon
as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.common import connected_components, stored
from innledger.sources.tables import read_source

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Buckets meet on all but ``distance`` of this many blocks of the 64 bits.
BLOCKS = 6
#: Larger buckets are dealt out again by equal parts of their remaining bits.
LARGE_BUCKET = 4096
#: Words of 64 comparisons held at once.
WORDS_AT_ONCE = 1 << 16

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ONE = np.uint64(1)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half the hashes of the text's word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*[words[k:] for k in range(shingle_words)]) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[a:a + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane b holds bit b of all fingerprints, 64 to a word; shape (64, words)."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _within(planes: np.ndarray, queries: np.ndarray, words: np.ndarray, lanes: np.ndarray, radius: int) -> np.ndarray:
    """For each pair of a query and a word of 64 fingerprints: the lanes that lie within the radius."""
    n_counters = (radius + 1).bit_length()
    out, active = np.zeros(len(queries), "<u8"), np.arange(len(queries))
    counters, over = np.zeros((n_counters, len(queries)), "<u8"), ~lanes
    for b in range(64):
        carry = planes[b, words] ^ (np.uint64(0) - (queries >> np.uint64(b) & ONE))
        for c in range(n_counters):
            counters[c], carry = counters[c] ^ carry, counters[c] & carry
        over |= carry
        if b % 8 == 7:
            # lanes whose count exceeds the radius never come back
            greater, equal = np.zeros_like(over), ~np.zeros_like(over)
            for c in reversed(range(n_counters)):
                if not radius >> c & 1:
                    greater |= equal & counters[c]
                    equal &= ~counters[c]
                else:
                    equal &= counters[c]
            over |= greater
            alive = over != ~np.uint64(0)
            active, queries, words, over, counters = active[alive], queries[alive], words[alive], over[alive], counters[:, alive]
            if not len(active):
                return out
    out[active] = ~over
    return out


def close_pairs(prints: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j), i < j, of fingerprints within the radius and in one bucket; ``buckets`` is sorted."""
    ends = np.searchsorted(buckets, buckets, side="right")
    place = np.arange(len(prints))
    rows = np.flatnonzero(ends - place > 1)
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, planes = [], bit_planes(prints)
    n_words = (ends[rows] - 1) // 64 - (rows + 1) // 64 + 1
    cuts = np.searchsorted(np.cumsum(n_words), np.arange(0, n_words.sum(), WORDS_AT_ONCE)[1:])
    for part in np.split(np.arange(len(rows)), np.unique(cuts)):
        q, n = rows[part], n_words[part]
        i = np.repeat(q, n)
        word = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat((q + 1) // 64, n)
        # lanes after the query and before the end of its bucket
        low = np.clip(i + 1 - word * 64, 0, 63).astype("<u8")
        high = np.clip(ends[i] - word * 64, 1, 64).astype("<u8")
        lanes = (~np.uint64(0) << low) & (~np.uint64(0) >> (np.uint64(64) - high))
        hits = _within(planes, prints[i], word, lanes, radius)
        some = np.flatnonzero(hits)
        at, lane = np.nonzero(np.unpackbits(hits[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found.append(np.stack([i[some][at], word[some][at] * 64 + lane]))
    return tuple(np.concatenate(found, axis=1))


def _regions(radius: int) -> list[int]:
    """Bit masks of the blocks that stay free in each table of buckets."""
    edges = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(free) for free in combinations(blocks, radius)]


def bucket_pairs(prints: np.ndarray, tables: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs among fingerprints that agree on the fixed bits of their table; rows come sorted by bucket."""
    free = np.array(_regions(radius), "<u8")[tables]
    fixed = prints & ~free
    new = np.concatenate([[True], (fixed[1:] != fixed[:-1]) | (tables[1:] != tables[:-1])]) if len(prints) else np.zeros(0, bool)
    buckets = np.cumsum(new)
    sizes = np.bincount(buckets, minlength=1)
    large = sizes[buckets] > LARGE_BUCKET
    small = np.flatnonzero(~large)
    found = [small[np.stack(close_pairs(prints[small], buckets[small], radius))]]
    for bucket in np.flatnonzero(sizes > LARGE_BUCKET):
        rows = np.flatnonzero(buckets == bucket)
        bits = [b for b in range(64) if int(free[rows[0]]) >> b & 1]
        for part in range(radius + 1):  # close fingerprints agree on one of radius + 1 parts
            mask = np.uint64(sum(1 << b for b in bits[part::radius + 1]))
            order = rows[np.argsort(prints[rows] & mask, kind="stable")]
            found.append(order[np.stack(close_pairs(prints[order], prints[order] & mask, radius))])
    return tuple(np.concatenate(found, axis=1))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest place that each place is linked to, directly or not: as many links as places, not pairs."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before, root)
        root = root[root]
        if (root == before).all():
            break
    return root


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print``: the 64 bits as a signed number."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], "<u8")
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": pa.array(prints.view("<i8"))})

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, print long")


def close_documents(distinct: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within the radius; ``distinct`` has ``first_id, print``, each print once."""
    tables = F.array(*[F.struct(F.lit(k).alias("table"), F.col("print").bitwiseAND(~free if free < 1 << 63 else (1 << 64) - 1 - free).alias("fixed"))
                       for k, free in enumerate(_regions(radius))])
    rows = distinct.select("first_id", "print", F.explode(tables).alias("t")).select("first_id", "print", "t.table", "t.fixed")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            ids, prints = table["first_id"].to_numpy(), table["print"].to_numpy().view("<u8")
            root = _forest(*bucket_pairs(prints, table["table"].to_numpy(), radius), len(ids))
            linked = np.flatnonzero(root != np.arange(len(ids)))
            return pa.record_batch({"a": pa.array(ids[linked]), "b": pa.array(ids[root[linked]])})

        for batch in batches:
            table, fixed = batch.column("table").to_numpy(), batch.column("fixed").to_numpy()
            last = np.flatnonzero((table != table[-1]) | (fixed != fixed[-1]))
            cut = last[-1] + 1 if len(last) else 0  # the last bucket may go on in the next batch
            if held and (cut or held[-1].column("fixed")[-1].as_py() != fixed[0] or held[-1].column("table")[-1].as_py() != table[0]):
                whole = pa.Table.from_batches([*held, batch.slice(0, cut)])
                yield links(whole)
                held = []
            elif cut:
                yield links(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return rows.repartition("table", "fixed").sortWithinPartitions("table", "fixed").mapInArrow(compare, "a long, b long")


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, print, component_id`` for every row.

    Documents are joined when their fingerprints differ in at most ``radius``
    bits, directly or through others; a component is named by its smallest
    ``doc_id``.  Texts without words (empty and null ones too) have fingerprint
    0.  Repeated rows are in the same component; an empty table gives no rows.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "simhash-prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = close_documents(distinct.where("first_id is not null"), radius)
    joined = connected_components(links, "simhash-links")
    named = (distinct.join(joined, F.col("first_id") == F.col("node"), "left")
             .select(F.col("print").alias("_print"), F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(named, F.col("print") == F.col("_print")).drop("_print")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; rows without an id stay."""
    groups = near_groups(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped.withColumnRenamed("doc_id", "_dropped"), F.col("doc_id") == F.col("_dropped"), "left_anti")


def find_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_groups(read_source(spark, source_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
