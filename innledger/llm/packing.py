"""Packing documents into fixed-length training sequences: concatenate and cut.

All documents' token ids form one long line, which is cut every ``length`` ids;
only the last sequence is short.  The line is never brought together: a first
pass encodes the documents and counts each partition's ids, the running sum of
those totals places every partition on the line, and a second pass cuts each
document where the line's borders fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.common import stored
from innledger.llm.tokens import encoded, part_bases
from innledger.sources.tables import read_source

SEQUENCE_LENGTH = 2048
END_ID = 1


def packed(docs: DataFrame, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, tokenizer_dir: str | None = None,
           special_as_text: bool = False) -> DataFrame:
    """The pieces of all sequences: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``ids`` holds the piece as little-endian unsigned 32-bit integers, ``start``
    its place in the document and ``offset`` its place in the sequence.  A null
    or empty text is just its end id.  Rows are packed one by one, so repeated
    rows are packed repeatedly; an empty table gives no pieces.  For
    ``special_as_text`` see :func:`innledger.llm.tokens.encoded`.
    """
    tokens = stored(encoded(docs, end_id, tokenizer_dir, special_as_text), "packing-tokens")
    bases = part_bases(tokens)  # a row per partition of the first pass
    at = F.col("base") + F.col("before")
    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", "n_tokens", "ids", at.alias("at"))
    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("n_tokens") - 1) / length)

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        size = F.least((sequence + 1) * length - F.col("at"), F.col("n_tokens")) - start
        cut = F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct(start.alias("start"), size.alias("length"), sequence.alias("sequence_id"),
                        (F.col("at") + start - sequence * length).alias("offset"), cut.alias("ids"))

    pieces = placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(F.sequence(first, last), piece)).alias("p"))
    return pieces.select("doc_id", "p.start", "p.length", "doc_tokens", "p.sequence_id", "p.offset", "p.ids")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return piece_checksums(packed(read_source(spark, source_dir, "documents").select("doc_id", "text")))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
