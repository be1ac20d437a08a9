"""Token ids of whole texts, computed by the ``tokenizers`` library inside Spark tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

VOCABULARY = "byte_bpe_50k.json"
#: Ids of parts already seen, kept for each Python worker up to about this many parts.
MEMO_PARTS = 1_000_000
#: Parts that go through the tokenizer at once.
LINES = 100
#: Where a Latin letter meets an ASCII mark, and what is put between them to cut there.
LETTER_MARK, CUT = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}])([!-/:-@\[-`{-~])", "\x01"
#: White space other than space and line feed, as the members of a character class.
BLANKS = r"\t\v-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: A text is encoded as a whole where white space runs on around a space: the
#: tokenizer may then join characters across the places where pieces are cut.
UNCUTTABLE = rf"[ \n{BLANKS}] ([ \n{BLANKS}]|$)|{CUT}"
EMPTY = pa.scalar("", pa.large_string())


def share_vocabulary(spark: SparkSession, folder: str | None = None) -> str:
    """Send the tokenizer file to every executor; returns the name tasks find it under.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark.sparkContext.addFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return VOCABULARY


class Encoder:
    """Encodes columns of texts.

    A byte-level vocabulary encodes each piece (a space and what follows it up
    to the next space) on its own, so only words and marks not seen before go
    through the tokenizer; Arrow puts the ids of a text together.
    """

    _loaded: dict[tuple[str, bool], "Encoder"] = {}

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.break_id = int(self._encode("\n")[0])
        # neither cut nor encoded among others: white space other than a space ahead and single line breaks inside, and control strings
        controls = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.single = "|".join([rf"^ ?(\n|$)|\n(\n|$)|[{BLANKS}]", *controls])
        self._forget()

    @classmethod
    def of_task(cls, name: str, special_as_text: bool = False) -> "Encoder":
        """The worker's encoder; workers outlive tasks, and so does what they have seen."""
        key = (name, special_as_text)
        if key not in cls._loaded:
            cls._loaded[key] = cls(SparkFiles.get(name), special_as_text)
        return cls._loaded[key]

    def _forget(self) -> None:
        #: Parts of pieces seen before, and the ids of each as bytes.
        self.seen, self.seen_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, encoded by itself."""
        return pa.array([self._encode(t.as_py()).tobytes() for t in texts], pa.large_binary())

    def _encode_lines(self, parts: pa.Array) -> pa.Array:
        """The ids of each part; many go through the tokenizer together, as the lines of one text."""
        lines = pc.binary_join_element_wise(parts, EMPTY, pa.scalar("\n", pa.large_string()))
        text, bounds = memoryview(lines.buffers()[2]), np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
        cuts = [*bounds[:-1:LINES].tolist(), int(bounds[-1])]
        ids = np.concatenate([np.zeros(0, "<u4"), *(self._encode(str(text[a:b], "utf-8")) for a, b in zip(cuts, cuts[1:]))])
        closing = np.flatnonzero(ids == self.break_id)
        return binaries(np.delete(ids, closing), np.concatenate([[0], closing - np.arange(len(parts))]))

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        """The ids of each of these different parts."""
        places = pc.index_in(parts, value_set=self.seen)
        new = parts.filter(places.is_null())
        single = pc.match_substring_regex(new, self.single)
        lines, others = new.filter(pc.invert(single)), new.filter(single)
        at = np.empty(len(new), np.int32)
        at[np.argsort(single.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(self.seen), len(self.seen) + len(new))
        self.seen = pa.concat_arrays([self.seen, lines, others])
        self.seen_ids = pa.concat_arrays([self.seen_ids, self._encode_lines(lines), self._encode_each(others)])
        ids = self.seen_ids.take(pc.replace_with_mask(places, places.is_null(), pa.array(at)))
        if len(self.seen) > MEMO_PARTS:
            self.seen, self.seen_ids = parts, ids
        return ids

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece, from those of its parts: the tokenizer never joins a letter and a mark, or anything and a single line break."""
        cut = pc.replace_substring(pc.replace_substring_regex(pieces, LETTER_MARK, rf"\1{CUT}\2"), "\n", f"{CUT}\n{CUT}")
        split = pc.split_pattern(pc.if_else(pc.match_substring_regex(pieces, self.single), pieces, cut), CUT)
        parts = split.flatten().dictionary_encode()
        joined = self._part_ids(parts.dictionary).take(parts.indices)
        return binaries(joined.buffers()[2], id_bounds(joined)[split.offsets.to_numpy()])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each closed by ``end_id``, and where each text's ids begin and end."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, UNCUTTABLE)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = split.offsets.to_numpy()
        starts = starts - starts[0]
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy()
        # a text's first piece has no space before it; a text encoded as a whole is one piece
        heads = words.take(pa.array(codes[starts[:-1]])).dictionary_encode()
        spaced = pc.binary_join_element_wise(EMPTY, words, pa.scalar(" ", pa.large_string()))
        ids = self._piece_ids(pa.concat_arrays([spaced, heads.dictionary]))
        first = len(words) + heads.indices.to_numpy()
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        first[rows] = len(ids) + np.arange(len(rows))
        end = pa.array([np.array([end_id], "<u4").tobytes()], pa.large_binary())
        table = pa.concat_arrays([ids, self._encode_each(texts.take(pa.array(rows))), end])
        # room for the end id behind each text's pieces
        closing = starts[1:] + np.arange(len(texts))
        pieces = np.full(len(codes) + len(texts), len(table) - 1, np.int32)
        inner = np.ones(len(pieces), bool)
        inner[closing] = False
        pieces[inner] = codes
        pieces[starts[:-1] + np.arange(len(texts))] = first
        joined = table.take(pa.array(pieces))
        bounds = id_bounds(joined)
        return np.frombuffer(joined.buffers()[2], "<u4", bounds[-1]), np.concatenate([[0], bounds[closing + 1]])


def binaries(ids: np.ndarray | pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """Runs of ids as binary values; run k is ``ids[bounds[k]:bounds[k + 1]]``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)])


def id_bounds(runs: pa.Array) -> np.ndarray:
    """The bounds that :func:`binaries` was given."""
    return np.frombuffer(runs.buffers()[1], np.int64, len(runs) + 1) // 4


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, or of one row if that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def encoded(docs: DataFrame, end_id: int, folder: str | None = None, special_as_text: bool = False) -> DataFrame:
    """``doc_id, part, before, n_tokens, ids``: the ids of each document, closed by ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``before`` counts the
    ids ahead of the document in its partition ``part``, so totals of the
    partitions suffice to number all ids.  Store the result before relying on
    these two: another plan may deal the documents out differently.

    A control string such as ``<|endoftext|>`` in a text gets its control id, as
    the tokenizer has it; ``special_as_text`` spells it out in ordinary ids, so
    that texts of unknown origin can't end a document early.
    """
    name = share_vocabulary(docs.sparkSession, folder)
    kind = docs.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = Encoder.of_task(name, special_as_text), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, "text"):
            ids, ends = encoder.encode(batch.column("text"), end_id)
            data = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "part": pa.array(np.full(len(batch), part, np.int32)),
                "before": pa.array(before + ends[:-1]), "n_tokens": pa.array(np.diff(ends)), "ids": data.cast(pa.binary())})
            before += int(ends[-1])

    schema = StructType([StructField("doc_id", kind), StructField("part", IntegerType()), StructField("before", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids", BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def part_bases(parts: DataFrame) -> DataFrame:
    """``part, base``: how many ids lie in earlier partitions; one row per partition, from ``part, before, n_tokens``."""
    totals = parts.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
