"""Token-id files of directly addressable codes.

An id is split into bytes, lowest first.  Level 0 holds the lowest byte of every
id; a bitmap marks the ids that go on, and level 1 holds the next byte of those
only, and so on.  So small ids take one byte, and yet any id can be read on its
own: its place in the next level is the number of marked bits before it, which
a directory of counts gives in one step.  Nothing is compressed in blocks.

File layout (all numbers little-endian): the magic ``DACIDS01``; seven int64:
documents, documents without an id (they come first), ids, and the sizes of levels 0 to 3; the documents' ids (int64) and ends (int64,
counted within the file); then per level its bytes, its bitmap (64-bit words)
and the counts of marked bits before each word (uint32).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.llm.common import running_total, stored
from innledger.llm.tokens import Encoder, share_vocabulary, small_batches
from innledger.sources.tables import read_source
from innledger.storage import scratch_path

MAGIC = b"DACIDS01"
LEVELS = 4
END_ID = 2
#: A task begins a new file once one holds this many ids, which bounds its memory.
FILE_TOKENS = 1 << 23


def pack_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, bitmap and rank directory of each level."""
    levels, rest = [], ids.astype("<u4")
    for _ in range(LEVELS):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bitmap = np.frombuffer(bits.tobytes() + bytes(-len(bits) % 8), "<u8")
        marked = np.bitwise_count(bitmap).astype(np.int64)
        levels.append(((rest & 255).astype(np.uint8), bitmap, (np.cumsum(marked) - marked).astype("<u4")))
        rest = rest[more] >> 8
    return levels


class TokenFile:
    """One file, mapped or loaded; ``token(i)`` reads a single id, ``ids()`` all of them."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        docs, self.unnamed, self.n_tokens, *sizes = np.frombuffer(data, "<i8", 7, 8).tolist()
        at = 64

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        self.doc_ids, self.ends = take("<i8", docs), take("<i8", docs)
        self.levels = [(take("u1", n), take("<u8", -(-n // 64)), take("<u4", -(-n // 64))) for n in sizes]

    def token(self, i: int) -> int:
        """The id at place ``i`` of the file."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value = 0
        for k, (low, bitmap, ranks) in enumerate(self.levels):
            value |= int(low[i]) << 8 * k
            word, bit = int(bitmap[i >> 6]), i & 63
            if not word >> bit & 1:
                break
            i = int(ranks[i >> 6]) + (word & (1 << bit) - 1).bit_count()
        return value

    def ids(self) -> np.ndarray:
        above = np.zeros(0, "<u4")
        for low, bitmap, _ in reversed(self.levels):
            ids = low.astype("<u4")
            ids[np.unpackbits(bitmap.view(np.uint8), count=len(low), bitorder="little").astype(bool)] |= above << 8
            above = ids
        return above


def file_bytes(doc_ids: pa.Array, ends: np.ndarray, ids: np.ndarray) -> bytes:
    levels = pack_levels(ids)
    head = [len(doc_ids), doc_ids.null_count, len(ids), *[len(low) for low, _, _ in levels]]
    named = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8")
    return b"".join([MAGIC, np.array(head, "<i8").tobytes(), named.tobytes(), ends.astype("<i8").tobytes(),
                     *[part.tobytes() for level in levels for part in level]])


def write_token_files(docs: DataFrame, folder: str, end_id: int = END_ID, tokenizer_dir: str | None = None,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write all texts' ids in ascending ``doc_id`` order; returns the files: ``part, number, file, n_docs, n_tokens``.

    ``folder`` has to be a place that all executors reach (a mounted path, or an
    address that pyarrow's file systems open).  A task that is repeated writes
    under other names, and only the returned files count.  Documents without an
    id come first; a null text is just its end id; an empty table gives no file.
    """
    name = share_vocabulary(docs.sparkSession, tokenizer_dir)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = Encoder.of_task(name), TaskContext.get().partitionId(), 0
        store, path = fs.FileSystem.from_uri(folder)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            shift = np.cumsum([0] + [len(ids) for _, _, ids in held])
            doc_ids = pa.concat_arrays([d for d, _, _ in held])
            ends = np.concatenate([e + s for (_, e, _), s in zip(held, shift)])
            file = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.dac"
            with store.open_output_stream(f"{path}/{file}") as out:
                out.write(file_bytes(doc_ids, ends, np.concatenate([i for _, _, i in held])))
            return pa.record_batch({"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                                    "file": [file], "n_docs": [len(doc_ids)], "n_tokens": [int(shift[-1])]})

        for batch in small_batches(batches, "text"):
            if not held:
                store.create_dir(path, recursive=True)
            ids, ends = encoder.encode(batch.column("text"), end_id)
            held.append((batch.column("doc_id").cast(pa.int64()), ends[1:], ids))
            if sum(len(i) for _, _, i in held) >= file_tokens:
                yield flush()
                held, number = [], number + 1
        if held:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part int, number int, file string, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document, read from the files.

    ``start`` counts the ids of all documents before it, across files.
    """
    placed = running_total(files, "n_tokens", ["part", "number"], "token-file-starts", before="base")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist()):
                with store.open_input_file(f"{path}/{file}") as source:
                    found = TokenFile(source.read())
                ids, ends = found.ids(), found.ends
                for a in range(0, len(ends), 4096):  # documents at once
                    to = ends[a:a + 4096]
                    since = np.concatenate([[ends[a - 1] if a else 0], to[:-1]])
                    part = ids[since[0]:to[-1]]
                    bounds = np.concatenate([since[:1], to]) - since[0]
                    data = pa.Array.from_buffers(pa.large_binary(), len(to), [None, pa.py_buffer(bounds * 4), pa.py_buffer(part)])
                    named = pa.array(found.doc_ids[a:a + 4096], mask=np.arange(a, a + len(to)) < found.unnamed)
                    yield pa.record_batch({"doc_id": named, "start": base + since, "n_tokens": to - since, "ids": data.cast(pa.binary())})

    spread = placed.repartitionByRange(max(1, placed.count()), "part", "number")  # a file for each task
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files and report what reading them back gives."""
    folder = scratch_path(spark, "token-files")
    files = write_token_files(read_source(spark, source_dir, "documents").select("doc_id", "text"), folder)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
