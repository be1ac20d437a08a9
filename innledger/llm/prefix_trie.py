"""The tree of conversation beginnings: which conversations share their first turns, and what sharing saves.

A node is a distinct sequence of first turns.  Every conversation is turned
into the digests of its beginnings, and equal conversations are counted once.
Ordered by these digests, the conversations below a node lie side by side, so
tasks take ordered blocks of bounded size.  A block puts its nodes into flat
arrays, at slots given by a minimal perfect hash, adds up the counts, and
carries them from the deepest nodes to their parents' slots.  Only nodes that a
neighbouring block may hold too, the beginnings of its first and last
conversation, stay open: these two conversations go on to the next round, with
what was added up so far, until one block holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from innledger.llm.common import stored

#: Beginnings in one block, and the fewest conversations in one (so that every round leaves much fewer).
BLOCK = 1 << 16
FEWEST = 8
#: Ids of conversations that end at one node are joined to text in pieces from as many consecutive ids.
ID_PIECE = 512
KEY = 16

#: What a node's slot holds: characters of its last turn, members, smallest member, and sums over finished children.
STATE = ("chars", "n_convs", "conv_id", "n_children", "n_leaves", "saved")
CHARS, MEMBERS, SMALLEST, CHILDREN, LEAVES, SAVED = range(len(STATE))
NODE = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
BLOCK_OUT = StructType([StructField(n, BinaryType()) for n in ("path", "state", "node", "parent")]
                       + [StructField(n, LongType()) for n in NODE])


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, chars``: per conversation the digests of its first 0, 1, 2... turns, and each last turn's length.

    Only digests and lengths of the texts are gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat_ws("\n", F.length(role), role, text), 256))
    turn = F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    # collect_list leaves out nulls, so a conversation without turns gets an empty list
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, chars = [], []
            for digests, sizes in zip(batch.column("digests").to_pylist(), batch.column("chars").to_pylist()):
                h = hashlib.blake2b(digest_size=KEY)
                path = [h.digest()]
                for d in digests:
                    h.update(d)
                    path.append(h.digest())
                out.append(b"".join(path))
                chars.append(np.array([0, *sizes], "<i8").tobytes())
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "path": pa.array(out, pa.binary()), "chars": pa.array(chars, pa.binary())})

    schema = StructType([StructField("conv_id", LongType()), StructField("path", BinaryType()), StructField("chars", BinaryType())])
    return gathered.select("conv_id", F.col("t.digest").alias("digests"), F.col("t.chars").alias("chars")).mapInArrow(paths, schema)


def perfect_slots(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each key (two 64-bit numbers), equal for equal keys, and the number of distinct keys; no slot stays free.

    In each round, keys are hashed to places.  Places whose keys all prove equal
    get the next slots; the keys at other places go to the next round.
    """
    slots, used, left, turn = np.empty(len(keys), np.int64), 0, np.arange(len(keys)), 0
    while len(left):
        turn += 1
        size = len(left) * 2 + 1
        mine = keys[left]
        place = ((mine[:, 0] + np.uint64(turn) * (mine[:, 1] | np.uint64(1))) % np.uint64(size)).astype(np.int64)
        holder = np.zeros(size, np.int64)
        holder[place] = np.arange(len(left))
        clash = np.zeros(size, bool)
        clash[place[(mine[holder[place]] != mine).any(axis=1)]] = True
        free = np.zeros(size, bool)
        free[place] = True
        free &= ~clash
        settled = free[place]
        slots[left[settled]] = used + np.cumsum(free)[place[settled]] - 1
        used += int(free.sum())
        left = left[~settled]
    return slots, used


def _entries(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All beginnings of the rows one after another: keys, states, and how many each row has."""
    flat = lambda name, kind, width: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(-1, width)
    keys = flat("path", "<u8", 2)
    sizes = np.array([len(p) // KEY for p in batch.column("path").to_pylist()], np.int64)
    if "state" in batch.schema.names:
        return keys, flat("state", "<i8", len(STATE)), sizes
    state = np.zeros((len(keys), len(STATE)), "<i8")
    state[:, CHARS] = flat("chars", "<i8", 1)[:, 0]
    state[:, MEMBERS] = np.repeat(batch.column("n_convs").to_numpy(), sizes)
    state[:, SMALLEST] = np.repeat(batch.column("conv_id").to_numpy(), sizes)
    return keys, state, sizes


def add_up(batch: pa.RecordBatch | pa.Table, whole: bool) -> pa.RecordBatch:
    """One block of ordered conversations: its finished nodes, then the conversations to carry on (none if ``whole``)."""
    keys, entries, sizes = _entries(batch)
    ends = np.cumsum(sizes)
    depth_of = np.arange(len(keys)) - np.repeat(ends - sizes, sizes)
    slots, n = perfect_slots(keys)
    parents = np.where(depth_of > 0, np.roll(slots, 1), -1)
    state, key, depth, parent = np.zeros((n, len(STATE)), "<i8"), np.empty((n, 2), "<u8"), np.empty(n, np.int64), np.empty(n, np.int64)
    key[slots], depth[slots], parent[slots], state[slots, CHARS] = keys, depth_of, parents, entries[:, CHARS]
    if (key[slots] != keys).any() or (parent[slots] != parents).any() or (depth[slots] != depth_of).any():
        raise ValueError("two different beginnings have the same digest")
    state[:, SMALLEST] = np.iinfo(np.int64).max
    np.minimum.at(state[:, SMALLEST], slots, entries[:, SMALLEST])
    for column in (MEMBERS, CHILDREN, LEAVES, SAVED):
        np.add.at(state[:, column], slots, entries[:, column])
    first, last = slots[:sizes[0]], slots[ends[-1] - sizes[-1]:]
    is_open = np.zeros(n, bool)
    if not whole:
        is_open[first] = is_open[last] = True
    done = np.flatnonzero(~is_open)
    done = done[np.argsort(-depth[done], kind="stable")]
    for level in np.split(done, np.flatnonzero(np.diff(depth[done])) + 1):  # from the deepest nodes up
        state[level, LEAVES] += state[level, CHILDREN] == 0
        state[level, SAVED] += (state[level, MEMBERS] - 1) * state[level, CHARS]
        level = level[depth[level] > 0]
        np.add.at(state[:, CHILDREN], parent[level], 1)
        for column in (LEAVES, SAVED):
            np.add.at(state[:, column], parent[level], state[level, column])
    known = (parent[done] >= 0) & ~is_open[parent[done]]
    digests = lambda of, mask=None: pa.array(_keys(key[of]), pa.binary(), mask=mask)
    nodes = {"node": digests(done), "parent": digests(parent[done], known | (depth[done] == 0)), "depth": pa.array(depth[done]),
             "parent_conv_id": pa.array(state[parent[done], SMALLEST], mask=~known)}
    nodes |= {name: pa.array(state[done, STATE.index(name)]) for name in NODE if name in STATE}
    carried: dict = {"path": [], "state": []}
    for row in ([] if whole else [first] if len(sizes) == 1 else [first, last]):
        carried["path"].append(key[row].tobytes())
        carried["state"].append(state[row].tobytes())
        state[row[:, None], [MEMBERS, CHILDREN, LEAVES, SAVED]] = 0  # what both have in common counts once
    columns = []
    for f in BLOCK_OUT:
        kind = pa.binary() if f.dataType == BinaryType() else pa.int64()
        ahead = nodes[f.name] if f.name in nodes else pa.nulls(len(done), kind)
        behind = pa.array(carried[f.name], kind) if f.name in carried else pa.nulls(len(carried["path"]), kind)
        columns.append(pa.concat_arrays([ahead, behind]))
    return pa.record_batch(columns, BLOCK_OUT.names)


def _keys(keys: np.ndarray) -> list[bytes]:
    data = keys.tobytes()
    return [data[i:i + KEY] for i in range(0, len(data), KEY)]


def _blocks(batches: Iterator[pa.RecordBatch], block: int | None) -> Iterator[pa.RecordBatch]:
    """Adds up ordered rows in blocks of about ``block`` beginnings, or all in one."""
    held, entries, rows = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), FEWEST):
            part = batch.slice(start, FEWEST)
            held.append(part)
            entries += sum(map(len, part.column("path").to_pylist())) // KEY
            if block and entries >= block:
                yield add_up(pa.Table.from_batches(held), False)
                held, entries = [], 0
    if held:
        yield add_up(pa.Table.from_batches(held), block is None)


def trie_nodes(paths: DataFrame, block: int = BLOCK) -> DataFrame:
    """``node, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved`` from :func:`beginnings`."""
    rows = stored(paths.groupBy("path", "chars").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie-paths")
    rounds = []
    while True:
        size = rows.agg(F.sum(F.octet_length("path") / KEY).alias("entries"), F.count("*").alias("rows")).first()
        whole = not size["rows"] or size["entries"] <= block or size["rows"] <= 8 * FEWEST
        parts = int(min((size["entries"] or 0) // block, size["rows"] // (8 * FEWEST), 20_000)) + 1
        ordered = (rows.coalesce(1) if whole else rows.repartitionByRange(parts, "path")).sortWithinPartitions("path")
        limit = None if whole else block
        out = stored(ordered.mapInArrow(lambda batches: _blocks(batches, limit), BLOCK_OUT), "trie-nodes")
        rounds.append(out.where("node is not null").drop("path", "state"))
        if whole:
            break
        rows = out.where("path is not null").select("path", "state")
    nodes = rounds[0]
    for r in rounds[1:]:
        nodes = nodes.unionByName(r)
    if len(rounds) == 1:
        return nodes.drop("parent")
    # nodes whose parent was still open learn its smallest member now; those parents are few
    later = rounds[1]
    for r in rounds[2:]:
        later = later.unionByName(r)
    later = later.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent_conv_id"))
    open_ended = nodes.where("parent is not null").join(later, "parent").withColumn("parent_conv_id", F.col("_parent_conv_id"))
    return nodes.where("parent is null").drop("parent").unionByName(open_ended.drop("parent", "_parent_conv_id"))


def endings(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: hash of the comma-joined ids of the conversations that end at a node, in ascending order.

    Ids are joined in pieces first, so the one task that has to hash a very
    common conversation reads few rows and holds one piece at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ends = paths.select(F.substring("path", -KEY, KEY).alias("node"), F.floor(F.col("conv_id") / ID_PIECE).alias("piece"), "conv_id")
    pieces = ends.groupBy("node", "piece").agg(ids.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, h = None, None
        row = lambda: pa.record_batch({"node": pa.array(done[0], pa.binary()), "ends_sha256": pa.array(done[1], pa.string())})
        for batch in batches:
            done: tuple[list, list] = ([], [])
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    h.update(b"," + ids.encode())
                    continue
                if h:
                    done[0].append(node)
                    done[1].append(h.hexdigest())
                node, h = key, hashlib.sha256(ids.encode())
            yield row()
        if h:
            done = ([node], [h.hexdigest()])
            yield row()

    schema = StructType([StructField("node", BinaryType()), StructField("ends_sha256", StringType())])
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(hashed, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; null
    roles and texts count as empty, null turns come first, and turns with the
    same number follow each other in a fixed order, repeated rows included.
    Rows without ``conv_id`` are left out.
    ``conversations`` may list ids that have no turns.  The first ``depth``
    turns of ``conv_id``, the smallest member, spell out the node.
    ``saved_tokens`` is what storing shared turns once saves in and below the
    node, in characters.  Without any conversation there are no rows.
    """
    paths = stored(beginnings(turns, conversations), "trie-beginnings")
    nodes = trie_nodes(paths, block).join(endings(paths), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
