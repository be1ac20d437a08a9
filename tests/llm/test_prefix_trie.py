"""The tree of conversation beginnings against one built from plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from innledger.llm import prefix_trie


def plain_trie(conversations):
    """Node rows from {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            up = node[:-1]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items())


def test_equal_keys_share_a_slot_and_none_is_free():
    r = np.random.default_rng(1)
    keys = r.integers(0, 1 << 63, (500, 2), dtype=np.uint64)[r.integers(0, 500, 3000)]
    slots, n = prefix_trie.perfect_slots(keys)
    assert n == len(np.unique(keys, axis=0)) and set(slots) == set(range(n))
    assert len({(s, *k) for s, k in zip(slots.tolist(), keys.tolist())}) == n


@pytest.mark.parametrize("block", [20, 200, prefix_trie.BLOCK], ids=["many rounds", "some rounds", "one round"])
def test_nodes_match_plain_dictionaries(spark, block):
    r, rows, expected = random.Random(7), [], {}
    for c in range(400):  # made-up turns: few different ones, so that beginnings are shared; a third of the conversations is the same
        turns = [("user", "hé"), ("assistant", "ok")] if c % 3 == 0 else [
            (r.choice(["user", None]), r.choice(["a", "", None, "a\n"])) for _ in range(r.choice([0, 1, 2, 3, 5, 40 if c % 50 == 1 else 6]))]
        expected[c * 37] = [(role or "", text or "") for role, text in turns]
        rows += [(c * 37, t or None, role, text, "x", b"1") for t, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string, path binary")
    ids = spark.createDataFrame([(c,) for c in expected], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, block).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_trie(expected), key=repr)


def test_few_or_no_conversations(spark):
    schema = "conv_id int, turn int, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    # a repeated row is a turn of its own
    twice = spark.createDataFrame([(-5, 1, "user", "long " * 9000)] * 2 + [(None, 1, "user", "x")], schema)
    got = [tuple(r)[:7] for r in prefix_trie.prefix_trie(twice).orderBy("depth").collect()]
    assert got == [(-5, 0, None, 1, 1, 1, 0), (-5, 1, -5, 1, 1, 1, 0), (-5, 2, -5, 1, 0, 1, 0)]
