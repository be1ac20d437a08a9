"""Fingerprints worked out bit by bit, and which documents are left without near copies."""

import re

import xxhash

from innledger.llm import simhash


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count_of_bits():
    texts = [None, "", " \t\n", "One", "one TWO", "a b c", "a b c d", "a b c a b c a b c", "Ärna ÄRNA õhk x\vy", "x" * 5000, "Sea air and quiet woods " * 300]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_one_document_of_each_group_stays(spark):
    a, b = "a quiet house by the sea with room for ten", "another text about something else entirely"
    rows = [(5, a, "x"), (3, a.upper(), "y"), (4, b, "x"), (9, None, None), (8, " ", "x"), (None, a, "z"), (None, a, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=repr) == sorted([rows[1], rows[2], rows[4], rows[5], rows[6]], key=repr)
    assert simhash.without_near_copies(docs.where("false")).count() == 0
