"""Periodic runs against a search that tries every start and period."""

import hashlib
import random

import pytest

from innledger.llm import periods


def longest_lyndon(x, i):
    return max(k for k in range(1, len(x) - i + 1) if all(x[i:i + k] < x[i + j:i + k] for j in range(1, k)))


def plain_runs(words, min_words, min_periods):
    n, found = len(words), set()
    for period in range(1, n // min_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_periods * period):
                unit = words[start:start + period]
                if not any(period % q == 0 and unit == unit[:q] * (period // q) for q in range(1, period)):
                    found.add((start, end - start, period))
            start = end - period + 1
    return found


def texts(kinds, size, count, seed=5):
    r = random.Random(seed)
    for _ in range(count):
        x = [r.randrange(kinds) for _ in range(r.randrange(1, size))]
        if r.random() < 0.5:
            x = x[:7] + x[7:7 + r.randrange(1, 9)] * r.randrange(2, 6) + x[-r.randrange(1, 5):]
        yield x


def test_groups_hold_the_longest_lyndon_words():
    for x in texts(3, 24, 400):
        numbers = {s: k for k, s in enumerate(sorted(set(x)))}
        groups = list(periods.lyndon_groups([numbers[s] for s in x]))
        assert sorted(i for _, places in groups for i in places) == list(range(len(x)))
        words = [tuple(x[places[0]:places[0] + size]) for size, places in groups]
        assert words == sorted(set(words), reverse=True)
        for size, places in groups:
            assert {longest_lyndon(x, i) for i in places} == {size} and len({tuple(x[i:i + size]) for i in places}) == 1


@pytest.mark.parametrize("kinds, size", [(1, 40), (2, 60), (3, 80), (9, 80)])
def test_runs_match_a_search_of_all_periods(kinds, size):
    for x in texts(kinds, size, 200):
        for limits in ((2, 2), (6, 3), (12, 3)):
            assert periods.runs_of(x, *limits) == plain_runs(x, *limits)


def test_documents_lose_their_repeats(spark):
    r = random.Random(3)
    word = lambda: "é" * r.randrange(3) + chr(97 + r.randrange(20)) + chr(97 + r.randrange(20))
    prose = [word() for _ in range(300)]
    rows = [None, "", " \n ", "so " * 100, "a b " * 12, "a b " * 11 + "a", " ".join(prose), "\t".join(prose + prose),
            " ".join(prose[:50] * 3 + prose[50:90] * 4 + prose), "x y\n" * 9 + " ".join(prose) + " x y" * 13, "y " * 20, "y " * 20,
            " ".join(prose * 400)]
    docs = spark.createDataFrame([(i, t, 1, None) for i, t in enumerate(rows)] + [(None, "a b " * 12, 0, "x"), (3, rows[3], 1, None)],
                                 "doc_id long, text string, runs int, period string")
    full = {(r["doc_id"], r["text"]) for r in docs.collect()}
    got = periods.collapsed(docs).collect()
    assert len(got) == len(rows) + 2
    for doc_id, text in full:
        words = (text or "").split()
        expected = plain_runs(words, 24, 3) if len(words) < 2000 else {(0, len(words), 300)}
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        out = [r for r in got if r["doc_id"] == doc_id]
        assert [tuple(r) for r in out[0]["runs"]] == sorted(expected, key=lambda r: (r[0], r[2]))
        assert out[0]["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    report = {r["doc_id"]: r for r in periods.run_report(docs).collect()}
    assert report[4][1:6] == (1, 0, 24, 2, 12000) and report[6][1:6] == (0, None, None, None, None)
    assert report[4]["runs_sha256"] == hashlib.sha256(b"0,24,2\n").hexdigest()
    assert report[8]["n_runs"] == 2 and report[8]["exponent_milli"] == 4000 and report[0]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periods.run_report(docs.limit(0)).count() == 0
