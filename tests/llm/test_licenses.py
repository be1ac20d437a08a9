"""License detections against plain Python on small made-up texts."""

import re

import pytest

from innledger.llm import licenses
from innledger.llm.license_rules import CONFIDENCE, Rule, license_rules

TEXTS = [
    None, "", " \n", "no rights at all", "Released UNDER the\nMIT-License, and under the mit license.", "under the mit licenses",
    "Apache License, Version 2.0", "apache license version 20", "CC BY-NC 4.0; cc (by) nc cc-by-nc", "xcc by nc", "cc by ncé",
    "GNU Lesser General Public License, version 2.1 or later", "GPL-3.0-or-later", "SPDX-License-Identifier: BSD-3-Clause",
    "Redistribution and use in source and binary forms, with or without modification, are permitted. Copyright 2020 X. All rights reserved.",
    "This work is licensed under the GNU General Public License, version 3.", "\u0001 mit license \u0002", "İ K mit license",
    "word " * 3000 + "under the mit license " * 3000,
]


def plain(text, rules):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    base = [(i, label) for phrase, label in licenses.PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    line = " " + " ".join(words) + " "
    spans = []
    for r in rules:
        for m in re.finditer(f" ({r.pattern})(?= )", line):
            start = line.count(" ", 0, m.start())
            spans.append((start, start + m[1].count(" ") + 1, r.strength, r.label))
    labels = {s[3] for s in spans if not any(
        o != s and o[0] <= s[0] and o[1] >= s[1] and o[2] <= s[2] and (o[:3] != s[:3] or o[3] < s[3]) for o in set(spans))}
    starts = [i for i, _ in base]
    return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in base})),
            ",".join(sorted({b for _, b in base} | labels)))


def test_scan_matches_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "x", 1.5, None) for i, t in enumerate(TEXTS)] + [(None, TEXTS[4], None, None, "b"), (4, TEXTS[4], "x", 1.5, None)],
                                 "doc_id long, text string, labels string, score double, line string")
    got = licenses.licensed(docs).collect()
    assert len(got) == len(TEXTS) + 2
    rules = license_rules()
    for r in got:
        text = TEXTS[4 if r["doc_id"] is None else r["doc_id"]]
        if len(text or "") < 9000:
            assert tuple(r)[1:7] == plain(text, rules), text
        assert (r["score"] > 0) == bool(r["labels"]) and 0 <= r["score"] <= 1
    assert tuple(got[len(TEXTS) - 1])[1:7] == (15000, 3000, 3000, 14996, "mit", "mit")
    assert licenses.licensed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("strengths, expected", [((2, 1), "long,short"), ((1, 2), "long"), ((2, 2), "long")])
def test_only_a_stronger_or_equal_detection_hides_what_it_contains(spark, strengths, expected):
    rules = [Rule("long", strengths[0], "license", "a b license c"), Rule("short", strengths[1], "license", "b license"),
             Rule("across", 4, "license", "license c d")]
    docs = spark.createDataFrame([(1, "a b license c"), (2, "a b license c d")], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.licensed(docs, rules).collect()}
    assert got[1] == expected and got[2] == ",".join(sorted([*expected.split(","), "across"]))


def readings(pattern):
    """What an expression can match, with its optional parts left out."""
    m = re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\](\??)|[^)\]](\?)", pattern.replace(".{", "{"))
    if not m:
        return [re.sub(r"\{[^}]*\}", "", pattern)]
    parts = [""] if m[2] or m[4] or m[5] else m[1].split("|") if m[1] is not None else list(m[3])
    pattern = pattern.replace(".{", "{")
    return [r for part in parts for r in readings(pattern[:m.start()] + part + pattern[m.end():])]


def test_every_rule_is_tried_where_it_matches():
    rules = license_rules()
    assert len(rules) > 300 and {r.strength for r in rules} == set(CONFIDENCE)
    missed = [(r.keyword, text) for r in rules for text in readings(r.pattern)
              if r.keyword not in text or not (any(part in text for part in licenses.TELLING) or "cc by" in text)]
    assert not missed
