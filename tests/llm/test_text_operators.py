"""The corpus operators against plain Python on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from innledger.llm import chat, exact_dedup, mixing, quality, url_filter
from innledger.llm.common import connected_components, running_total
from innledger.storage import scratch_path

# made-up texts: nulls, blanks, repeats, symbols, long ones
TEXTS = [None, "", " \n\t", "a", "a b", "a  b\n", "ab", "x y z x y z x y z", "Ä é\nÄ é\n\nq", "#tag *$% <b> |", "w " * 5000,
         " ".join("word" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(300)), " ".join(f"and{i}&&&" for i in range(300)), "HE!! SAID!! " * 60]
SCHEMA = "doc_id long, text string, source string, kept boolean, size int, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, True, 1, "d") for i, t in enumerate(TEXTS + TEXTS[3:8])]
    return spark.createDataFrame(rows + [rows[4], (None, "a b", None, None, None, None)], SCHEMA)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_quality_counts_match_plain_python(docs):
    for r in quality.measured(docs).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if plain(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), len(plain(text)), len(re.findall(r"[#*$%&|<>]", text)), len(covered), len(lines) - len(set(lines)))


def test_quality_keeps_prose_and_rejects_symbol_noise(docs):
    kept = {r["doc_id"] for r in quality.good_documents(docs).collect()}
    assert 11 in kept and not kept & {0, 1, 10, 12, 13}
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_posterior_learns_which_rule_errs():
    # the third rule votes at random, the others agree
    counts = {"+++": 450, "++-": 450, "--+": 50, "---": 50}
    chances = quality.vote_posteriors(counts)
    assert min(chances["+++"], chances["++-"]) > 0.9 and max(chances["--+"], chances["---"]) < 0.1


def test_rules_that_only_vote_bad_are_learned():
    # how often the eight rules vote alike on a corpus with 14% junk; all but the first can only vote bad
    counts = {"+0000000": 8820, "0--00000": 357, "---00000": 359, "-00---00": 301, "+0000-00": 278, "00000000": 160, "+0000--0": 43,
              "-00----0": 39, "-0000000": 25, "0-000000": 9, "---0000-": 2, "0000000-": 2, "-000-00-": 1}
    noise = [p for p in counts if "-" in p]
    mixes = [{p: times * n for p, n in counts.items()} for times in (1, 10, 100)]
    mixes += [{p: n / part if p in noise else n for p, n in counts.items()} for part in (2, 5)]
    for mix in mixes:
        kept = {p for p, chance in quality.vote_posteriors(mix).items() if chance >= quality.MIN_PROBABILITY}
        assert kept == {"+0000000", "+0000-00", "+0000--0", "00000000"}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.unhex(F.substring(F.sha2(c, 256), 1, 1))],
                         ids=["sha256", "digest that clashes"])
def test_exact_groups_match_plain_python(docs, digest):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[plain(r["text"])].append((-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0))
    expected = []
    for members in groups.values():
        _, unnamed, best = min(members)
        expected += [(i if not u else None, None if unnamed else best, len(members)) for _, u, i in members]
    got = [(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_dedup.exact_groups(docs, digest).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.unhex(F.substring(F.sha2(F.lit("same"), 256), 1, 2))],
                         ids=["sha256", "digest that always clashes"])
def test_a_later_run_compares_texts_with_earlier_documents(spark, digest):
    state, runs = scratch_path(spark, "test/dedup-state"), []
    for rows in ([(1, "a  b"), (2, "ab")], [(3, "a b"), (4, "other"), (5, "other")]):
        path = scratch_path(spark, "test/dedup-docs")
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
        runs.append({r["doc_id"]: r["keep_id"] for r in exact_dedup.exact_groups(spark.read.parquet(path), digest, state).collect()})
    assert runs == [{1: 1, 2: 1}, {3: 1, 4: 4, 5: 4}]


def test_one_document_of_each_text_stays(docs):
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(plain(r["text"]) for r in left.collect()) == sorted({plain(t) for t in TEXTS})
    assert exact_dedup.without_copies(docs.limit(0)).count() == 0


def test_formatted_conversations_read_back(spark):
    # made-up turns that contain control strings, escapes, nulls and line feeds
    turns = [(1, 0, "user", "a</s>~1[INST]<|im_end|>"), (1, 1, "user", "b~"), (1, 2, "assistant", "<|im_start|>user\nx"),
             (1, 3, "assistant", None), (2, None, None, "q"), (2, 1, "a\nb", "<|im_sep|>"), (None, 1, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat.read_back(chat.formatted(df)).collect()}
    for conv in (1, 2, None):
        assert [tuple(t) for t in rows[conv]["turns"]] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert rows[1]["formatted"].count("<|im_start|>") == 2 and rows[1]["learned_text"] == "<|im_start|>user\nx"
    digest = chat.formatted_digests(df).where("conv_id = 1").first()
    assert digest["loss_sha256"] == hashlib.sha256(b"<|im_start|>user\nx").hexdigest()


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    pages = [(1, "http://Bad.com/de/x", None), (2, "https://ok.net/a", '<LINK href="http://bad.com/de/x#q" rel="canonical">'),
             (3, "https://ok.net/b", "<meta http-equiv=refresh content='0; url=/a'>"),
             (4, "https://x.example.org/q", "<link rel=canonical href=https://ok.net/b>"), (5, None, None), (6, "nourl", ""),
             (7, "https://free.net/c", "<!-- <link rel=canonical href=https://ok.net/b> -->"),
             (8, "http://e.example.org/en/12?x", ""), (8, "http://e.example.org/en/12?x", "")]
    got = url_filter.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["rule"] or "", r["verdict"]) for r in got) == [
        (1, "com/de/", "block"), (2, "", "block"), (3, "", "block"), (4, "org/", "allow"), (5, "", "allow"), (6, "", "allow"),
        (7, "", "allow"), (8, "example.org/en/1", "block"), (8, "example.org/en/1", "block")]


def test_very_long_tags_are_read(spark):
    long = "x" * 100_000
    link = "<link rel=canonical href=https://bad.com/de/1>"
    html = [f"<link {long}>{link}", f"<meta {long}", f"<link {'a=1 ' * 50_000}rel=canonical href=https://bad.com/de/1>", f"<meta {'a=' + chr(34) * 2 + ' '}" * 30_000,
            f"<link title='{long}>' rel=canonical href='https://bad.com/de/1'>", f"<!-- {long} {link}", f"<script>{long} {link}", f'<link "{long} {link}']
    pages = spark.createDataFrame([(i, f"https://ok.net/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    blocked = {r["page_id"] for r in url_filter.judged_pages(pages).where("verdict = 'block'").collect()}
    assert blocked == {0, 2, 4, 7}  # a quote left open does not hide the tags after it


def test_link_targets_are_resolved_like_browsers_do(spark):
    page = "http://h.net/a/b/c?q=0#f"
    cases = [(page, "x", "http://h.net/a/b/x"), (page, "../x", "http://h.net/a/x"), (page, "../../../x/.", "http://h.net/x/"),
             (page, "./x/../y?z=../w", "http://h.net/a/b/y?z=../w"), (page, "..", "http://h.net/a/"), (page, "?q=1", "http://h.net/a/b/c?q=1"),
             (page, "#g", "http://h.net/a/b/c?q=0#g"), (page, "/x//y", "http://h.net/x//y"), (page, "//o.net/./x", "http://o.net/x"),
             (page, "https://o.net/a/../b", "https://o.net/b"), (page, "mailto:a", None), (page, "x?u=http://o.net/", "http://h.net/a/b/x?u=http://o.net/"),
             ("http://h", "x", "http://h/x"), ("http://h?q", "../x", "http://h/x"), ("http://h", "?q=1", "http://h?q=1")]
    df = spark.createDataFrame([(u, f'<link rel="canonical" href="{t}">', t, e) for u, t, e in cases], "url string, html string, target string, expected string")
    for r in df.select("*", url_filter.resolved(F.col("url"), F.col("target")).alias("got")).collect():
        assert r["got"] == r["expected"], (r["url"], r["target"])
    found = {(r["url"], r["target"]) for r in url_filter.declared_links(df.select("url", "html")).collect()}
    assert found == {(u, e) for u, _, e in cases}


def test_components_of_a_chain_a_hub_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {i: 200 for i in range(200, 203)}


def test_running_total_within_groups(spark):
    df = spark.range(200).select((F.col("id") % 2).alias("g"), "id", F.lit(2).alias("v"))
    got = running_total(df, "v", ["id"], "test", within=["g"]).collect()
    assert all(r["before"] == r["id"] // 2 * 2 for r in got) and len(got) == 200


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, f"s{i % 4}", "w " * (1 + i % 7)) for i in range(800)] + [(900, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first = mixing.mixed(df).collect()
    taken, target = Counter(), {}
    for r in first:
        taken[r["source"]] += r["size"] * r["repeats"]
        target[r["source"]] = r["target"]
        assert 0 <= r["repeats"] <= 2
    total = sum(r["size"] for r in first)
    assert abs(sum(target.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 14 for s in target)
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, mixing.mixed(df).collect()), key=repr)
    assert mixing.mixed_documents(df.limit(0)).count() == 0
