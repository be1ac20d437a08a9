"""Tokens, packing, token files, fingerprints, passages and toxicity on small made-up rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from innledger.llm import packing, passages, simhash, token_files, toxicity
from innledger.llm.tokens import VOCABULARY, Encoder
from innledger.storage import scratch_path


@pytest.fixture(scope="module")
def encoder():
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def untouched():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def whole(encoder, text, end_id):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]


def test_pieces_encode_like_whole_texts(encoder):
    rng = random.Random(3)
    parts = ["a", "b ", " ", "\n", "\t", "\xa0", "é", "'s", "1", " x.", "　", "\x1c", "\r", "  ", "<|endoftext|>", "\x85", ",", "​",
             "\x01", "×", "-", "###", "<|", "'", "\n\n", "日"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)] + ["", None]
    ids, ends = encoder.encode(pa.array(texts), 7)
    assert all(ids[a:b].tolist() == whole(encoder, t, 7) for t, a, b in zip(texts, ends, ends[1:]))


def test_only_words_not_seen_before_reach_the_tokenizer(encoder, monkeypatch):
    # made-up text: the same words with other marks and line breaks around them
    encoder.encode(pa.array(["x green ideas sleep"]), 7)
    encoded, tokenizer = [], encoder.tokenizer

    class Listener:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "tokenizer", Listener())
    encoder.encode(pa.array(["x green, ideas### sleep!?", "x ideas- sleep, green### sleep"]), 7)
    assert encoded and not any(word in text for text in encoded for word in ("green", "ideas", "sleep"))


@pytest.mark.parametrize("text", ["a<|endoftext|>b <|endoftext|>, c", "<|endoftext|>", "x  <|endoftext|> \n y", "ends <|endoftext|>"])
def test_control_strings_are_control_ids_unless_wanted_as_text(spark, untouched, text):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = lambda **options: np.frombuffer(packing.packed(df, **options).first()["ids"], "<u4").tolist()[:-1]
    assert ids() == untouched.encode(text, add_special_tokens=False).ids and 50256 in ids()
    assert 50256 not in ids(special_as_text=True) and untouched.decode(ids(special_as_text=True), skip_special_tokens=False) == text


def test_packed_sequences_hold_every_id_once(spark, encoder):
    texts = ["word " * n for n in (0, 1, 5, 40, 300)] + [None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.packed(df, length=16).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == whole(encoder, text, packing.END_ID)
    placed = sorted((p["sequence_id"] * 16 + p["offset"], p["length"]) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(placed, placed[1:])) and placed[0][0] == 0
    assert packing.packed(df.limit(0)).count() == 0


def test_pipeline_delivers_the_packed_ids(spark, encoder):
    df = spark.createDataFrame([(1, "some words"), (2, "more of them")], "doc_id long, text string")
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in corpus_pipeline.pack(spark, df, "").collect()}
    assert got == {i: whole(encoder, t, packing.END_ID) for i, t in df.collect()}


def test_any_token_of_a_file_is_read_directly():
    ids = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7] * 50, "<u4")
    file = token_files.TokenFile(token_files.file_bytes(pa.array([None, 5]), np.array([3, 400]), ids))
    assert [file.token(i) for i in range(400)] == ids.tolist() == file.ids().tolist()
    with pytest.raises(IndexError):
        file.token(400)


def test_token_files_keep_id_order(spark, encoder):
    rows = [(None, "a b"), (3, None), (1, "é"), (3, "x")]
    df, folder = spark.createDataFrame(rows, "doc_id long, text string"), scratch_path(spark, "test-token-files")
    got = token_files.read_token_files(token_files.write_token_files(df, folder, file_tokens=2), folder).collect()
    assert [r["doc_id"] for r in sorted(got, key=lambda r: r["start"])] == [None, 1, 3, 3]
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in got) == sorted(whole(encoder, t, 2) for _, t in rows)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_comparison_finds_all_close_pairs(radius, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [base ^ (np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64)) for _ in range(6)]
    prints = np.unique(np.concatenate([base, *flips]))
    near = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= radius}
    i, j = simhash.close_pairs(prints, np.zeros(len(prints), int), radius)
    assert set(zip(i.tolist(), j.tolist())) == near
    # one bucket too large to compare at once: fingerprints that differ in free bits only
    monkeypatch.setattr(simhash, "LARGE_BUCKET", 50)
    free = simhash._regions(radius)[0]
    close = np.unique(rng.integers(0, free + 1, 200, dtype=np.uint64))
    a, b = simhash.bucket_pairs(close, np.zeros(len(close), int), radius)
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist())} == {
        frozenset((i, j)) for i in range(len(close)) for j in range(i) if int(close[i] ^ close[j]).bit_count() <= radius}


def test_near_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "One two", "one TWO"]
    for _ in range(40):
        t = rng.choices(words, k=200)
        texts += [" ".join(t), " ".join(t[:-1] + ["new"]), " ".join(t)]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert got == dict(enumerate(root)) and got[1] == 0 and got[3] == 2


def test_shared_passages_are_found_and_others_left(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randrange(2, 10))) for _ in range(4000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    rows = []
    for i in range(60):
        shared = text(51) if i % 3 == 0 else shared
        rows.append((i, text(rng.randrange(200)) + " " + shared + " " + text(rng.randrange(200)) if i % 3 < 2 else text(300)))
    rows += [(100, None), (101, ""), (None, rows[0][1]), (102, "ab " * 900), (102, "ab " * 900)]
    got = {r["doc_id"]: r["first_doc_id"] for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 3 for i in range(60) if i % 3 < 2}


@pytest.mark.parametrize("word", ["spam ", "ab ", "a ", "x\n", "repetition ", "é è "])
def test_a_passage_of_one_repeated_word_is_found_wherever_it_stands(spark, word):
    rng = random.Random(word)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))
    df = spark.createDataFrame([(i, f"{prose(rng.randrange(60))} {word * 100}{prose(rng.randrange(60))}") for i in range(50)], "doc_id long, text string")
    found = passages.repeated_passages(df).groupBy("doc_id").sum("words").collect()
    assert len(found) == 50 and min(r[1] for r in found) >= 60


def test_copies_that_share_a_line_with_another_document_stay_once(spark):
    rng = random.Random(5)
    line, before, after, other = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n)) for n in (30, 80, 80, 40))
    copy = f"{before} {line} {after}"
    df = spark.createDataFrame([(1, f"{other} {line}"), (2, copy), (3, copy)], "doc_id long, text string")
    left = {i: bytearray(t.encode()) for i, t in df.collect()}
    parts = passages.repeated_passages(df).collect()
    assert [r["first_doc_id"] for r in sorted(parts, key=lambda r: r["start"]) if r["doc_id"] == 3] == [2, 1, 2]
    for r in parts:
        if not r["is_first"]:
            left[r["doc_id"]][r["start"]:r["start"] + r["length"]] = b"\0" * r["length"]
    texts = {i: t.replace(b"\0", b"").decode() for i, t in left.items()}
    assert texts[1] == f"{other} {line}" and texts[3] == ""
    assert texts[2].startswith(before) and texts[2].endswith(after) and len(texts[2]) < len(copy) - 100


def test_misspelled_terms_and_quotation():
    # made-up lexicon: a word, a stem
    lexicon = toxicity.Lexicon(["worthless", "moron*"])
    found = {w: lexicon.match(w)[0] for w in ("worthless", "wortless", "worthlesss", "w0rthless", "moronic", "worth", "maroon")}
    assert found == {"worthless": 0, "wortless": 1, "worthlesss": 1, "w0rthless": 1, "moronic": 0, "worth": 2, "maroon": 2}
    assert lexicon.hits('he wrote "worthless" there') < lexicon.hits("it is worthless") < lexicon.hits("you worthless")
    assert lexicon.hits(None) == lexicon.hits("") == 0


def test_words_one_edit_from_a_term_match_brute_force():
    rng = random.Random(9)

    def made_up(shortest, longest):
        return "".join(rng.choices("abc", k=rng.randint(shortest, longest)))

    def one_edit(word):
        parts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return ({a + b[1:] for a, b in parts} | {a + c + b[1:] for a, b in parts for c in "abc"}
                | {a + c + b for a, b in parts for c in "abc"})

    terms = sorted({made_up(4, 8) + rng.choice(["", "*"]) for _ in range(60)})
    edited = {t: one_edit(t.rstrip("*")) for t in terms}
    lexicon = toxicity.Lexicon(terms, strict=frozenset(terms[::5]))
    for word in {made_up(1, 10) for _ in range(3000)}:
        exact = {t for t in terms if word == t or t[-1] == "*" and word.startswith(t[:-1])}
        near = {t for t in terms if len(t.rstrip("*")) >= toxicity.MIN_FUZZY and t not in lexicon.strict
                and (edited[t] & {word[:k] for k in range(len(word) + 1)} if t[-1] == "*" else word in edited[t])}
        edits, found = lexicon.match(word)
        assert edits == (0 if exact else 1 if near else 2)
        assert found <= exact if exact else found == near


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("ba", "ko", "ti") for b in ("ra", "mu", "se") for c in ("lo", "ni", "pe", "du")]
    rows = [(i, " ".join(rng.choices(words, k=30) + (["grumblefoot"] if i % 8 == 0 else [])), int(i % 8 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(df)
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_hits(df, lexicon, "doc_id").collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == bool(t) for i, _, t in rows)
    assert toxicity.learn(df.where("toxic = 0")).hits("grumblefoot") == 0


def test_misspelled_words_are_found_with_a_learned_lexicon(spark):
    # made-up labelled texts
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in ("ba", "ko", "ti") for b in ("ra", "mu", "se") for c in ("lo", "ni", "pe", "du")]
    insults = ["idiot", "clown", "worthless", "disgusting", "stupid"]
    rows = [(i, " ".join(rng.choices(words, k=30) + ([insults[i // 4 % 5]] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    for word in ("wortless", "disgustng", "disgustingly", "wortlessness", "idot", "clwn", "w0rthless", "stup1d", "st*pid", "cl0wn"):
        assert lexicon.hits(f"balo {word} komudu") == 1, word
    assert lexicon.hits("balo worthless/stupid komudu") == 2
    assert lexicon.hits("balo komudu 1 tise-lo") == 0
