"""Every operator on small rows built here, odd ones included, against a plain version of the same rule."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from tillhouse.llm.chat import fold_messages
from tillhouse.llm.fingerprints import likeness, sketch
from tillhouse.llm.language import fit_language, label_languages
from tillhouse.llm.near_copies import near_copies
from tillhouse.llm.packing import SequencePacker, pack_documents
from tillhouse.llm.pieces import decode_texts, encode_texts
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity, segments

DOCS = "doc_id long, text string, start string, score int"  # the last two clash with results' names
# Made up for the tests: nulls, blanks, repeated rows, control strings and a long text.
ODD = [
    (1, "The cat sat on the mat, and then it didn't stop.", "x", 1),
    (1, "The cat sat on the mat, and then it didn't stop.", "x", 1),
    (2, None, None, None),
    (3, "", "y", 2),
    (4, " \n\t", "y", 2),
    (None, "naïve Straße ΑΣ <|endoftext|> a\x1cb 中文 12,5", "z", 3),
    (5, "a b " * 6000, "z", 3),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_holds_every_id_once(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(docs, max_tokens=256, max_segments=3).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, list(np.frombuffer(p.ids, "<u4"))))
        sequences[p.sequence_id].append((p.offset, p.length))
    for key, text, *_ in ODD:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        copies = sum(row[0] == key for row in ODD)
        assert sorted(i for _, part in texts[key] for i in part) == sorted(ids * copies)
        if copies == 1:
            assert [i for _, part in sorted(texts[key]) for i in part] == ids
    for parts in sequences.values():
        parts.sort()
        total = sum(n for _, n in parts)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert len(parts) <= 3 and total <= 256 and total & (total - 1) == 0
    assert pack_documents(empty).collect() == []


def test_packing_keeps_the_loss_limit():
    packer = SequencePacker(max_tokens=100, max_segments=8, max_loss_tokens=40)
    out = []
    for key, (n, prompt) in enumerate([(90, 60), (30, 0), (250, 10), (5, 5), (100, 99)] * 20):
        out += [(*piece, prompt) for piece in packer.add(key, bytes(4 * n), prompt)]
    prompts = [60, 0, 10, 5, 99] * 20
    out += [(*piece, prompts[piece[0]]) for piece in packer.finish()]
    loss = defaultdict(int)
    for key, start, ids, _, sequence, _, prompt in out:
        loss[sequence] += max(0, start + len(ids) // 4 - max(start, prompt))
    assert max(loss.values()) <= 40 and sum(len(p[2]) // 4 for p in out) == 20 * 475


def test_pieces_equal_the_whole_text(docs, empty):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    parts = defaultdict(list)
    for r in decode_texts(encode_texts(docs.where("doc_id <> 1 or doc_id is null"), long_text=20)).collect():
        parts[r.doc_id].append((r.start, r.ids, r.text))
    for key, text, *_ in ODD[2:]:
        own = sorted(parts[key])
        assert [i for _, ids, _ in own for i in ids] == model.encode(text or "")
        assert " ".join(t for _, _, t in own) == (text or "")
    assert len(parts[5]) > 100 and encode_texts(empty).collect() == []


def _groups(rows, words, percent):
    """Components by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if x]
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set())
    part = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    return sorted((k, len(s), min(r[0] for r, q in zip(rows, part) if q == p)) for (k, _), s, p in zip(rows, sets, part))


def test_near_copies_equal_all_pairs(spark, empty):
    rng = np.random.default_rng(5)
    rows = [(0, None), (1, ""), (2, " "), (3, "one"), (4, "ONE"), (5, "one two")]
    for base in range(6):
        words = [f"w{x}" for x in rng.integers(0, 400, 60)]
        for _ in range(25):
            own = list(words)
            for at in rng.integers(0, 60, rng.integers(0, 4)):
                own[at] = f"e{rng.integers(0, 9)}"
            rows.append((len(rows), " ".join(own)))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=80)
    assert sorted(map(tuple, found.collect())) == _groups(rows, 3, 80)
    assert near_copies(empty).collect() == []


def test_segments_cannot_be_raised():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert [(a, b) for a, b, _ in segments(scores)] == [(0, 1), (2, 3), (4, 11)]
    assert segments(np.array([-1.0])) == [] and segments(np.zeros(0)) == []


def test_toxicity_learns_made_up_insults(spark, docs, empty):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        words = [f"word{x}" for x in rng.integers(0, 50, 30)]
        if i % 4 == 0:
            words[3] = words[17] = "grubble"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(made.select("doc_id", "text"), made.where("doc_id < 300").select("doc_id", "toxic"))
    wrong = score_toxicity(made, model).join(made, "doc_id").where((F.col("score") >= 0.5) != (F.col("toxic") == 1))
    assert wrong.count() == 0
    assert all(r.passages == [] and r.score < 0.5 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(empty, fit_toxicity(empty, made.select("doc_id", "toxic").limit(0))).collect() == []


def test_toxicity_finds_words_in_rare_forms(spark):
    # Made up for the test: one common insult, and six rare ones that clean texts hold once each.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(2000):
        words = [f"word{'abcdefghij'[x // 10]}{'abcdefghij'[x % 10]}" for x in rng.integers(0, 100, 30)]
        if i < 150:
            words[5] = "grubble"
        elif i < 228:
            words[5] = "qrstuv"[i % 6] * 3
        rows.append((i, " ".join(words), int(i < 222)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(made, fit_toxicity(made.select("doc_id", "text"), made.select("doc_id", "toxic"))).join(made, "doc_id")
    assert scored.where("toxic = 1 and score < 0.5").count() == 0
    assert scored.where("toxic = 0 and score >= 0.5").count() <= 6


def test_languages_of_mixed_text(spark, docs, empty):
    # Made up for the test: two languages with letters of their own.
    rng = np.random.default_rng(3)

    def text(letters, n):
        return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))

    rows = [(i, text("abcde" if i % 2 else "vwxyz", 40), "one" if i % 2 else "two") for i in range(200)]
    model = fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, text("abcde", 30) + " " + text("vwxyz", 10)), (2, "12 34"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in label_languages(mixed, model).collect()}
    assert got[1].lang == "one" and [(s.lang, s.start, s.words) for s in got[1].spans] == [("one", 0, 30), ("two", 30, 10)]
    assert (got[2].lang, got[2].score, got[2].spans, got[3].lang) == ("und", 0.0, [], "und")
    assert label_languages(docs, model).count() == len(ODD)
    assert label_languages(empty, fit_language(empty.withColumn("lang", F.lit("x")))).collect() == []


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "Das ist ein Satz.", None), (2, "12 34", None), (3, None, None), (4, "中文", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_long_repetitive_texts_keep_all_shingles(spark):
    # Made up for the test: long texts of two shingles each.
    texts = [f"{a} {a}{a} " * 6000 for a in "abcdefgh"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", sketch(F.col("text")).alias("sketch"))
    assert [(r.sketch.scale, len(r.sketch.hashes)) for r in got.collect()] == [(1, 2)] * len(texts)
    pairs = got.alias("a").join(got.alias("b"), F.col("a.text") < F.col("b.text"))
    assert pairs.where(likeness(F.col("a.sketch"), F.col("b.sketch")) > 0).count() == 0


def test_the_latest_of_two_regenerations_stays(spark):
    # Made up for the test: a conversation whose answer is regenerated twice, the second time after it went on.
    log = [
        (1, 0, 1, "message", "user", "Hi"), (1, 1, 2, "message", "assistant", "one"), (1, 1, 4, "regenerate", "assistant", "two"),
        (1, 2, 5, "message", "user", "And?"), (1, 1, 8, "regenerate", "assistant", "thr"), (1, 1, 9, "delta", "assistant", "ee"),
    ]
    got = fold_messages(spark.createDataFrame(log, "conv_id long, turn int, seq int, kind string, role string, text string"))
    assert [(r.role, r.text) for r in got.orderBy("position").collect()] == [("user", "Hi"), ("assistant", "three")]


def test_only_wanted_languages_stay(spark):
    # Made up for the test: two languages with letters of their own; some documents don't say theirs.
    rows = [(i, " ".join(["abc cab bca", "xyz zyx yzx"][i % 2] for _ in range(5)), ["one", "two"][i % 2] if i < 40 else None) for i in range(50)]
    docs = spark.createDataFrame([*rows, (50, "12 34", "one")], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "", wanted=["one"]).collect()) == list(range(0, 50, 2))
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == list(range(50))
