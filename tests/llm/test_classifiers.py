"""Held-out accuracy of the text classifiers, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from randflow.llm import ngrams, toxicity
from randflow.llm.language import identify_languages
from randflow.llm.quality import score_quality
from randflow.llm.toxicity import THRESHOLD, Network, ToxicityModel, fit_toxicity, in_windows, score_toxicity, sigmoid, tokens_of

ODD = [None, "", " \n ", "123 456", "x", "word " * 60_000]


def made_up_documents(count: int = 700) -> list[tuple]:
    """Documents made up for the test: two invented languages, shouted junk, one stem of insults."""
    rng = random.Random(1)
    parts = {"aa": ["ba", "do", "ri", "mu"], "bb": ["ki", "ze", "sho", "pe"]}
    rows = []
    for i in range(count):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(rng.choice([12, 60, 200]))]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words[rng.randrange(len(words))] = "grbl" + rng.choice(parts[lang]) + rng.choice(parts[lang])
        text = " ".join(words)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), lang if i % 9 else None, good, toxic, "x"))
    return rows + [(count + i, text, None, None, None, "x") for i, text in enumerate(ODD)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, quality int, toxic int, "
                                 "score string").repartition(4).cache()


def test_languages(docs):
    got = identify_languages(docs, F.col("doc_id") % 2 == 0).select("doc.doc_id", "doc.lang", "lang_pred").collect()
    assert len(got) == 700 + len(ODD)
    known = [r for r in got if r.doc_id % 2 and r.lang]
    assert np.mean([r.lang_pred == r.lang for r in known]) > 0.98
    assert {r.doc_id - 700 for r in got if r.lang_pred == "und"} == {0, 1, 2, 3}


def test_languages_learn_from_learning_rows_only(spark):
    # Every second document is held out; changing one changes no other prediction.
    rows = [r[:3] for r in made_up_documents(200)]
    schema, learn = "doc_id long, text string, lang string", F.col("doc_id") % 2 == 0
    before, after = ({r.doc.doc_id: (r.lang_pred, r.score) for r in identify_languages(spark.createDataFrame(
        [(i, text + extra if i == 1 else text, lang) for i, text, lang in rows], schema), learn).collect()}
        for extra in ("", " zq" * 5000))
    assert {i for i in before if before[i] != after[i]} <= {1}


def test_rare_language_is_predicted(spark):
    # Invented languages; the third has one example among some thousands.
    rng = random.Random(4)
    parts = [["ba", "do", "ri", "mu"], ["ki", "ze", "sho", "pe"], ["xu", "wof", "gy", "ja"]]
    kinds = [0, 1] * 2500 + [2] * 2
    rows = [(i, " ".join("".join(rng.choices(parts[kind], k=3)) for _ in range(30)), "abc"[kind]) for i, kind in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs, F.col("doc_id") != 5001).where("doc.doc_id >= 4990").collect()
    assert all(r.lang_pred == r.doc.lang for r in got)


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "ab ba", "a"), (2, "\u00b2 \u00bd \u2462", "a"), (None, "x", None)], "doc_id long, text string, lang string")
    assert {r.doc.doc_id: r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()} == {1: "a", 2: "und", None: "a"}


def test_long_texts_count_piece_by_piece(monkeypatch):
    text = "ab  ab ab cd cd x " * 40
    space = ngrams.NgramSpace(echoes=True)
    whole = next(space.blocks(pa.array([text])))
    monkeypatch.setattr(ngrams, "PIECE_CHARS", 50)
    assert (next(space.blocks(pa.array([text]))) == whole).all()


def test_passages_of_long_texts_have_the_windows_of_the_whole(monkeypatch):
    rng = np.random.default_rng(0)
    model = ToxicityModel(rng.normal(size=(toxicity.INPUTS, toxicity.SLOTS)).astype(np.float32), Network.start())
    texts = pa.array(["a bc d\u00e9 " * 900, None, "\u6f22\u5b57\u3001x" * 700, "w" * 5000 + " b" * 90, "", "k m " * 500 + "q" * 3000])
    whole = model.score(texts)
    monkeypatch.setattr(toxicity, "CHUNK_BYTES", 700)
    assert np.allclose(model.score(texts), whole)


@pytest.mark.parametrize(("label", "job", "least"), [("quality", score_quality, 0.3), ("toxic", score_toxicity, 0.7)])
def test_labels(docs, label, job, least):
    labels = docs.select("doc_id", label)
    got = job(docs.select("doc_id", "text"), labels, F.col("doc_id") % 2 == 0).select("doc.doc_id", "score").collect()
    truth = {r.doc_id: r[label] for r in labels.collect()}
    assert len(got) == 700 + len(ODD) and all(0 <= r.score <= 1 for r in got)
    known = [r for r in got if r.doc_id % 2 and truth[r.doc_id] is not None]
    assert np.mean([(r.score >= least) == truth[r.doc_id] for r in known]) > 0.95


def test_toxic_terms_inside_clauses_without_spaces():
    # Random characters made up for the test; two of them in a row stand for an insult.
    rng, rows = random.Random(2), []
    for i in range(900):
        clauses = ["".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(rng.randint(12, 20))) for _ in range(8)]
        if i % 3 == 0:
            at = rng.randrange(8)
            clauses[at] = clauses[at][:9] + "\u9b31\u9b32" + clauses[at][9:]
        rows.append("\u3002".join(clauses))
    labels = (np.arange(900) % 3 == 0).astype(np.int64)
    scores = fit_toxicity(pa.array(rows[:600]), labels[:600]).score(pa.array(rows[600:]))
    assert np.mean((scores >= THRESHOLD) == labels[600:]) > 0.95


def test_punctuation_beyond_ascii_ends_words():
    plain, quoted = (next(tokens_of(pa.array([t]))) for t in ("a word 漢字 é", "\u00a1a\u2003\u201cword\u201d\u3002漢字\u3000é\U00010100"))
    assert plain.slots.tolist() == quoted.slots.tolist()


def test_words_met_before_are_not_cut_into_ngrams_again(monkeypatch):
    rng, cut, ngrams = np.random.default_rng(2), [], toxicity.ngram_hashes
    texts = pa.array([None, "", *(" ".join(f"w{n}\u00e9" for n in rng.integers(0, 300, size)) for size in rng.integers(1, 120, 60))])
    model = ToxicityModel(rng.normal(size=(toxicity.INPUTS, toxicity.SLOTS)).astype(np.float32), Network.start())
    expected = []
    for tokens in (next(tokens_of(texts[i:i + 1])) for i in range(len(texts))):
        starts, lengths, _ = toxicity.windows(tokens.bounds)
        expected.append(model.net.logits(in_windows(toxicity.gather(model.table, tokens), starts), lengths).max())
    monkeypatch.setattr(toxicity, "ngram_hashes", lambda chunk, words, sizes: cut.append(len(words.starts)) or ngrams(chunk, words, sizes))
    for _ in range(2):
        assert np.allclose(model.score(texts), sigmoid(np.array(expected)), atol=1e-5)
    assert len(cut) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int")
    some = spark.createDataFrame([(1, "ab cd")], "doc_id long, text string")
    assert identify_languages(none, F.lit(True)).collect() == []
    for job in (score_quality, score_toxicity):
        assert job(none, none, F.lit(True)).collect() == []
        assert len(job(some, none, F.lit(True)).collect()) == 1


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = Network({k: v.astype(np.float64) for k, v in Network.start().p.items()})
    tokens = next(tokens_of(pa.array(["one two three four"])))
    assert len(tokens.slots) == 4
    x = in_windows(rng.normal(size=(80, 6)), np.array([0, 20, 40]))
    lengths, labels = np.array([32, 5, 0]), np.array([1, 0, 1])

    def loss() -> float:
        chance = sigmoid(net.logits(x, lengths))
        return float(-np.log(np.where(labels == 1, chance, 1 - chance)).sum())

    trace: dict = {}
    slopes = net.gradients(trace, sigmoid(net.logits(x, lengths, trace)) - labels)
    for name, values in net.p.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        own, step = values[at], 1e-3
        values[at] = own + step
        up = loss()
        values[at] = own - step
        down = loss()
        values[at] = own
        assert slopes[name][at] == pytest.approx((up - down) / (2 * step), abs=2e-3)
