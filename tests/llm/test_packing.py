"""Packed pieces against the tokenizer's own library, and an exact round trip."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from randflow.llm import packing
from randflow.llm.packing import pack_documents, whole_sequences

TEXTS = [None, "", " ", "It's a  test\n\n of  words,   ", "Größe élan 123 ½ ٣ 漢字かな 🙂🙂", "a" * 3000, "x, y; " * 700,
         "<|endoftext|> is text", "   odd   spaces　", "don't WE'LL I'd 'sx"]


@pytest.fixture(scope="module")
def definition() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_pieces_hold_every_id_once_and_fill_the_windows(spark, definition):
    own = Tokenizer.from_str(definition)
    expected = {i: [*own.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n int").repartition(4)
    packed = pack_documents(docs, definition, window=256).cache()
    rows = packed.collect()
    for i, ids in expected.items():
        own_rows = sorted((r.start, r.length, r.ids, r.doc_tokens) for r in rows if r.doc_id == i)
        assert b"".join(r[2] for r in own_rows) == np.array(ids, "<u4").tobytes()
        assert all(r[3] == len(ids) for r in own_rows)
    total = sum(map(len, expected.values()))
    at = sorted((r.sequence_id * 256 + r.offset, r.length) for r in rows)
    assert [a + n for a, n in at] == [a for a, _ in at[1:]] + [total]
    assert all(r.offset + r.length <= 256 for r in rows)
    sequences = whole_sequences(packed, 256).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in sequences] == list(range(-(-total // 256)))
    assert all(len(r.ids) == 1024 for r in sequences[:-1])
    joined = b"".join(r.ids for r in sequences)
    assert joined[:total * 4] == b"".join(r.ids for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)))


def test_special_tokens_and_long_whitespace_get_the_library_s_ids(spark, definition):
    own = Tokenizer.from_str(definition)
    # Made up for this test.
    texts = ["one<|endoftext|>two <|endoftext|>", "a" + " " * 1_100_000 + "b", "\n" * 1_100_000, " \t" * 90_000 + "c"]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), definition,
                          window=1 << 22).collect()
    for i, text in enumerate(texts):
        ids = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start))
        assert ids == np.array([*own.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
    assert np.array(50256, "<u4").tobytes() in next(r.ids for r in rows if r.doc_id == 0)


def test_long_texts_are_encoded_in_parts(definition, monkeypatch):
    text = "Some words, 12 numbers  and\n  more <|endoftext|> it's  so " * 40
    encoder = packing.ByteLevelEncoder(definition)
    whole = encoder.encode_packed(text, np.uint32)
    monkeypatch.setattr(packing, "PART_CHARS", 30)
    assert encoder.encode_packed(text, np.uint32) == whole


def test_repeated_words_are_encoded_once(definition, monkeypatch):
    rng = np.random.default_rng(1)
    marks = np.array(["a", "Bc", " ", " ", "  ", "\n", "\t", "'s", "'", "12", "\u00e9", "\u00a0", "\u3000", "\u4e2d", "\x1c", "\x85", "!", "\U0001f600"])
    texts = [None, "", *("".join(rng.choice(marks, size)) for size in rng.integers(0, 40, 800)), "<|endoftext|> x", "some words again " * 2000]
    encoder, own, sent = packing.ByteLevelEncoder(definition), Tokenizer.from_str(definition), []

    class Counting:
        def encode_ordinary(self, text: str, fast=encoder.fast) -> list[int]:
            sent.append(len(text))
            return fast.encode_ordinary(text)

    monkeypatch.setattr(encoder, "fast", Counting())
    found = list(encoder.encode_column(pa.array(texts)))
    expected = [own.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert np.concatenate([counts for _, counts in found]).tolist() == [len(ids) for ids in expected]
    assert np.concatenate([ids for ids, _ in found]).tolist() == [i for ids in expected for i in ids]
    assert sum(sent) < sum(len(t or "") for t in texts) / 2


def test_token_counts_equal_the_library_s(spark, definition):
    own = Tokenizer.from_str(definition)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    counts = {r.doc_id: r.n_tokens for r in packing.with_token_counts(docs, definition).collect()}
    assert counts == {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_empty_table(spark, definition):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), definition).collect() == []
