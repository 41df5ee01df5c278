"""Merge encoding against the sentencepiece library."""

import os

import numpy as np
import pytest

from tidepool.llm.merge_encoding import MergeEncoding, decode_documents, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up for the test: rare characters, marks, runs of spaces, control characters and very long words.
TEXTS = [
    "", " ", "  ", "   leading", "trailing  ", "a  b   c    d", "▁", "a▁b ▁ c", "<s> </s> <unk> <0x41>", "tab\tline\n\n\r end\x00.",
    "é è ü 漢字かな 😀🏳️‍🌈 é", "x" * 5000, "ab" * 3000 + " the", "The quick brown fox, don't! 12345.67 " * 50, "� ﻿",
    "                                                 deep", "0123456789abcdef" * 40,
]


@pytest.fixture(scope="module")
def encoding():
    return MergeEncoding(MODEL)


def test_equals_the_library(encoding):
    rng = np.random.default_rng(3)
    letters = list("aaeeiottnsr  ▁.,é漢\n😀TH'1")
    texts = TEXTS + ["".join(rng.choice(letters, int(rng.integers(1, 60)))) for _ in range(2000)]
    ids, agrees = encoding.encode(texts)
    for text, own, want in zip(texts, ids, encoding.model.encode(texts, add_bos=True, add_eos=True)):
        assert np.frombuffer(own, "<u4").tolist() == want, text
        assert encoding._merge("▁" + text.replace(" ", "▁")) == own[4:-4] or not text
        assert encoding.decode(own) == encoding.model.decode(want)
    assert all(agrees)


def test_merges_short_words_together(encoding, monkeypatch):
    rng = np.random.default_rng(5)
    letters = list("aaeeiottnsrrhl.,é漢\n😀TH'1\x00")
    words = sorted({"▁" * int(rng.integers(0, 3)) + "".join(rng.choice(letters, int(rng.integers(1, 30)))) for _ in range(5000)})
    want = [encoding._merge(word) for word in words]
    assert encoding._merge_short(words) == want
    # one at a time, many words would take too long
    fresh = MergeEncoding(MODEL)
    monkeypatch.setattr(fresh, "_merge", None)
    assert all(fresh.encode([f"word{i} other{i}\n" for i in range(1000)])[1])


def test_decodes_any_ids_like_the_library(encoding):
    rng = np.random.default_rng(4)
    for _ in range(500):
        # Many byte tokens, so that most sequences are no valid text.
        ids = np.where(rng.random(12) < 0.5, rng.integers(3, 259, 12), rng.integers(259, 32000, 12))
        assert encoding.decode(ids.astype("<u4").tobytes()) == encoding.model.decode(ids.tolist())


def test_tables(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate([*TEXTS, TEXTS[3], None])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, document int")
    decoded = decode_documents(encode_documents(documents, MODEL), MODEL).collect()
    assert all(r.agrees and r.decoded == (r.document.text or "").replace("▁", " ") for r in decoded)
    assert {r.document.doc_id: r.n_tokens for r in decoded}[len(rows) - 1] == 2 and len(decoded) == len(rows)
    assert encode_documents(documents.limit(0), MODEL).count() == 0
