"""Subword encoding, sentiment labels and caller-supplied models."""

import os

import pytest

from conftest import data_root
from lurelens.functions import subword
from lurelens.operators import sentiment as S

VOCAB = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "hur": 4, "##ry": 5, "!": 6, "now": 7,
         "cafe": 8, "$": 9, "9": 10, ".": 11, "99": 12, "hurry": 13}


def test_encode_pieces_and_markers():
    assert subword.encode("Hurry! now", VOCAB) == [2, 13, 6, 7, 3]
    assert subword.encode("HURRY", VOCAB) == [2, 13, 3]
    assert subword.encode("hurr", VOCAB) == [2, 1, 3]
    assert subword.encode("Café", VOCAB) == [2, 8, 3]
    assert subword.encode("$9.99", VOCAB) == [2, 9, 10, 11, 12, 3]
    assert subword.encode("x" * 101, VOCAB) == [2, 1, 3]
    assert subword.encode("", VOCAB) == [2, 3]
    assert subword.encode(None, VOCAB) == [2, 3]
    assert subword.encode("now​now", VOCAB) == [2, 1, 3]


def test_long_text_is_cut_to_512_ids():
    ids = subword.encode(" ".join(["now"] * 2000), VOCAB)
    assert len(ids) == 512 and ids[0] == 2 and ids[-1] == 3


def test_sentiment_label(spark):
    df = spark.createDataFrame([([0.1, 0.9],), ([0.9, 0.1],), ([0.5, 0.5],), (None,)], "logits array<float>")
    got = [r.s for r in df.select(S.sentiment_label("logits").alias("s")).collect()]
    assert got == ["Positive", "Negative", "Negative", None]


def test_logits_do_not_depend_on_batch_size(spark):
    def _stub_model():
        import numpy as np

        def predict(input_ids, attention_mask):
            n = attention_mask.sum(axis=1).astype(np.float32)
            return np.stack([n, (input_ids % 5).sum(axis=1).astype(np.float32)], axis=1)
        return predict

    texts = [(i, " ".join(["hurry now"] * (i % 7 + 1))) for i in range(40)]
    df = S.encode_texts(spark.createDataFrame(texts, "id int, text string"), VOCAB)
    runs = []
    for batch in (1, 3, 64):
        out = S.sentiment_logits(df, _stub_model, pad_id=0, max_length=512, batch_size=batch)
        runs.append({r.id: tuple(r.logits) for r in out.collect()})
    assert runs[0] == runs[1] == runs[2]
    row = df.filter("id = 0").first()
    assert row.input_ids == [2, 13, 7, 3] and row.attention_mask == [1, 1, 1, 1]


def test_encode_texts_job_on_tables(spark):
    from lurelens.plans import sentiment as job
    rows = job.encode_texts(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert rows and all(1 <= len(r.input_ids) <= 512 and len(r.attention_mask) == len(r.input_ids) for r in rows)
    assert len({r.fetch_id for r in rows}) == len(rows)


def test_vocabulary_must_hold_markers():
    with pytest.raises(ValueError):
        S.encoder({"a": 0})


def test_which_characters_are_words_and_which_are_dropped():
    vocab = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "a": 4, "$": 5, "b": 6, "##\u20ac": 7, "##b": 8, "\u4e2d": 9,
             "\u20ac": 10, "\u2014": 11, "\u3400": 12, "##\U0001f600": 13}

    def ids(text):
        return subword.encode(text, vocab)[1:-1]
    assert ids("a$b") == [4, 5, 6]
    assert ids("a\u20acb") == [4, 7, 8]
    assert ids("a\U0001f600b") == [4, 13, 8]
    assert ids("\u20ac a\u2014b") == [10, 4, 11, 6]
    assert ids("a\u4e2db\u3400\u4e2d") == [4, 9, 6, 12, 9]
    assert ids("a\ufffdb a\ue000b a\u200db a\x0bb a\x85b") == [4, 8] * 5
    assert ids("a\tb\r\nA\u00a0B\u2003\u00c1") == [4, 6, 4, 6, 4]
