"""Toxicity scores on made-up texts."""

import random

import numpy as np
import pytest

from lurelens.llm import toxicity


def test_marked_words_are_learned_and_found_anywhere(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=5)) for _ in range(2000)]

    def text(i):  # made up: every fourth holds one of three marked words, some in long texts
        said = rng.choices(words, k=3000 if i % 50 == 0 else rng.randint(5, 300))
        if i % 4 == 0:
            said[rng.randrange(len(said))] = rng.choice(["zorg", "Zorg!", "BLARG###", "quux"])
        return " ".join(said)
    docs = spark.createDataFrame([(i, text(i), i) for i in range(800)] + [(800, None, 0), (801, " \n", 0), (None, "zorg", 0)],
                                 "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (5, None), (9000, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels)
    assert len(model.buckets) < 2000  # of some hundred thousand features
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == 803 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.doc_id is not None and (600 <= r.doc_id < 800 or r.held_out and r.doc_id < 800)]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in unseen]) > 0.97
    assert {r.predicted for r in rows if r.doc_id in (800, 801)} == {0}
    with pytest.raises(ValueError):
        toxicity.train_toxicity_model(docs, labels.filter("toxic = 0"))
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_features_of_a_text():
    row, bucket = toxicity.counted_once(*toxicity.WordFeatures().of(["a b a b", "A, b", None, "c", "walked", "walkers"]))
    # Each word gives three features: itself and its two beginnings.
    # a, b, "a b", "b a", "a _ a", "b _ b"; a, b, "a b"; nothing; c; one word each
    assert np.bincount(row, minlength=6).tolist() == [10, 7, 0, 3, 3, 3]
    assert set(bucket[row == 1]) < set(bucket[row == 0])
    assert len(set(bucket[row == 4]) & set(bucket[row == 5])) == 1
