"""Vocabulary, TF-IDF, splitting, training, scoring and saving the detector."""

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_root
from lurelens.operators import detector as D
from lurelens.operators import split, vectorize as V
from lurelens.operators.store import DetectorStore
from lurelens.plans import corpus, detection


def _docs(spark, texts, partitions=1):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "page_id long, text string")
    return D.featurize(df.repartition(partitions))


def test_tfidf_hand_example(spark):
    rows = _docs(spark, ["a a b c", "a b d", "a c c c c", ""])
    vocab = V.fit_vocabulary(rows).orderBy("term_index").collect()
    assert [(r.term, r.total, r.doc_freq) for r in vocab] == [("c", 5, 2), ("a", 4, 3), ("b", 2, 2)]
    vocabulary = V.choose_vocabulary(rows)
    terms = vocabulary.terms
    assert terms == ["c", "a", "b"] and vocabulary.documents == 4
    counter = V.count_vectorizer(terms)
    idf = V.idf_scaler(vocabulary)
    table = {r.term: r for r in V.vocabulary_table(spark, vocabulary).collect()}
    assert table["c"].idf == pytest.approx(math.log(5 / 3)) and table["a"].idf == pytest.approx(math.log(5 / 4))
    weighted = V.with_nonzero_entries(idf.transform(counter.transform(rows)), "tfidf_features", len(terms))
    first = weighted.filter("page_id = 0").first()
    assert first.indices == [0, 1, 2]
    assert first["values"] == pytest.approx([0.510826, 0.446287, 0.510826], abs=1e-6)
    empty = weighted.filter("page_id = 3").first()
    assert empty.indices == [] and empty["values"] == []


def test_vocabulary_ignores_partitioning(spark):
    words = ["w%d" % (i % 37) for i in range(500)]
    texts = [" ".join(words[i:i + 9]) for i in range(0, 490, 3)]
    one = [tuple(r) for r in V.fit_vocabulary(_docs(spark, texts, 1), vocab_size=20).orderBy("term_index").collect()]
    many = [tuple(r) for r in V.fit_vocabulary(_docs(spark, texts, 7), vocab_size=20).orderBy("term_index").collect()]
    assert one == many and len(one) == 20


def test_hash_split_ignores_layout_and_keeps_copies_together(spark):
    texts = ["text %d" % (i % 150) for i in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "page_id long, text string")
    a = {r.page_id: r.split for r in split.hash_split(df.repartition(1)).collect()}
    b = {r.page_id: r.split for r in split.hash_split(df.repartition(9)).collect()}
    assert a == b
    by_text = {}
    for pid, side in a.items():
        by_text.setdefault(texts[pid], set()).add(side)
    assert all(len(s) == 1 for s in by_text.values())
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert 0.1 < share < 0.3


def test_random_split_share(spark):
    df = spark.range(20000).withColumn("text", F.col("id").cast("string"))
    rows = split.random_split(df).groupBy("split").count().collect()
    n = {r.split: r["count"] for r in rows}
    share = n["test"] / 20000
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / 20000)


# Made-up shop sentences for a separable training set.
PUSHY = ["Hurry only {} left, offer ends today", "Last chance: few remaining, selling fast",
         "Flash sale now, limited stock, {} people bought this"]
PLAIN = ["Cotton shirt in {} colours", "Machine washable fabric with {} buttons",
         "Delivered in a cardboard box, {} items"]


@pytest.fixture(scope="module")
def trained(spark):
    rows = []
    for i in range(240):
        label = i % 2
        template = (PUSHY if label else PLAIN)[i % 3]
        rows.append((i, template.format(i), label))
    df = spark.createDataFrame(rows, "page_id long, text string, label_index int")
    result = D.train_detector(split.hash_split(df).repartition(4), max_iter=20, num_trees=10)
    return df, result


def test_both_models_learn_separable_data(trained):
    _, result = trained
    rows = {r.model: r for r in result.metrics.collect()}
    assert set(rows) == {"logistic_regression", "random_forest"}
    assert sum(r.is_best for r in rows.values()) == 1
    for r in rows.values():
        assert r.accuracy >= 0.95 and r.auroc >= 0.95
        assert r.train_rows + r.test_rows == 240


def test_logistic_probability_equals_numpy(spark):
    rows = [(i, ("hurry now only" if i % 2 else "plain shirt"), i % 2) for i in range(60)]
    df = split.hash_split(spark.createDataFrame(rows, "page_id long, text string, label_index int"))
    featurized = D.featurize(df)
    stages = D.fit_feature_stages(featurized)
    assembled = stages.vectors(featurized)
    model = D.logistic_regression(max_iter=5).fit(assembled)
    scored = D.predict(model, assembled.select("page_id", "features")).collect()
    w = model.coefficients.toArray()
    for r in scored:
        x = r.features.toArray()
        assert r.probability == pytest.approx(1 / (1 + math.exp(-(float(np.dot(w, x)) + model.intercept))), rel=1e-9)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_saved_detector_scores_like_the_original(spark, trained, tmp_path):
    df, result = trained
    path = str(tmp_path / "model")
    result.detector.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = D.score_texts(result.detector, df.select("page_id", "text")).collect()
    after = {r.page_id: r for r in D.score_texts(loaded, df.select("page_id", "text")).collect()}
    for r in before:
        assert after[r.page_id].verdict == r.verdict
        assert after[r.page_id].probability == pytest.approx(r.probability, rel=1e-12)


def test_scoring_plan_has_no_shuffle(spark, trained):
    df, result = trained
    scored = D.score_texts(result.detector, df.select("page_id", "text"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_training_labels_are_binary(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    rows = corpus.training_rows(spark, tables_dir)
    labels = {r.label_index for r in rows.select("label_index").distinct().collect()}
    assert labels <= {0, 1}


def test_training_without_repeated_terms_uses_style_features(spark, tmp_path):
    rows = [(i, f"{'HURRY' if i % 2 else 'qq'}{i} x{i}", i % 2) for i in range(60)]  # made up: no term occurs twice
    df = split.hash_split(spark.createDataFrame(rows, "page_id long, text string, label_index int"))
    result = D.train_detector(df, num_trees=3)
    assert {r.accuracy for r in result.metrics.collect()} == {1.0}
    result.detector.write().save(str(tmp_path / "model"))
    scored = D.score_texts(PipelineModel.load(str(tmp_path / "model")), df.select("text", "label_index")).collect()
    assert all(r.verdict == (r.label_index == 1) for r in scored)


def test_held_out_folds_influence_nothing(spark):
    rows = [((PUSHY if i % 2 else PLAIN)[i % 3].format(i), i % 2, i // 6 % 3) for i in range(180)]
    rows += [("unseen word " * 3, 1, 2)] * 5  # would enter the vocabulary if fold 2 were looked at
    df = spark.createDataFrame(rows, "text string, label_index int, fold int")
    got = {(r.fold, r.model): r for r in D.cross_validate(df, num_trees=5).collect()}
    assert sorted(got) == [(f, m) for f in range(3) for m in ("logistic_regression", "random_forest")]
    assert all(r.train_rows + r.test_rows == 185 and r.accuracy > 0.8 for r in got.values())
    apart = df.withColumn("split", F.when(F.col("fold") == 2, "test").otherwise("train"))
    changed = apart.withColumn("text", F.when(F.col("fold") == 2, F.lit("unseen word")).otherwise(F.col("text")))
    fitted = [D.train_detector(t, num_trees=5, fit_features_on="train").detector.stages[1].vocabulary for t in (apart, changed)]
    assert fitted[0] == fitted[1] and "unseen" not in fitted[0]


def test_roll_out_replaces_the_detector_and_goes_back(spark, trained, tmp_path):
    df, result = trained
    store = DetectorStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError):
        store.load()
    store.publish(store.save(result.detector))
    pages = df.select(F.concat(F.lit("https://a.example/"), "page_id").alias("url"), "text")
    revised = df.select("page_id", "text", (1 - F.col("label_index")).cast("string").alias("label"))
    first = store.history()[-1]
    with pytest.raises(Exception):  # no usable label, so nothing is published
        detection.roll_out(store, revised.withColumn("label", F.lit("?")), pages)
    assert store.history() == [first]
    rows = detection.roll_out(store, revised, pages).collect()
    assert len(rows) == 240 and sum(r.old_verdict != r.new_verdict for r in rows) > 200
    assert len(store.history()) == 2
    again = {r.url: r.probability for r in D.score_texts(store.load(), pages).collect()}
    assert all(again[r.url] == pytest.approx(r.new_probability) for r in rows)
    store.go_back()
    assert store.history()[-1] == first
    with pytest.raises(ValueError):
        store.go_back()


def test_tasks_of_a_fit_get_few_rows(spark, monkeypatch):
    monkeypatch.setattr(D, "ROWS_PER_TASK", 20)
    rows = D.featurize(spark.createDataFrame([(f"text number {i % 50}", i % 2) for i in range(600)], "text string, label_index int"))
    vectors = D.fit_feature_stages(rows).training_vectors(rows)
    assert vectors.rdd.getNumPartitions() == 30
    assert max(vectors.groupBy(F.spark_partition_id()).count().toPandas()["count"]) <= 40
    assert vectors.count() == 600
