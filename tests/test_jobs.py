"""Jobs that train, apply and save the detector or write results, run as a whole."""

import pytest
from pyspark.sql import functions as F

from lurelens.plans import corpus, detection, pages
from lurelens.sources.memory import with_row_ids


@pytest.fixture(scope="module")
def tables_dir(sf0001):
    return sf0001


def test_trained_detector_is_the_one_that_scores(spark, tables_dir):
    metrics = detection.train_detector(spark, tables_dir).collect()
    assert {r.model for r in metrics} == {"logistic_regression", "random_forest"}
    assert [r.is_best for r in metrics].count(True) == 1
    sides = {r.split: r["count"] for r in corpus.train_test_split(spark, tables_dir).groupBy("split").count().collect()}
    assert all((r.train_rows, r.test_rows) == (sides["train"], sides["test"]) for r in metrics)
    predicted = detection.predict(spark, tables_dir).collect()
    right = sum(r.prediction == r.label_index for r in predicted) / len(predicted)
    assert len(predicted) == sides["test"] and right == pytest.approx(next(r.accuracy for r in metrics if r.is_best))
    assert all(0 <= r.probability <= 1 for r in predicted)


def test_scored_fetches_are_the_ok_ones(spark, tables_dir):
    scored = detection.score_texts(spark, tables_dir).collect()
    ok = {r.fetch_id for r in pages.text_gate(spark, tables_dir).filter("status = 'ok'").collect()}
    assert len(scored) == len(ok) and {r.fetch_id for r in scored} == ok


def test_reloaded_detector_scores_alike(spark, tables_dir):
    rows = detection.model_roundtrip(spark, tables_dir).collect()
    assert rows and all(r.probability_before == r.probability_after and r.verdict_before == r.verdict_after
                        for r in rows)


def test_single_models_describe_every_feature(spark, tables_dir):
    weights = detection.train_logistic(spark, tables_dir).collect()
    trees = detection.train_forest(spark, tables_dir).collect()
    assert [r.feature for r in weights][0] == "intercept" and len(weights) == len(trees) + 1
    assert sum(r.importance for r in trees) == pytest.approx(1)


def test_flagged_pages_explained(spark, tables_dir):
    got = {r.url: r for r in detection.flagged_pages_explained(spark, tables_dir).collect()}
    flagged = detection.rescore_snapshot(spark, tables_dir).filter("verdict").collect()
    assert set(got) == {r.url for r in flagged} and all(got[r.url].fetch_id == r.fetch_id for r in flagged)
    top = detection.page_top_terms(spark, tables_dir).groupBy("url").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda e: e["term"]).alias("terms"))
    terms = {r.url: r.terms for r in top.collect()}
    hits = {r.url: r for r in pages.keyword_matches(spark, tables_dir).collect()}
    for url, row in got.items():
        assert row.top_terms == terms.get(url, [])
        assert all(row[c] == hits[url][c] for c in ("urgency_terms", "scarcity_terms", "social_proof_terms"))


def test_vectors_without_a_vocabulary(spark, tmp_path):
    texts = [(1, "alpha", "1"), (2, "beta", "0"), (3, "gamma", "0")]  # no term is in two texts
    spark.createDataFrame(texts, "page_id long, text string, label string").write.parquet(
        str(tmp_path / "labeled_texts.parquet"))
    counts, weights = (job(spark, str(tmp_path)).collect() for job in (corpus.term_counts, corpus.tfidf))
    assert [(r.indices, r["counts"]) for r in counts] == [([], [])] * 3 == [(r.indices, r["values"]) for r in weights]
    assert {r["size"] for r in corpus.assemble_features(spark, str(tmp_path)).collect()} == {5}


def test_results_read_back_alike_from_every_format(spark, tables_dir):
    rows = pages.write_results(spark, tables_dir).collect()
    by_format = {f: {r.url: (r.status, r.status_code) for r in rows if r.format == f} for f in {r.format for r in rows}}
    want = {r.url: (r.status, r.status_code) for r in pages.extract_pages(spark, tables_dir).collect()}
    assert len(by_format) == 3 and all(found == want for found in by_format.values())


def test_decoded_bodies(spark, tables_dir):
    rows = pages.decode_page_body(spark, tables_dir).collect()
    bodies = {r.fetch_id: bytes(r.body) for r in pages._fetches(spark, tables_dir).filter("body IS NOT NULL").collect()}
    assert {r.fetch_id for r in rows} == set(bodies) and len(rows) == len(bodies)
    for r in rows:
        if bodies[r.fetch_id].isascii():
            assert r.html == bodies[r.fetch_id].decode()


def test_random_split_keeps_every_row(spark, tables_dir):
    rows = corpus.random_split(spark, tables_dir)
    assert rows.count() == corpus.training_rows(spark, tables_dir).count()
    assert {r.split for r in rows.select("split").distinct().collect()} == {"train", "test"}


def test_row_ids_run_on_over_files(spark, tmp_path):
    spark.range(100).select(F.concat(F.lit("t"), "id").alias("text")).repartition(4).write.parquet(str(tmp_path / "t"))
    rows = with_row_ids(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert sorted(r.id for r in rows) == list(range(100)) and len({r.text for r in rows}) == 100
