"""Jobs that train, save, reload and apply the detector.

``train_detector`` always trains.  Jobs that only need a trained detector
call ``saved_detector``, which reuses the detector saved for the same
training input under the shared work folder and trains it only once.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelens.operators import detector as D
from lurelens.operators import claims, fetchlog, history, keywords, metrics as M, prepare, split, tuning, vectorize as V
from lurelens.operators import submissions as subs
from lurelens.operators.batches import BatchTable
from lurelens.operators.layout import spread
from lurelens.operators.store import COMPLETE, DetectorStore, new_attempt
from lurelens.plans.corpus import featurized_training_rows, training_rows
from lurelens.plans.sentiment import sentiment_for
from lurelens.operators.sentiment import DEFAULT_MODEL_VERSION
from lurelens.session import file_exists, list_dir, scratch_path, touch, work_dir
from lurelens.sources import tables

# Part of the saved detector's folder name; change it whenever the stages of
# the detector change, so an older saved detector is never reused.
DETECTOR_LAYOUT = "text-counts-idf-assembler-classifier-3"


def train_and_save(spark: SparkSession, corpus: DataFrame, out_dir: str,
                   **params) -> tuple[D.TrainingResult, str]:
    """Quarantine bad labels, split, train, and save in a fresh attempt
    folder under ``out_dir``: ``model`` (the detector), ``metrics``,
    ``training_rows`` and ``rejected``, then the completion marker.  Returns
    the result and the attempt folder; nothing existing is overwritten."""
    attempt = new_attempt(out_dir)
    kept, rejected = prepare.split_by_label_quality(corpus)
    rejected.select("page_id", "text", "label", "reason").write.parquet(f"{attempt}/rejected")
    split.hash_split(kept).write.parquet(f"{attempt}/training_rows")
    # Read back in at least ten tasks: the texts are featurized twice.
    rows = spread(spark.read.parquet(f"{attempt}/training_rows"),
                  max(10, spark.sparkContext.defaultParallelism))
    result = D.train_detector(rows, **params)
    result.detector.write().save(f"{attempt}/model")
    result.metrics.write.parquet(f"{attempt}/metrics")
    touch(spark, f"{attempt}/{COMPLETE}")
    return result, attempt


def completed_attempt(spark: SparkSession, out_dir: str) -> str | None:
    """The newest completed training attempt under ``out_dir``, if any."""
    for name in reversed(list_dir(spark, out_dir)):
        if name.startswith("attempt-") and file_exists(spark, f"{out_dir}/{name}/{COMPLETE}"):
            return f"{out_dir}/{name}"
    return None


def train_detector(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the detector on the labelled corpus and save it where the scoring
    jobs look for it; returns the metrics table (model, accuracy, auroc,
    is_best, train_rows, test_rows)."""
    out = out_dir or detector_dir(spark, tables_dir)
    _, attempt = train_and_save(spark, tables.labeled_texts(spark, tables_dir), out)
    return spark.read.parquet(f"{attempt}/metrics")


def _fingerprint(df: DataFrame) -> str:
    """Changes with the name, size or time of any file of a table."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns) % (1 << 40))).first()
    return hashlib.sha1(f"{DETECTOR_LAYOUT} {tuple(found)}".encode()).hexdigest()[:16]


def detector_dir(spark: SparkSession, tables_dir: str) -> str:
    """The folder holding the detector saved for this training input."""
    corpus = tables.read_table(spark, tables_dir, "labeled_texts")
    return f"{work_dir(spark)}/detector-{_fingerprint(corpus)}"


_LOADED: dict[tuple[str, str], PipelineModel] = {}
_LOADING = threading.Lock()


def saved_detector(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """(detector, folder): the newest saved detector for this input and the
    folder holding it, trained first if none exists yet.  A detector loaded
    once stays loaded for the rest of the application."""
    folder = detector_dir(spark, tables_dir)
    with _LOADING:
        attempt = completed_attempt(spark, folder)
        if attempt is None:
            _, attempt = train_and_save(spark, tables.labeled_texts(spark, tables_dir), folder)
        key = (spark.sparkContext.applicationId, attempt)
        if key not in _LOADED:
            _LOADED[key] = PipelineModel.load(f"{attempt}/model")
        return _LOADED[key], attempt


def test_side(spark: SparkSession, folder: str) -> DataFrame:
    """The test side of the training rows saved with a detector."""
    return spark.read.parquet(f"{folder}/training_rows").filter(F.col("split") == "test")


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved detector applied to the test side: page_id, label_index,
    probability (of class 1) and prediction."""
    model, folder = saved_detector(spark, tables_dir)
    rows = test_side(spark, folder).select("page_id", "text", "label_index")
    return D.predict(model, rows).select("page_id", "label_index", "probability", "prediction")


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct status-200 fetch with page text, scored by the saved
    detector: fetch_id, probability, verdict."""
    model, _ = saved_detector(spark, tables_dir)
    pages = fetchlog.ok_fetches(tables.page_fetches(spark, tables_dir))
    return fetchlog.distinct_fetches(D.score_texts(model, pages).select("fetch_id", "probability", "verdict"))


def model_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, save, reload the detector in a separate session, and score the
    test side with both copies."""
    out = out_dir or scratch_path(spark, "roundtrip")
    result, attempt = train_and_save(spark, tables.labeled_texts(spark, tables_dir), out)
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(f"{attempt}/model")
    rows = test_side(other, attempt).select("page_id", "text")
    before = D.score_texts(result.detector, rows).select(
        "page_id", "text", F.col("probability").alias("probability_before"),
        F.col("verdict").alias("verdict_before"))
    after = D.score_texts(reloaded, before)
    return after.select("page_id", "probability_before", F.col("probability").alias("probability_after"),
                        "verdict_before", F.col("verdict").alias("verdict_after"))


def _assembled_train_side(spark: SparkSession, tables_dir: str):
    rows = split.hash_split(featurized_training_rows(spark, tables_dir))
    features = D.fit_feature_stages(rows)
    return features, features.training_vectors(rows, "split").filter(F.col("split") == "train")


def _folds(spark: SparkSession, tables_dir: str, folds: int) -> DataFrame:
    """Training rows with their fold, by the texts' hash; the last of five is the test
    side of the hash split."""
    bucket = F.floor(split.hash_bucket("text") * folds / 100).cast("int")
    path = scratch_path(spark, "folds")
    training_rows(spark, tables_dir).select("text", "label_index", bucket.alias("fold")).write.parquet(path)
    return spark.read.parquet(path)


def cross_validate_detector(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """How well each classifier judges unseen texts, fold by fold."""
    return D.cross_validate(_folds(spark, tables_dir, folds))


def tune_detector(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Try several settings of both classifiers on four folds and test the best on the
    fifth: model, setting, mean_accuracy, is_best, test_accuracy.

    The tuned detector is saved in a store of its own (``out_dir``), unpublished:
    the detector in service stays until someone puts the new one in its place.
    """
    detector, table = tuning.tune(_folds(spark, tables_dir, 5), held_out=4)
    DetectorStore(spark, out_dir or f"{detector_dir(spark, tables_dir)}-tuned").save(detector)
    return table


def detector_feature_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the saved detector relies on: position, feature, model, weight.

    Weights are coefficients of a logistic regression, followed by its intercept, or
    importances of a forest.
    """
    detector, _ = saved_detector(spark, tables_dir)
    names = _feature_names(getattr(detector.stages[1], "vocabulary", []))  # a detector may know no terms
    model, kind = detector.stages[-1], model_kind(detector)
    if kind == M.LOGISTIC:
        names, weights = [*names, "intercept"], [*model.coefficients.toArray().tolist(), model.intercept]
    else:
        weights = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(i, name, kind, float(w)) for i, (name, w) in enumerate(zip(names, weights, strict=True))],
                                 "position int, feature string, model string, weight double")


def model_kind(detector: PipelineModel) -> str:
    """Which classifier a detector ends with."""
    return M.LOGISTIC if isinstance(detector.stages[-1], LogisticRegressionModel) else M.FOREST


def roll_out(store: DetectorStore, corpus: DataFrame, pages: DataFrame) -> DataFrame:
    """Train a detector on a revised corpus (page_id, text, label), put it in service and
    compare its verdicts on ``pages`` (url, text) with those of the one it replaces: url,
    old_model, new_model, old_probability, new_probability, old_verdict, new_verdict."""
    old = store.load()
    _, attempt = train_and_save(store.spark, corpus, store.path)
    store.publish(attempt)
    new = store.load()
    # Both detectors score a page in one pass.
    for name, detector in (("old", old), ("new", new)):
        pages = D.score_texts(detector, pages).withColumnsRenamed(
            {"probability": f"{name}_probability", "verdict": f"{name}_verdict"})
    return pages.select("url", F.lit(model_kind(old)).alias("old_model"), F.lit(model_kind(new)).alias("new_model"),
                        "old_probability", "new_probability", "old_verdict", "new_verdict")


def _feature_names(terms: Sequence[str]) -> list[str]:
    return [*terms, *V.STYLE_FEATURES]


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the logistic regression on the train side; returns its weights:
    feature_index (-1 for the intercept), feature, weight."""
    features, train = _assembled_train_side(spark, tables_dir)
    model = D.logistic_regression().fit(train)
    names = _feature_names(features.terms)
    coefficients = model.coefficients.toArray().tolist()
    rows = [(-1, "intercept", float(model.intercept))] + \
        [(i, names[i], float(w)) for i, w in enumerate(coefficients)]
    return spark.createDataFrame(rows, "feature_index int, feature string, weight double")


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the random forest on the train side; returns feature importances:
    feature_index, feature, importance, trees."""
    features, train = _assembled_train_side(spark, tables_dir)
    model = D.random_forest().fit(train)
    names = _feature_names(features.terms)
    importances = model.featureImportances.toArray().tolist()
    rows = [(i, names[i], float(w), model.getNumTrees) for i, w in enumerate(importances)]
    return spark.createDataFrame(rows, "feature_index int, feature string, importance double, trees int")


# -- analysing pages ---------------------------------------------------------

def verdicts_for_pages(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """Add ``verdict``, NULL for pages without text."""
    scored = D.score_texts(model, pages).drop("probability")
    return scored.withColumn("verdict", F.when(F.col("status") == "ok", F.col("verdict")))


def with_sentiment(pages: DataFrame, outputs: DataFrame, model_version: str) -> DataFrame:
    """Add ``sentiment`` from recorded logits of ok pages (NULL otherwise)."""
    labelled = pages.join(sentiment_for(outputs, model_version), "fetch_id", "left")
    return labelled.withColumn("sentiment", F.when(F.col("status") == "ok", F.col("sentiment")))


def analyze_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Every distinct valid submitted URL with status, verdict and sentiment,
    written as a results table and returned."""
    out = out_dir or scratch_path(spark, "analysis")
    model, _ = saved_detector(spark, tables_dir)
    pages = subs.extract_pages(tables.url_submissions(spark, tables_dir), tables.page_fetches(spark, tables_dir))
    judged = with_sentiment(verdicts_for_pages(model, pages), tables.sentiment_outputs(spark, tables_dir), model_version)
    judged.select("url", "fetch_id", "status", "verdict", "sentiment").write.parquet(out)
    return spark.read.parquet(out).select("url", "status", "verdict", "sentiment")


RESULTS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("verdict", T.BooleanType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])


def verdict_table(spark: SparkSession, path: str) -> BatchTable:
    """Verdicts per URL: those of its newest fetch, as scored last."""
    return BatchTable(spark, path, RESULTS_SCHEMA, (*fetchlog.LATEST_ORDER, "scored_at"))


def rescore_into(table: BatchTable, latest: DataFrame, model: PipelineModel, outputs: DataFrame,
                 model_version: str = DEFAULT_MODEL_VERSION) -> bool:
    """Add the verdicts on every URL's latest fetch to ``table``.

    ``latest`` holds url, fetch_id, fetched_at, status_code and body of each
    URL's latest fetch.  Only URLs whose fetch changed -- or all of them when
    the model changed -- are parsed and scored again.  Returns False, and
    writes nothing, when no row changes.
    """
    scored_by = f"{model.uid}/{model_version}"  # a change of either model makes a row stale
    known = table.read().filter(F.col("model_id") == scored_by).select("url", "fetch_id")
    changed = latest.join(known, ["url", "fetch_id"], "left_anti")
    if changed.isEmpty():
        return False
    judged = with_sentiment(verdicts_for_pages(model, fetchlog.with_page_text(changed).drop("body")), outputs, model_version)
    return table.add(judged.withColumns({"model_id": F.lit(scored_by), "scored_at": F.current_timestamp()}))


def page_verdict_table(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                       model_version: str = DEFAULT_MODEL_VERSION) -> BatchTable:
    """The per-URL verdict table, brought up to date with the fetch log and
    the saved detector (only changed pages are scored again)."""
    model, folder = saved_detector(spark, tables_dir)
    table = verdict_table(spark, table_path or f"{folder}/page_verdicts")
    latest = fetchlog.latest_fetches(tables.page_fetches(spark, tables_dir),
                                     ("fetch_id", "fetched_at", "status_code", "body"))
    rescore_into(table, latest, model, tables.sentiment_outputs(spark, tables_dir), model_version)
    return table


def rescore_snapshot(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                     model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Score every fetched URL's current page with the saved detector and
    upsert the verdicts into a results table keyed by url."""
    table = page_verdict_table(spark, tables_dir, table_path, model_version)
    return table.read().select("url", "fetch_id", "fetched_at", "status", "verdict", "sentiment")


# -- explaining pages --------------------------------------------------------

def _page_feature_stages(spark: SparkSession, tables_dir: str):
    return D.fit_feature_stages(featurized_training_rows(spark, tables_dir))


def _top_terms(terms: Sequence[str], k: int) -> Column:
    """The ``k`` terms with the highest weights above 0 in ``tfidf_features``, ties
    by term, as an array of structs with ``term`` and ``tfidf``."""
    if not terms:
        return F.array().cast("array<struct<neg:double,term:string,tfidf:double>>")
    names = F.array(*[F.lit(t) for t in terms])
    pairs = F.arrays_zip(names.alias("term"), vector_to_array(F.col("tfidf_features")).alias("tfidf"))
    # Sorting (-weight, term) ascending ranks by weight, then by term.
    keyed = F.transform(F.filter(pairs, lambda p: p["tfidf"] > 0),
                        lambda p: F.struct((-p["tfidf"]).alias("neg"), p["term"].alias("term"),
                                           p["tfidf"].alias("tfidf")))
    return F.slice(F.sort_array(keyed), 1, k)


def page_top_terms(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each ok page's k vocabulary terms with the highest TF-IDF weight:
    url, rank, term, tfidf."""
    features = _page_feature_stages(spark, tables_dir)
    weighted = features.vectors(D.featurize(fetchlog.ok_pages(tables.page_fetches(spark, tables_dir))))
    ranked = weighted.select("url", F.posexplode(_top_terms(features.terms, k)).alias("pos", "e"))
    return ranked.select("url", (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("e.term").alias("term"), F.col("e.tfidf").alias("tfidf"))


def flagged_pages_explained(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Every current page that the saved detector flags, with its class-1
    probability, the lexicon entries it contains and its ``k`` top TF-IDF terms."""
    model, _ = saved_detector(spark, tables_dir)
    scored = model.transform(fetchlog.ok_pages(tables.page_fetches(spark, tables_dir)))
    flagged = keywords.keyword_matches(scored.filter(M.verdict("prediction")))
    terms = getattr(model.stages[1], "vocabulary", [])  # a detector may know no terms
    top = F.transform(_top_terms(terms, k), lambda e: e["term"])
    return flagged.select("url", "fetch_id", D.class_one_probability().alias("probability"), "urgency_terms",
                          "scarcity_terms", "social_proof_terms", top.alias("top_terms"))


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ok page: tokens, tokens in the training vocabulary, coverage."""
    features = _page_feature_stages(spark, tables_dir)
    counted = features.vectors(D.featurize(fetchlog.ok_pages(tables.page_fetches(spark, tables_dir))))
    in_vocab = F.aggregate(vector_to_array(F.col("word_counts")), F.lit(0.0), lambda a, x: a + x) \
        if features.terms else F.lit(0)
    out = counted.select("url", F.size("words_array").cast("long").alias("tokens"),
                         in_vocab.cast("long").alias("in_vocab"))
    coverage = F.when(F.col("tokens") > 0, F.col("in_vocab") / F.col("tokens"))
    return out.withColumn("coverage", coverage.cast("double"))


def score_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where on a current page the manipulative language stands: every text node judged
    by itself, as url, position, passage, probability, verdict."""
    model, _ = saved_detector(spark, tables_dir)
    passages = claims.current_passages(tables.page_fetches(spark, tables_dir))
    return D.score_texts(model, passages).select("url", "position", F.col("text").alias("passage"), "probability", "verdict")


# -- monitoring the detector on fetched pages -------------------------------

def verdicts_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: current ok pages, pages the saved detector flags, and their
    mean class-1 probability."""
    from lurelens.functions.urls import url_host
    model, _ = saved_detector(spark, tables_dir)
    pages = fetchlog.ok_pages(tables.page_fetches(spark, tables_dir))
    scored = D.score_texts(model, pages).withColumn("host", url_host("url"))
    return scored.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("verdict").cast("long")).alias("flagged_pages"),
        F.avg("probability").alias("mean_probability"))


def detector_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day: ok fetches, the share the saved detector flags and the
    mean class-1 probability, to watch the detector against new pages."""
    model, _ = saved_detector(spark, tables_dir)
    fetched = fetchlog.ok_fetches(tables.page_fetches(spark, tables_dir), ("fetched_at",))
    scored = D.score_texts(model, fetched).select("fetch_id", F.to_date("fetched_at").alias("day"), "probability", "verdict")
    return fetchlog.distinct_fetches(scored).groupBy("day").agg(
        F.count(F.lit(1)).alias("pages"),
        F.avg(F.col("verdict").cast("double")).alias("flagged_share"),
        F.avg("probability").alias("mean_probability"))


def audit_live_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved detector's verdict on labelled pages as they stood when a person judged
    them: page_id, url, fetch_id, label, in_training, probability, verdict.

    Pages count whose training rows all have one class; ``in_training`` says whether the
    detector has learned from any of them.
    """
    model, _ = saved_detector(spark, tables_dir)
    # Fetches are scored where they are read, so no page text is shuffled.
    scored = D.score_texts(model, fetchlog.ok_fetches(tables.page_fetches(spark, tables_dir), ("url", "fetched_at"))).drop("text")
    labels = (split.hash_split(training_rows(spark, tables_dir)).groupBy("page_id")
              .agg(F.min("label_index").alias("label"), F.max("label_index").alias("other"),
                   F.bool_or(F.col("split") == "train").alias("in_training"))
              .filter("label = other").drop("other"))
    judged = history.last_fetch_before(tables.labeled_pages(spark, tables_dir).join(labels, "page_id"), scored, "labeled_at")
    return judged.select("page_id", "url", "fetch.fetch_id", "label", "in_training", "fetch.probability", "fetch.verdict")
