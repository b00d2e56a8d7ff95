"""Fitting, comparing and applying the manipulative-language detector.

The detector is one ``PipelineModel``: text features, term counts for a
fixed vocabulary, IDF weights, the feature assembler and the winning
classifier.  Scoring is therefore a single narrow plan -- no shuffle, no
Python -- however many rows are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.functions.text import FEATURE_COLUMNS
from lurelens.operators import metrics as M
from lurelens.operators import vectorize as V
from lurelens.operators.stages import TextFeaturizer

LABEL = "label_index"
FEATURES = "features"
ROWS_PER_TASK = 20_000


@dataclass
class FeatureStages:
    """Fitted feature stages plus the vocabulary they use."""

    stages: list
    terms: list[str]
    vocabulary: V.Vocabulary

    def vectors(self, featurized: DataFrame) -> DataFrame:
        """Add the feature vectors to an already featurized table."""
        return PipelineModel(stages=self.stages[1:]).transform(featurized)

    def training_vectors(self, featurized: DataFrame, *columns: str) -> DataFrame:
        """The given columns, label and feature vector of every row, ready for fits.

        A forest keeps every feature of a row in memory, 4 KB for 1,000 terms, so tasks get
        about ``ROWS_PER_TASK`` rows.  Tables that the cluster's cores can share
        that way stay where they are.
        """
        vectors = self.vectors(featurized).select(*columns, LABEL, FEATURES)
        tasks = -(-self.vocabulary.documents // ROWS_PER_TASK)
        few = max(10, featurized.sparkSession.sparkContext.defaultParallelism)
        return vectors.repartition(tasks) if tasks > few else vectors


def logistic_regression(max_iter: int = 20, penalty: float = 0.0) -> LogisticRegression:
    """Logistic regression with an intercept.  ``penalty`` is the factor of half the sum
    of squared weights of the standardised features."""
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, maxIter=max_iter,
                              regParam=penalty, elasticNetParam=0.0, fitIntercept=True)


def random_forest(num_trees: int = 20, max_depth: int = 5, seed: int = 42) -> RandomForestClassifier:
    """A seeded random forest."""
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed)


def featurize(df: DataFrame, text_col: str = "text", lexicon: str = "default") -> DataFrame:
    """Add the seven text feature columns (as the detector's first stage does)."""
    return TextFeaturizer(inputCol=text_col, lexicon=lexicon).transform(df)


def fit_feature_stages(featurized: DataFrame, text_col: str = "text", lexicon: str = "default",
                       vocab_size: int = V.DEFAULT_VOCAB_SIZE, min_df: int = V.DEFAULT_MIN_DF,
                       statistics: DataFrame | None = None) -> FeatureStages:
    """Fit vocabulary and IDF weights on an already featurized table, in one
    pass over it, or from its term ``statistics``.  Without any term frequent enough, the keyword and style features
    are the only ones."""
    vocabulary = V.choose_vocabulary(featurized, vocab_size=vocab_size, min_df=min_df, statistics=statistics)
    stages = [TextFeaturizer(inputCol=text_col, lexicon=lexicon)]
    if vocabulary.terms:
        stages += [V.count_vectorizer(vocabulary.terms), V.idf_scaler(vocabulary), V.assembler()]
    else:
        stages.append(V.assembler(None))
    return FeatureStages(stages, vocabulary.terms, vocabulary)


def class_one_probability(col: str = "probability"):
    """The class-1 entry of an MLlib probability vector column."""
    return vector_to_array(F.col(col))[1]


def predict(model, df: DataFrame) -> DataFrame:
    """Apply a fitted classifier (or detector); adds probability (of class 1)
    and prediction as doubles."""
    scored = model.transform(df)
    keep = [c for c in df.columns]
    return scored.select(*keep, class_one_probability().cast("double").alias("probability"),
                         F.col("prediction").cast("double").alias("prediction"))


def score_texts(detector: PipelineModel, df: DataFrame) -> DataFrame:
    """Score texts with a saved detector: adds probability and verdict."""
    scored = predict(detector, df)
    return scored.withColumn("verdict", M.verdict("prediction")).drop("prediction")


@dataclass
class TrainingResult:
    detector: PipelineModel
    metrics: DataFrame
    best_model: str


def train_detector(training_rows: DataFrame, text_col: str = "text", split_col: str = "split",
                   lexicon: str = "default", max_iter: int = 20, num_trees: int = 20,
                   max_depth: int = 5, seed: int = 42,
                   vocab_size: int = V.DEFAULT_VOCAB_SIZE, min_df: int = V.DEFAULT_MIN_DF,
                   fit_features_on: str = "all") -> TrainingResult:
    """Fit both classifiers on the 'train' side and keep the better one.

    ``training_rows`` holds text, label_index (0/1) and split.  Vocabulary
    and IDF are fitted on all rows (``fit_features_on='all'``) or on the
    train side only (``'train'``).  Returns the detector (feature stages and
    the winning classifier) and a metrics table with one row per model:
    model, accuracy, auroc, is_best, train_rows, test_rows.

    The texts are read twice -- once to choose the vocabulary and count
    document frequencies, once to build the feature vectors -- and only the
    compact feature vectors are kept for the iterative fits.
    """
    featurized = featurize(training_rows, text_col, lexicon)
    fit_on = featurized if fit_features_on == "all" else featurized.filter(F.col(split_col) == "train")
    features = fit_feature_stages(fit_on, text_col, lexicon, vocab_size, min_df)
    return fit_classifiers(featurized.drop(text_col), features, split_col, max_iter, num_trees, max_depth, seed)


def fit_classifiers(featurized: DataFrame, features: FeatureStages, split_col: str = "split", max_iter: int = 20,
                    num_trees: int = 20, max_depth: int = 5, seed: int = 42) -> TrainingResult:
    """Fit both classifiers on the 'train' side of a featurized table and keep the one
    that is better on its 'test' side."""
    spark = featurized.sparkSession
    # Ids stay with the vectors: Spark spreads rows by all their columns, so copies of a text go to several tasks.
    others = [c for c in featurized.columns if c not in (LABEL, *FEATURE_COLUMNS)]
    assembled = features.training_vectors(featurized, *others).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = assembled.filter(F.col(split_col) == "train")
        test = assembled.filter(F.col(split_col) == "test")
        # The two fits are independent; submitting them together lets their
        # jobs share the cluster instead of running one after the other.
        estimators = {M.LOGISTIC: logistic_regression(max_iter),
                      M.FOREST: random_forest(num_trees, max_depth, seed)}
        with ThreadPoolExecutor(max_workers=len(estimators)) as pool:
            futures = {name: pool.submit(est.fit, train) for name, est in estimators.items()}
            fitted = {name: future.result() for name, future in futures.items()}
        scored = None
        for name, model in fitted.items():
            part = predict(model, test).select(F.lit(name).alias("model"), F.col(LABEL).alias("label"),
                                               F.col("probability").alias("score"), "prediction")
            scored = part if scored is None else scored.unionByName(part)
        acc = M.accuracy(scored, ["model"]).drop("rows")
        area = M.auroc(scored, ["model"])
        sizes = assembled.groupBy().agg(
            F.sum((F.col(split_col) == "train").cast("long")).alias("train_rows"),
            F.sum((F.col(split_col) == "test").cast("long")).alias("test_rows")).first()
        table = M.choose_best(acc.join(area, "model", "left"), []) \
            .select("model", "accuracy", "auroc", "is_best")
        # Two rows, one per model.
        rows = table.collect()
        if not rows:
            raise ValueError("the test side of the split is empty; no model can be chosen")
        best = next(r.model for r in rows if r.is_best)
        metrics = spark.createDataFrame(
            [(r.model, r.accuracy, r.auroc, r.is_best, int(sizes.train_rows or 0),
              int(sizes.test_rows or 0)) for r in rows],
            "model string, accuracy double, auroc double, is_best boolean, "
            "train_rows bigint, test_rows bigint")
        detector = PipelineModel(stages=[*features.stages, fitted[best]])
        return TrainingResult(detector, metrics, best)
    finally:
        assembled.unpersist()


@contextmanager
def featurized_folds(training_rows: DataFrame, fold_col: str = "fold", text_col: str = "text", lexicon: str = "default"
                     ) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The features of all rows and the term statistics of each fold, kept while in use:
    texts are read once, however many folds are fitted."""
    featurized = featurize(training_rows, text_col, lexicon).select(fold_col, LABEL, "words_array", *V.STYLE_FEATURES)
    featurized = featurized.persist(StorageLevel.MEMORY_AND_DISK)
    statistics = V.term_statistics(featurized, by=[fold_col]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield featurized, statistics
    finally:
        statistics.unpersist()
        featurized.unpersist()


def cross_validate(training_rows: DataFrame, fold_col: str = "fold", folds_at_once: int = 5, text_col: str = "text",
                   lexicon: str = "default", vocab_size: int = V.DEFAULT_VOCAB_SIZE, min_df: int = V.DEFAULT_MIN_DF,
                   **params) -> DataFrame:
    """Fit both classifiers once per fold on the rows of the other folds and test them on
    its own: fold, model, train_rows, test_rows, accuracy, auroc.

    Vocabulary and IDF are fitted on the other folds, too, so held-out texts influence
    nothing.  The folds are independent, and ``folds_at_once`` of them share the cluster.
    """
    with featurized_folds(training_rows, fold_col, text_col, lexicon) as (featurized, statistics):
        def test(fold) -> DataFrame:
            others = V.statistics_without(statistics, fold_col, fold)
            features = fit_feature_stages(featurized, text_col, lexicon, vocab_size, min_df, others)
            side = F.when(F.col(fold_col) == fold, F.lit("test")).otherwise(F.lit("train"))
            metrics = fit_classifiers(featurized.withColumn("split", side), features, **params).metrics
            return metrics.select(F.lit(fold).alias(fold_col), "model", "train_rows", "test_rows", "accuracy", "auroc")

        folds = [r[0] for r in statistics.select(fold_col).distinct().orderBy(fold_col).collect()]
        with ThreadPoolExecutor(max_workers=folds_at_once) as pool:
            found = list(pool.map(test, folds))
    empty = training_rows.sparkSession.createDataFrame(
        [], f"{fold_col} int, model string, train_rows bigint, test_rows bigint, accuracy double, auroc double")
    return reduce(DataFrame.unionByName, found, empty)
