"""Choice of classifier settings by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from math import fsum
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.operators import detector as D
from lurelens.operators import metrics as M
from lurelens.operators import vectorize as V


class Candidate(NamedTuple):
    """A classifier and its setting: the penalty of logistic regression or the greatest
    depth of the forest's trees."""

    model: str
    setting: float

    def estimator(self):
        if self.model == M.LOGISTIC:
            return D.logistic_regression(penalty=self.setting)
        return D.random_forest(max_depth=int(self.setting))


CANDIDATES = (Candidate(M.LOGISTIC, 0.0), Candidate(M.LOGISTIC, 0.01), Candidate(M.LOGISTIC, 0.1),
              Candidate(M.FOREST, 5.0), Candidate(M.FOREST, 10.0))


def fit_and_test(train: DataFrame, test: DataFrame, statistics: DataFrame, candidates: Sequence[Candidate],
                 fits_at_once: int = 3) -> tuple[list[PipelineModel], list[float | None]]:
    """Fit vocabulary, IDF and every candidate on the featurized table ``train``, whose
    term ``statistics`` are known: the detectors and their accuracies on ``test`` (None
    if it is empty)."""
    features = D.fit_feature_stages(train, statistics=statistics)
    vectors, unseen = (features.training_vectors(df).persist(StorageLevel.MEMORY_AND_DISK)
                       for df in (train, test))
    try:
        with ThreadPoolExecutor(max_workers=fits_at_once) as pool:
            fitted = list(pool.map(lambda candidate: candidate.estimator().fit(vectors), candidates))
            # One number per candidate.
            accuracies = list(pool.map(lambda model: model.transform(unseen).agg(
                F.avg((F.col("prediction") == F.col(D.LABEL)).cast("double"))).first()[0], fitted))
        return [PipelineModel(stages=[*features.stages, model]) for model in fitted], accuracies
    finally:
        vectors.unpersist()
        unseen.unpersist()


def tune(training_rows: DataFrame, held_out: int, fold_col: str = "fold", candidates: Sequence[Candidate] = CANDIDATES,
         folds_at_once: int = 2) -> tuple[PipelineModel, DataFrame]:
    """The detector with the best candidate, and a table of all: model, setting,
    mean_accuracy, is_best, test_accuracy.

    Every candidate is tested on each fold but ``held_out`` after fitting it on the
    others.  Of equally good ones the first wins.  It is fitted again on all these
    folds and tested on ``held_out``, which influences nothing else.
    """
    fold = F.col(fold_col)
    with D.featurized_folds(training_rows, fold_col) as (featurized, statistics):
        known, counted = featurized.filter(fold != held_out), statistics.filter(fold != held_out)
        folds = [r[0] for r in counted.select(fold_col).distinct().orderBy(fold_col).collect()]
        if len(folds) < 2:
            raise ValueError("tuning needs rows in two folds besides the one held out")

        def test(k) -> list[float | None]:
            others = V.statistics_without(counted, fold_col, k)
            return fit_and_test(known.filter(fold != k), known.filter(fold == k), others, candidates)[1]

        with ThreadPoolExecutor(max_workers=folds_at_once) as pool:
            tested = list(pool.map(test, folds))
        means = [fsum(accuracies) / len(folds) for accuracies in zip(*tested)]
        best = means.index(max(means))
        (detector,), (accuracy,) = fit_and_test(known, featurized.filter(fold == held_out),
                                                V.statistics_without(statistics, fold_col, held_out), [candidates[best]])
    rows = [(c.model, float(c.setting), mean, i == best, accuracy if i == best else None)
            for i, (c, mean) in enumerate(zip(candidates, means))]
    return detector, training_rows.sparkSession.createDataFrame(
        rows, "model string, setting double, mean_accuracy double, is_best boolean, test_accuracy double")
