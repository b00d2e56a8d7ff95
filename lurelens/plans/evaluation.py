"""Jobs over recorded classifier outputs (run_id, model, page_id, label,
score, prediction): per-run metrics and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelens.operators import metrics as M
from lurelens.operators.calibration import calibrate
from lurelens.sources import tables

RUN_MODEL = ("run_id", "model")


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.holdout_scores(spark, tables_dir)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run_id, model): rows and accuracy of the recorded predictions."""
    return M.accuracy(_scores(spark, tables_dir), RUN_MODEL)


def auroc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run_id, model): exact area under the ROC curve of the recorded scores."""
    return M.auroc(_scores(spark, tables_dir), RUN_MODEL)


def auroc_binned(spark: SparkSession, tables_dir: str, num_bins: int = 1000) -> DataFrame:
    """Per (run_id, model): area under a ROC curve of at most ``num_bins`` points."""
    return M.auroc_binned(_scores(spark, tables_dir), RUN_MODEL, num_bins=num_bins)


def select_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: both accuracies and the model to keep."""
    return M.select_best(accuracy(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run_id, model): accuracy, exact AUROC and whether it is kept."""
    scores = _scores(spark, tables_dir)
    table = M.accuracy(scores, RUN_MODEL).drop("rows").join(M.auroc(scores, RUN_MODEL), list(RUN_MODEL))
    return M.choose_best(table, ["run_id"]).select("run_id", "model", "accuracy", "auroc", "is_best")


def verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded prediction: the yes/no verdict."""
    return _scores(spark, tables_dir).select("run_id", "model", "page_id",
                                             M.verdict("prediction").alias("verdict"))


def choose_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run_id, model): the score from which flagging pages gives the highest F1."""
    return M.choose_threshold(_scores(spark, tables_dir), RUN_MODEL)


def label_review_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled texts that every model of every run judges against their label."""
    # Only the texts to review are shuffled to drop repeats.
    texts = tables.labeled_texts(spark, tables_dir).select("page_id", "text").join(
        M.always_wrong(_scores(spark, tables_dir)), "page_id")
    return texts.distinct().select("page_id", "text", "label", "runs", "mean_score")


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run_id, model) and distinct score: the probability that holds on the
    recorded rows."""
    return calibrate(_scores(spark, tables_dir), RUN_MODEL)
