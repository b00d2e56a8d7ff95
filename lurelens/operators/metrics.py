"""Classifier metrics over tables of scored rows, one result per group.

Area under the ROC curve needs, for every score, the number of negatives
scored lower.  Instead of sorting a whole group inside one task, the scores
are first combined per distinct value, then range-partitioned across the
cluster; running totals are computed inside each range and shifted by the
totals of the ranges before it, which form a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.session import work_dir

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
# Selection order among equally accurate models: earlier wins.
MODEL_PRIORITY = (LOGISTIC, FOREST)


def verdict(prediction: Column | str) -> Column:
    """True when the predicted class is non-zero; NULL stays NULL."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return p != 0.0


def accuracy(df: DataFrame, group_cols: Sequence[str], label_col: str = "label",
             prediction_col: str = "prediction") -> DataFrame:
    """Per group: rows and the share with prediction equal to label."""
    correct = (F.col(prediction_col) == F.col(label_col).cast("double")).cast("double")
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.coalesce(correct, F.lit(0.0))).alias("accuracy"))


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   value_cols: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Add ``<value>_before``: the sum of the value over earlier rows of the
    same group in ``order_col`` order.  (group, order) must be unique.

    Work is spread over ``ranges`` range partitions, so no group has to fit
    in one task, however large it is.
    """
    groups = list(group_cols)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    # The range number must be the same wherever it is read below, and a
    # partition id read through adaptive execution's shuffle readers is not
    # guaranteed to be, so the numbered rows are checkpointed (written once
    # to the shared checkpoint folder) before both uses.
    ranged = df.repartitionByRange(n, *groups, order_col).withColumn("_range", F.spark_partition_id()) \
        .checkpoint(eager=True)
    earlier = Window.partitionBy("_range", *groups).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}_in_range")
                                 for v in value_cols])
    range_totals = ranged.groupBy(*groups, "_range").agg(
        *[F.sum(v).alias(f"_{v}_range_total") for v in value_cols])
    # One row per (group, range): bounded by ranges x groups.
    prior_ranges = Window.partitionBy(*groups).orderBy("_range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select(
        *groups, "_range",
        *[F.coalesce(F.sum(f"_{v}_range_total").over(prior_ranges), F.lit(0)).alias(f"_{v}_offset")
          for v in value_cols])
    joined = local.join(offsets, [*groups, "_range"])
    return joined.select(*df.columns,
                         *[(F.col(f"_{v}_in_range") + F.col(f"_{v}_offset")).alias(f"{v}_before")
                           for v in value_cols])


def _score_counts(df: DataFrame, groups: list[str], label_col: str, score_col: str) -> DataFrame:
    positive = (F.col(label_col) == 1)
    return df.groupBy(*groups, score_col).agg(
        F.sum(positive.cast("long")).alias("pos"),
        F.sum((~positive).cast("long")).alias("neg"))


def _area(df: DataFrame, groups: list[str]) -> DataFrame:
    """AUROC from (pos, neg, neg_before) rows; ties count one half."""
    summed = df.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_pairs"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    area = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                  F.col("_pairs") / (F.col("_p").cast("double") * F.col("_n")))
    return summed.select(*groups, area.cast("double").alias("auroc"))


def auroc(df: DataFrame, group_cols: Sequence[str], label_col: str = "label",
          score_col: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group (positive means label 1).

    Equals the share of (positive, negative) pairs where the positive row
    scores higher, counting ties as one half; NULL when a class is absent.
    """
    groups = list(group_cols)
    counts = _score_counts(df, groups, label_col, score_col)
    return _area(running_totals(counts, groups, score_col, ["neg"]), groups)


def auroc_binned(df: DataFrame, group_cols: Sequence[str], label_col: str = "label",
                 score_col: str = "score", num_bins: int = 1000) -> DataFrame:
    """Area under a ROC curve of at most ``num_bins`` points per group.

    Distinct scores are ranked and cut into at most ``num_bins`` runs of
    consecutive scores, like MLlib's binary evaluator does; pairs inside one
    bin count as ties.  With fewer distinct scores than bins it is exact.
    """
    groups = list(group_cols)
    counts = _score_counts(df, groups, label_col, score_col).withColumn("_one", F.lit(1))
    ranked = running_totals(counts, groups, score_col, ["_one"])
    sizes = counts.groupBy(*groups).agg(F.count(F.lit(1)).alias("_distinct"))
    bins = F.least(F.lit(num_bins), F.col("_distinct"))
    binned = (ranked.join(sizes, groups)
              .withColumn("_bin", F.floor(F.col("_one_before") * bins / F.col("_distinct")))
              .groupBy(*groups, "_bin")
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    # At most num_bins rows per group remain.
    earlier = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    with_before = binned.withColumn("neg_before", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    return _area(with_before, groups)


def choose_best(metrics: DataFrame, run_cols: Sequence[str], model_col: str = "model",
                accuracy_col: str = "accuracy",
                priority: Sequence[str] = MODEL_PRIORITY) -> DataFrame:
    """Add ``is_best``: the most accurate model of each run, earlier models in
    ``priority`` winning ties (so the forest wins only when strictly better)."""
    rank_of = F.coalesce(F.array_position(F.array(*[F.lit(m) for m in priority]), F.col(model_col)),
                         F.lit(len(priority) + 1))
    # A run holds one row per model, so this window is small.
    order = Window.partitionBy(*run_cols).orderBy(F.desc_nulls_last(accuracy_col), rank_of, model_col)
    return metrics.withColumn("is_best", F.row_number().over(order) == 1)


def select_best(metrics: DataFrame, run_col: str = "run_id", model_col: str = "model",
                accuracy_col: str = "accuracy") -> DataFrame:
    """One row per run: both accuracies and the model to keep."""
    per_run = metrics.groupBy(run_col).agg(
        F.max(F.when(F.col(model_col) == LOGISTIC, F.col(accuracy_col))).alias("logistic_accuracy"),
        F.max(F.when(F.col(model_col) == FOREST, F.col(accuracy_col))).alias("forest_accuracy"))
    best = F.when(F.col("forest_accuracy") > F.col("logistic_accuracy"), F.lit(FOREST)) \
        .otherwise(F.lit(LOGISTIC))
    return per_run.withColumn("best_model", best)


def _quotient_digits(numerator: Column, denominator: Column, digits: int = 5, bits: int = 20) -> Column:
    """The quotient of two whole numbers (0 <= numerator <= denominator) by long
    division.  The digits order fractions exactly for denominators below 2^43, where
    floating point would take close ones for equal."""
    # Nested structs hold each step's digit and remainder, so no step is repeated.
    start = F.struct(F.array().cast("array<long>").alias("digits"), numerator.cast("long").alias("rest"))

    def divide(state: Column, _: Column) -> Column:
        shifted = F.shiftleft(state["rest"], bits)
        rest = shifted % denominator
        return F.struct(F.concat(state["digits"], F.array(((shifted - rest) / denominator).cast("long"))).alias("digits"),
                        rest.alias("rest"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(digits)), start, divide)["digits"]


def choose_threshold(df: DataFrame, group_cols: Sequence[str], label_col: str = "label", score_col: str = "score",
                     prediction_col: str = "prediction") -> DataFrame:
    """Per group the score from which flagging gives the highest F1: the group columns,
    threshold, precision, recall, f1 and current_f1 (F1 of the recorded predictions).

    Candidates are the group's distinct scores; of equal F1 values the higher threshold
    wins.  Groups without positive rows have NULLs.
    """
    groups = list(group_cols)
    positive, flagged = F.col(label_col) == 1, F.col(prediction_col) == 1.0

    def rows(condition: Column) -> Column:
        return F.sum(condition.cast("long"))

    counts = df.groupBy(*groups, score_col).agg(
        rows(positive).alias("pos"), rows(~positive).alias("neg"), rows(flagged & positive).alias("now_right"),
        rows(flagged).alias("now_flagged"))
    totals = counts.groupBy(*groups).agg(*[F.sum(c).alias(f"all_{c}") for c in ("pos", "neg", "now_right", "now_flagged")])
    # At or above a score: all rows but those before it.
    right, wrong = F.col("all_pos") - F.col("pos_before"), F.col("all_neg") - F.col("neg_before")
    swept = (running_totals(counts.select(*groups, score_col, "pos", "neg"), groups, score_col, ["pos", "neg"])
             .join(totals, groups).select(*totals.columns, score_col, right.alias("right"), (right + wrong).alias("flagged")))
    # F1 is 2 right / (flagged + positives); half of it is compared.
    rank = F.struct(_quotient_digits(F.col("right"), F.col("flagged") + F.col("all_pos")), score_col)
    best = swept.groupBy(*totals.columns).agg(F.max_by(F.struct(F.col(score_col).alias("t"), "right", "flagged"), rank).alias("b"))
    values = {"threshold": F.col("b.t"), "precision": F.col("b.right") / F.col("b.flagged"),
              "recall": F.try_divide("b.right", "all_pos"),
              "f1": F.try_divide(2 * F.col("b.right"), F.col("b.flagged") + F.col("all_pos")),
              "current_f1": F.try_divide(2 * F.col("all_now_right"), F.col("all_now_flagged") + F.col("all_pos"))}
    return best.select(*groups, *[F.when(F.col("all_pos") > 0, v.cast("double")).alias(k) for k, v in values.items()])


def always_wrong(df: DataFrame, id_col: str = "page_id", run_col: str = "run_id", label_col: str = "label",
                 score_col: str = "score", prediction_col: str = "prediction") -> DataFrame:
    """Ids whose prediction differs from the label in every row: id, label, number of
    runs and mean score."""
    wrong = F.col(prediction_col) != F.col(label_col).cast("double")
    per_run = df.groupBy(id_col, run_col).agg(F.min(label_col).alias("label"), F.bool_and(wrong).alias("wrong"),
                                              F.sum(score_col).alias("total"), F.count("*").alias("n"))
    return (per_run.groupBy(id_col).agg(F.min("label").alias("label"), F.count("*").alias("runs"),
                                        (F.sum("total") / F.sum("n")).alias("mean_score"), F.bool_and("wrong").alias("wrong"))
            .filter("wrong").drop("wrong"))
