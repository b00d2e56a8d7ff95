"""Cleaning steps for a labelled corpus (page_id, text, label)."""

from __future__ import annotations

import weakref

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.labels import cast_label

REJECT_REASONS = ("missing_text", "missing_label", "bad_label", "label_not_binary")


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def drop_id(df: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Remove the id column; a no-op when it is absent."""
    return df.drop(id_col)


def drop_incomplete(df: DataFrame, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """Keep rows whose text and label are both present (not NULL, not empty).

    An empty field of a tab-separated export reads as NULL, so the empty
    string counts as missing too; blank text such as three spaces is kept.
    """
    return df.filter(~_missing(F.col(text_col)) & ~_missing(F.col(label_col)))


def rename_label(df: DataFrame, label_col: str = "label", new_name: str = "label_index") -> DataFrame:
    """Rename the label column; values are not cast or indexed."""
    return df.withColumnRenamed(label_col, new_name)


def with_label_index(df: DataFrame, label_col: str = "label", out_col: str = "label_index") -> DataFrame:
    """Add the integer class parsed from the raw label (NULL when unusable)."""
    return df.withColumn(out_col, cast_label(label_col))


def drop_bad_labels(df: DataFrame, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """Drop incomplete rows, cast labels and drop rows whose label did not
    convert.  Any integer class is kept; repeats are kept."""
    out = with_label_index(drop_incomplete(df, text_col, label_col), label_col)
    return out.filter(F.col("label_index").isNotNull()).drop(label_col)


def reject_reason(text_col: str = "text", label_col: str = "label",
                  classes: tuple[int, ...] = (0, 1)) -> Column:
    """First reason a row is unusable for binary training, or NULL."""
    index = cast_label(label_col)
    return (F.when(_missing(F.col(text_col)), F.lit("missing_text"))
            .when(_missing(F.col(label_col)), F.lit("missing_label"))
            .when(index.isNull(), F.lit("bad_label"))
            .when(~index.isin(*classes), F.lit("label_not_binary")))


def split_by_label_quality(df: DataFrame, text_col: str = "text",
                           label_col: str = "label") -> tuple[DataFrame, DataFrame]:
    """(training rows, rejected rows).

    Training rows keep every column but the raw label, plus ``label_index``
    (0 or 1); rejected rows keep the raw label and gain ``reason``.  Every
    input row lands in exactly one of the two.
    """
    tagged = df.withColumn("reason", reject_reason(text_col, label_col))
    kept = (tagged.filter(F.col("reason").isNull())
            .withColumn("label_index", cast_label(label_col))
            .drop("reason", label_col))
    rejected = tagged.filter(F.col("reason").isNotNull())
    return kept, rejected


def kept_while_used(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """``df``, kept in memory from its first use until the returned DataFrame is
    dropped or ``unpersist()`` is called.  Hold on to it while tables derived from
    it are in use; without it they are still right, but computed anew."""
    kept = df.persist(level)
    weakref.finalize(kept, kept.alias("kept").unpersist).atexit = False
    return kept


def materialize(df: DataFrame, partitions: int | None = None,
                level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Rebalance over ``partitions`` (default: at least ten, and at least
    the cluster's parallelism) and keep the table while it is used.

    Rows are unchanged.  Blocks lost with an executor are rebuilt from the lineage.
    """
    n = partitions or max(10, df.sparkSession.sparkContext.defaultParallelism)
    return kept_while_used(df.repartition(n), level)
