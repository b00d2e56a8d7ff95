"""Calibration of classifier scores by isotonic regression.

Scores become the non-decreasing probabilities closest to the labels.  Neighbouring
scores whose share of positives falls are pooled until none is left.  Pooling can start
anywhere, so ranges of scores are pooled in parallel, and what is left of a group is
pooled once more.  In a pooled range every block has a higher share than the one
before.  N rows allow for only about N^(2/3) different shares in ascending order, so what
one task gets stays small however large the group is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelens.session import work_dir


def pool(rows: list[int], positives: list[int], first: list[bool]) -> list[tuple[int, int, int]]:
    """Pool neighbours until the share of positives rises from block to block: the
    start, rows and positives of each block.  ``first`` marks where a group begins."""
    blocks: list[tuple[int, int, int]] = []
    for start, (n, p, is_first) in enumerate(zip(rows, positives, first)):
        base = len(blocks) if is_first else base
        # Products of whole numbers compare the shares exactly.
        while len(blocks) > base and blocks[-1][2] * n >= p * blocks[-1][1]:
            start, before_n, before_p = blocks.pop()
            n, p = n + before_n, p + before_p
        blocks.append((start, n, p))
    return blocks


def _pooled(df: DataFrame, groups: list[str], order_col: str) -> DataFrame:
    """Pool the sorted rows of each partition: adds ``block`` (where the row's block
    begins) and ``calibrated``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            first = ~rows.duplicated(groups)
            blocks = pool(rows["rows"].tolist(), rows["positives"].tolist(), first.tolist())
            starts = pd.Series([b[0] for b in blocks])
            of_row = starts.searchsorted(range(len(rows)), side="right") - 1
            rows["block"] = rows[order_col].to_numpy()[starts.to_numpy()[of_row]]
            rows["calibrated"] = pd.Series([p / n for _, n, p in blocks]).to_numpy()[of_row]
            yield rows
    schema = T.StructType([*df.schema.fields, T.StructField("block", df.schema[order_col].dataType),
                           T.StructField("calibrated", T.DoubleType())])
    return df.sortWithinPartitions(*groups, order_col).mapInPandas(run, schema)


def calibrate(df: DataFrame, group_cols: Sequence[str], label_col: str = "label", score_col: str = "score",
              ranges: int | None = None) -> DataFrame:
    """Per group and distinct score: rows, positives and the calibrated probability."""
    groups = list(group_cols)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*groups, score_col).agg(F.count("*").alias("rows"),
                                                F.sum((F.col(label_col) == 1).cast("long")).alias("positives"))
    work_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    # Where ranges end can differ from run to run, so both uses read one written result.
    local = _pooled(counts.repartitionByRange(n, *groups, score_col), groups, score_col).drop("calibrated").checkpoint()
    blocks = (local.groupBy(*groups, F.col("block").alias("start"))
              .agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives")))
    final = _pooled(blocks.repartition(*groups), groups, "start").select(*groups, F.col("start").alias("block"), "calibrated")
    return local.join(final, [*groups, "block"]).select(*groups, score_col, "rows", "positives", "calibrated")
