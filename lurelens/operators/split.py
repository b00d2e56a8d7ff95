"""Train/test splits of the training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """(first 8 hex digits of md5('<seed>:' || key), unsigned) mod buckets.

    The bucket depends only on the key, so equal texts always land on the
    same side and the split ignores partitioning and row order.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")


def hash_split(df: DataFrame, key: str = "text", test_fraction: float = 0.2,
               seed: int = 42, out_col: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test' by a seeded hash of ``key``."""
    threshold = int(round((1.0 - test_fraction) * 100))
    side = F.when(hash_bucket(key, seed) >= threshold, F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn(out_col, side)


def random_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                 out_col: str = "split", position: Sequence[str] = ()) -> DataFrame:
    """Tag each row 'test' independently with probability ``test_fraction``.

    With ``position``, columns that name a row's place in its input file, the
    draw is a hash of it, and the split is the same on any cluster.  Without,
    it depends on the partitioning, like ``DataFrame.randomSplit``.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *position), F.lit(1 << 30)) / (1 << 30) if position else F.rand(seed)
    side = F.when(draw < test_fraction, F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn(out_col, side)


def label_balance(df: DataFrame, split_col: str = "split", label_col: str = "label_index") -> DataFrame:
    """Rows and share of each class within each side of a split."""
    counts = df.groupBy(split_col, label_col).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy(split_col).agg(F.sum("rows").alias("_side_rows"))
    return (counts.join(totals, split_col)
            .select(split_col, label_col, "rows",
                    (F.col("rows") / F.col("_side_rows")).cast("double").alias("share")))
