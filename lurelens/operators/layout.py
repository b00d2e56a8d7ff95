"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

SMALL_BYTES = 1 << 30

def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``partitions`` tasks (default: the cluster's
    parallelism) before CPU-heavy per-row work.

    Large inputs already arrive in many splits and are left alone; a small
    input stored as one row group would otherwise be processed by one task.
    Tables over ``SMALL_BYTES`` are never moved, also on a cluster with more
    cores than they have splits.  Streaming inputs are left as they arrive.  Apply it to table reads: on a
    plan with shuffles, counting partitions would run those shuffles.
    """
    if df.isStreaming or df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > SMALL_BYTES:
        return df
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
