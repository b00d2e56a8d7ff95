"""Tables that grow by batches, kept as plain Parquet folders.

Every batch is written once, in a folder of its own, and never changed.  A reader takes
all completed batches and, per key, the row that is greatest in a given order.  Batches
may therefore arrive in any order, from several writers at once, or again after a
failure, and the table stays the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelens.session import file_exists, list_dir


def written_batches(spark: SparkSession, path: str, name: str | None = None) -> list[str]:
    """The completed batch folders under ``path``, or only those of one batch."""
    start = f"batch={name}-" if name else "batch="
    return [f"{path}/{folder}" for folder in list_dir(spark, path)
            if folder.startswith(start) and file_exists(spark, f"{path}/{folder}/_SUCCESS")]


def write_once(df: DataFrame, path: str, name: str) -> bool:
    """Write a named batch; False, writing nothing, when it is there already."""
    if written_batches(df.sparkSession, path, name):
        return False
    df.write.parquet(f"{path}/batch={name}-{uuid.uuid4().hex[:12]}")
    return True


def newest_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest in ``order``.  Partitions combine their own rows
    first, so a key with very many rows is no burden."""
    rest = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_newest"))
            .select(key, "_newest.*").select(*df.columns))


class BatchTable:
    """A table with one row per ``key``, made of batches."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, order: Sequence[str], key: str = "url") -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.order, self.key = list(order), key

    def add(self, rows: DataFrame, name: str | None = None) -> bool:
        """Add a batch; one with a name that was added before changes nothing."""
        return write_once(rows.select(*self.schema.fieldNames()), self.path, name or uuid.uuid4().hex)

    def has(self, name: str) -> bool:
        return bool(written_batches(self.spark, self.path, name))

    def read(self) -> DataFrame:
        """The table as it is now."""
        folders = written_batches(self.spark, self.path)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return newest_rows(self.spark.read.schema(self.schema).parquet(*folders), self.key, self.order)
