"""Result folders in Parquet, JSON lines and CSV, read back with a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("parquet", "json", "csv")

_CSV = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_results(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    """Write a result table as one folder of the given format; pass
    ``mode='overwrite'`` to replace the folder's earlier contents."""
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.option("encoding", "UTF-8").option("ignoreNullFields", "false").json(path)
    elif fmt == "csv":
        writer.options(**_CSV).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_results(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a result folder back with its declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("encoding", "UTF-8").json(path)
    if fmt == "csv":
        return reader.options(**_CSV).csv(path)
    raise ValueError(f"unknown format {fmt!r}")
