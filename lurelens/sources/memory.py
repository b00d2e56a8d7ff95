"""Tables with an id per text, from Python values or from files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def texts_to_frame(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """(id, text) with id the 0-based position of each text in ``texts``.

    Meant for small, interactive inputs; ``with_row_ids`` numbers a large corpus
    where it is read.
    """
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, text string")


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add ``id``, the 0-based position of each row in the Parquet files of a table
    just read, files in order of their names.  Only one count a file is shuffled."""
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = placed.groupBy("_file").agg(F.count("*").alias("_n"))
    before = sizes.select("_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_before"))
    return placed.join(before, "_file").select((F.col("_before") + F.col("_row")).alias("id"), *rows.columns)
