"""Tab-separated corpora with a header line (page_id, text, label)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lurelens.sources.tables import LABELED_TEXTS

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_labeled_tsv(spark: SparkSession, path: str,
                     schema: T.StructType = LABELED_TEXTS, multi_line: bool = True) -> DataFrame:
    """Read a tab-separated corpus with a header using a declared schema.

    ``multi_line`` reads quoted fields holding line breaks as one record;
    turn it off only for exports known to have none (it allows splitting
    large files).  An empty field reads as NULL.
    """
    options = dict(TSV_OPTIONS, multiLine=str(multi_line).lower())
    options.pop("lineSep")
    return spark.read.schema(schema).options(**options).csv(path)


def write_labeled_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a corpus as tab-separated text with a header, quoting fields
    that hold a tab, line break or quote."""
    options = dict(TSV_OPTIONS)
    options.pop("multiLine")
    (df.write.mode(mode).options(**options)
     .option("quoteAll", "false").option("emptyValue", "")
     .csv(path))
