"""Declared schemas and readers for the library's input tables.

Every reader takes the folder that holds ``<name>.parquet`` tables and
applies the declared schema, so no job pays for schema inference and a
column pruned by a query is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lurelens.operators.layout import spread

LABELED_TEXTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
])

URL_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

PAGE_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

HOLDOUT_SCORES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

SENTIMENT_OUTPUTS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
    T.StructField("input_tokens", T.IntegerType()),
])

LABELED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

SUBWORD_VOCAB = T.StructType([
    T.StructField("token_id", T.IntegerType()),
    T.StructField("token", T.StringType()),
])

SCHEMAS = {
    "labeled_texts": LABELED_TEXTS,
    "url_submissions": URL_SUBMISSIONS,
    "page_fetches": PAGE_FETCHES,
    "holdout_scores": HOLDOUT_SCORES,
    "sentiment_outputs": SENTIMENT_OUTPUTS,
    "labeled_pages": LABELED_PAGES,
    "subword_vocab": SUBWORD_VOCAB,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of ``<name>.parquet`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read one Parquet table of the folder with its declared schema.

    With ``spread_rows`` a table stored in fewer splits than the cluster has
    cores is spread over all of them, for jobs that do CPU-heavy per-row
    work (regular expressions) right after the scan.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread(df) if spread_rows else df


def labeled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled corpus, spread for the text features computed on it."""
    return read_table(spark, tables_dir, "labeled_texts", spread_rows=True)


def url_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The submission feed, spread for the URL checks computed on it."""
    return read_table(spark, tables_dir, "url_submissions", spread_rows=True)


def page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log, spread so parsing and per-URL combining run in parallel."""
    return read_table(spark, tables_dir, "page_fetches", spread_rows=True)


def holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded classifier outputs on held-out pages."""
    return read_table(spark, tables_dir, "holdout_scores")


def sentiment_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded two-class sentiment logits per fetch and model version."""
    return read_table(spark, tables_dir, "sentiment_outputs")


def labeled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when people judged pages on the web."""
    return read_table(spark, tables_dir, "labeled_pages")


def subword_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment tokenizer's subword vocabulary."""
    return read_table(spark, tables_dir, "subword_vocab")
