"""Sentiment jobs over fetched pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.operators import fetchlog
from lurelens.operators import sentiment as S
from lurelens.sources import tables


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (fetch_id, model_version): the label of the recorded logits."""
    outputs = tables.sentiment_outputs(spark, tables_dir)
    return outputs.select("fetch_id", "model_version", S.sentiment_label("logits").alias("sentiment"))


def encode_texts(spark: SparkSession, tables_dir: str, max_length: int = 512) -> DataFrame:
    """Per distinct ok fetch: subword ids and attention mask of its page text."""
    vocab = S.vocabulary_map(tables.subword_vocab(spark, tables_dir))
    fetches = fetchlog.distinct_bodies(tables.page_fetches(spark, tables_dir), "status_code")
    encoded = S.encode_texts(fetchlog.ok_fetches(fetches), vocab, max_length=max_length)
    return encoded.select("fetch_id", "input_ids", "attention_mask")


def sentiment_logits(spark: SparkSession, tables_dir: str, make_predict_fn: Callable,
                     max_length: int = 512, batch_size: int = 32) -> DataFrame:
    """(fetch_id, logits) of every ok page from a caller-supplied model."""
    vocab = S.vocabulary_map(tables.subword_vocab(spark, tables_dir))
    encoded = encode_texts(spark, tables_dir, max_length)
    pad_id = vocab.get("[PAD]", 0)
    scored = S.sentiment_logits(encoded, make_predict_fn, pad_id=pad_id, max_length=max_length,
                                batch_size=batch_size)
    return scored.select("fetch_id", "logits")


def sentiment_for(outputs: DataFrame, model_version: str = S.DEFAULT_MODEL_VERSION) -> DataFrame:
    """(fetch_id, sentiment) of one model version's recorded logits."""
    return outputs.filter(F.col("model_version") == model_version) \
        .select("fetch_id", S.sentiment_label("logits").alias("sentiment"))


def agreement_by_version(outputs: DataFrame) -> DataFrame:
    """Per pair of model versions that labelled a fetch in common: the fetches
    labelled by both (non-NULL) and the share on which the labels agree."""
    labels = outputs.select("fetch_id", "model_version", S.sentiment_label("logits").alias("sentiment")) \
        .filter(F.col("sentiment").isNotNull())
    # A fetch has one row per version, so the join stays near the table's size.
    a, b = (labels.select("fetch_id", F.col("model_version").alias(f"version_{x}"),
                          F.col("sentiment").alias(f"sentiment_{x}")) for x in "ab")
    return (a.join(b, "fetch_id").filter("version_a < version_b").groupBy("version_a", "version_b")
            .agg(F.count("*").alias("fetches"),
                 F.avg((F.col("sentiment_a") == F.col("sentiment_b")).cast("double")).alias("agreement")))


def sentiment_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each two sentiment model versions agree."""
    return agreement_by_version(tables.sentiment_outputs(spark, tables_dir))
