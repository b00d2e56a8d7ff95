"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but
the last keep the columns of ``documents``, so stages can be run one at a time;
``run`` writes each result as Parquet and gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurelens.llm.crf import keep_good_documents, train_line_model
from lurelens.llm.decontaminate import drop_contaminated
from lurelens.llm.jaccard import keep_one_per_group
from lurelens.llm.mixing import mix_documents
from lurelens.llm.shared import read_table, saved
from lurelens.llm.tokens import tokenized


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the line classifier, trained on ``labels``, does not reject."""
    return keep_good_documents(docs, train_line_model(docs, read_table(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources mixed to their target weights, repeats as rows of their own."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids written as ORC; returns where each document lies in them."""
    return tokenized(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "corpus")
    return docs
