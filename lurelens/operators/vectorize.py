"""Vocabulary, term counts, IDF and feature vectors.

The vocabulary is chosen with a plain aggregation (each partition combines
its own counts before the shuffle) and a bounded top-k, with ties broken by
term so the result never depends on partitioning.  The same pass counts the
documents and each term's document frequency, so the IDF weights need no
second pass over the corpus.  Only the chosen terms -- at most
``vocab_size`` of them -- reach the driver; counting and weighting then run
as MLlib model transforms, row by row with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_VOCAB_SIZE = 1000
DEFAULT_MIN_DF = 2
STYLE_FEATURES = ("urgency_score", "scarcity_score", "social_proof_score",
                  "text_length", "caps_ratio")


def term_statistics(df: DataFrame, tokens_col: str = "words_array", by: Sequence[str] = ()) -> DataFrame:
    """(term, total occurrences, documents containing it) over all rows, or per
    group of ``by``, in one pass.  The row with a NULL term counts the documents
    themselves."""
    tokens = F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))

    def entries(terms: Column, occ: int, doc: int) -> Column:
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(occ).alias("occ"), F.lit(doc).alias("doc")))

    marked = F.concat(F.array_distinct(tokens), F.array(F.lit(None).cast("string")))
    return (df.select(*by, F.inline(F.concat(entries(tokens, 1, 0), entries(marked, 0, 1))))
            .groupBy(*by, "term")
            .agg(F.sum("occ").cast("long").alias("total"), F.sum("doc").cast("long").alias("doc_freq")))


def fit_vocabulary(df: DataFrame, tokens_col: str = "words_array",
                   vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: int = DEFAULT_MIN_DF) -> DataFrame:
    """The ``vocab_size`` most frequent terms among those in at least
    ``min_df`` documents: (term_index, term, total, doc_freq).

    Terms rank by total occurrences descending, then by term (code point
    order), so the vocabulary is the same for any partitioning.
    """
    ranked = (term_statistics(df, tokens_col)
              .filter(F.col("term").isNotNull() & (F.col("doc_freq") >= min_df))
              .orderBy(F.desc("total"), F.asc("term"))
              .limit(vocab_size))
    # At most vocab_size rows remain, so one ordered window is cheap.
    order = Window.orderBy(F.desc("total"), F.asc("term"))
    return ranked.select((F.row_number().over(order) - 1).cast("int").alias("term_index"),
                         "term", "total", "doc_freq")


@dataclass
class Vocabulary:
    """Chosen terms in index order, their document frequencies, and the
    number of documents they were counted over."""

    terms: list[str]
    doc_freq: list[int]
    documents: int

    def idf(self) -> list[float]:
        """ln((documents + 1) / (doc_freq + 1)) per term."""
        return [math.log((self.documents + 1.0) / (df + 1.0)) for df in self.doc_freq]


def statistics_without(by_fold: DataFrame, fold_col: str, fold: int) -> DataFrame:
    """Term statistics over all folds but one, from those of each fold."""
    return (by_fold.filter(~F.col(fold_col).eqNullSafe(fold)).groupBy("term")
            .agg(F.sum("total").alias("total"), F.sum("doc_freq").alias("doc_freq")))


def choose_vocabulary(df: DataFrame, tokens_col: str = "words_array", vocab_size: int = DEFAULT_VOCAB_SIZE,
                      min_df: int = DEFAULT_MIN_DF, statistics: DataFrame | None = None) -> Vocabulary:
    """Fit the vocabulary and count documents in one aggregation, or take them from
    the ``statistics`` of ``df`` if they are known.

    At most ``vocab_size + 1`` rows are collected.
    """
    stats = term_statistics(df, tokens_col) if statistics is None else statistics
    chosen = (stats.filter(F.col("term").isNull() | (F.col("doc_freq") >= min_df))
              .orderBy(F.col("term").isNotNull(), F.desc("total"), F.asc("term"))
              .limit(vocab_size + 1).collect())
    documents = next((int(r.doc_freq) for r in chosen if r.term is None), 0)
    kept = [r for r in chosen if r.term is not None][:vocab_size]
    return Vocabulary([r.term for r in kept], [int(r.doc_freq) for r in kept], documents)


def idf_scaler(vocabulary: Vocabulary, input_col: str = "word_counts",
               output_col: str = "tfidf_features") -> ElementwiseProduct:
    """Multiplies term counts by their IDF weights (no normalisation)."""
    return ElementwiseProduct(scalingVec=Vectors.dense(vocabulary.idf()), inputCol=input_col,
                              outputCol=output_col)


def vocabulary_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """(term_index, term, doc_freq, idf) of a chosen vocabulary."""
    rows = [(i, t, df, w) for i, (t, df, w) in
            enumerate(zip(vocabulary.terms, vocabulary.doc_freq, vocabulary.idf()))]
    return spark.createDataFrame(rows, "term_index int, term string, doc_freq bigint, idf double")


def count_vectorizer(terms: list[str], input_col: str = "words_array",
                     output_col: str = "word_counts") -> CountVectorizerModel:
    """A fitted term counter for a fixed vocabulary."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def assembler(tfidf_col: str | None = "tfidf_features", output_col: str = "features") -> VectorAssembler:
    """TF-IDF (if there is such a column) followed by the five keyword and style features."""
    return VectorAssembler(inputCols=[*([tfidf_col] if tfidf_col else []), *STYLE_FEATURES], outputCol=output_col)


def with_nonzero_entries(df: DataFrame, vector_col: str, size: int, indices_out: str = "indices",
                         values_out: str = "values") -> DataFrame:
    """Add the indices (ascending) and values of the non-zero entries of an
    ML vector column of known ``size``.

    The vector is turned into an array once per row and zipped with its
    positions, so no per-entry work repeats the conversion.
    """
    if size <= 0:
        return df.withColumns({indices_out: F.array().cast("array<int>"),
                               values_out: F.array().cast("array<double>")})
    dense = vector_to_array(F.col(vector_col))
    positions = F.sequence(F.lit(0), F.lit(size - 1))
    pairs = F.filter(F.arrays_zip(positions.alias("i"), dense.alias("v")), lambda p: p["v"] != 0.0)
    staged = df.withColumn("_nonzero", pairs)
    return staged.withColumns({
        indices_out: F.transform("_nonzero", lambda p: p["i"]).cast(T.ArrayType(T.IntegerType())),
        values_out: F.transform("_nonzero", lambda p: p["v"]).cast(T.ArrayType(T.DoubleType())),
    }).drop("_nonzero")
