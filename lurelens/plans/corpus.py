"""Jobs over the labelled corpus.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; jobs that keep tables write them under the session's
shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.functions import text as TF
from lurelens.functions.labels import cast_label as cast_label_expr
from lurelens.functions.lexicons import SOCIAL_PROOF, SOCIAL_PROOF_EXTENDED, URGENCY, SCARCITY
from lurelens.operators import keywords, prepare, split, vectorize
from lurelens.operators.detector import featurize
from lurelens.session import scratch_path
from lurelens.sources import tables

# Keyword list scored by the keyword_score job.
EXAMPLE_TERMS = ("sale", "only", "ONLY", "ends", "best seller", "in stock")


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.labeled_texts(spark, tables_dir)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows usable for binary training: page_id, text, label_index."""
    kept, _ = prepare.split_by_label_quality(_corpus(spark, tables_dir))
    return kept


def split_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with their hash-split side."""
    return split.hash_split(training_rows(spark, tables_dir))


def drop_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus without its page id column (text, label)."""
    return prepare.drop_id(_corpus(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows whose text and label are both present, unchanged."""
    return prepare.drop_incomplete(_corpus(spark, tables_dir))


def rename_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with label renamed to label_index, values untouched."""
    return prepare.rename_label(_corpus(spark, tables_dir))


def cast_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, raw label and its integer class (NULL when unusable)."""
    return _corpus(spark, tables_dir).select("page_id", "label", cast_label_expr("label").alias("label_index"))


def drop_bad_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with text, label and a usable integer class: page_id, text, label_index."""
    return prepare.drop_bad_labels(_corpus(spark, tables_dir)).select("page_id", "text", "label_index")


def quarantine_bad_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training rows and the rejected rows (with reason) as two
    tables and return the rejected rows."""
    out = out_dir or scratch_path(spark, "labels")
    kept, rejected = prepare.split_by_label_quality(_corpus(spark, tables_dir))
    kept.write.parquet(f"{out}/training_rows")
    rejected.select("page_id", "text", "label", "reason").write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def _scored(spark: SparkSession, tables_dir: str, name: str, column) -> DataFrame:
    return _corpus(spark, tables_dir).select("page_id", "text", column.alias(name))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with its cleaned, lower-cased form (text_cleaned)."""
    return _scored(spark, tables_dir, "text_cleaned", TF.clean_text("text"))


def keyword_score(spark: SparkSession, tables_dir: str, terms=EXAMPLE_TERMS) -> DataFrame:
    """Each text with the number of ``terms`` entries it contains (score)."""
    return _scored(spark, tables_dir, "score", TF.keyword_score("text", terms))


def urgency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with its urgency keyword score."""
    return _scored(spark, tables_dir, "urgency_score", TF.keyword_score("text", URGENCY))


def scarcity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with its scarcity keyword score."""
    return _scored(spark, tables_dir, "scarcity_score", TF.keyword_score("text", SCARCITY))


def social_proof_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with its social-proof keyword score (13 entries)."""
    return _scored(spark, tables_dir, "social_proof_score", TF.keyword_score("text", SOCIAL_PROOF))


def social_proof_score_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with its social-proof score over the list extended by 'fake'."""
    return _scored(spark, tables_dir, "social_proof_score", TF.keyword_score("text", SOCIAL_PROOF_EXTENDED))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with its number of white-space separated pieces (text_length)."""
    return _scored(spark, tables_dir, "text_length", TF.word_count("text"))


def caps_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with its share of upper-case characters."""
    return _scored(spark, tables_dir, "caps_ratio", TF.caps_ratio("text"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with its ordered word tokens (words_array)."""
    return _scored(spark, tables_dir, "words_array", TF.tokenize("text"))


def text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with all seven text feature columns added."""
    return featurize(_corpus(spark, tables_dir))


PREPARED_COLUMNS = ("page_id", "text", "label_index", *TF.FEATURE_COLUMNS)


def prepare_training_features(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                              partitions: int = 10) -> DataFrame:
    """The preprocessing job: clean labels as drop_bad_labels, add the text
    features with the extended social-proof lexicon, and write the feature
    table in ``partitions`` parts.  Returns the written table, which stays in
    memory while it is used."""
    out = out_path or scratch_path(spark, "prepared")
    cleaned = prepare.drop_bad_labels(_corpus(spark, tables_dir))
    features = featurize(cleaned, lexicon="extended").select(*PREPARED_COLUMNS)
    features.repartition(partitions).write.parquet(out)
    # Spark packs small files together when it reads them.
    return prepare.kept_while_used(spark.read.parquet(out).repartition(partitions))


def materialize(spark: SparkSession, tables_dir: str, partitions: int = 10) -> DataFrame:
    """The prepared feature table spread over ``partitions`` partitions and kept
    in memory until the returned table is dropped."""
    cleaned = prepare.drop_bad_labels(_corpus(spark, tables_dir))
    features = featurize(cleaned, lexicon="extended").select(*PREPARED_COLUMNS)
    return prepare.materialize(features, partitions)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with their hash-split side ('train' or 'test')."""
    return split_training_rows(spark, tables_dir).select("page_id", "text", "label_index", "split")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with a seeded random side ('train' or 'test')."""
    rows = tables.read_table(spark, tables_dir, "labeled_texts").select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    kept, _ = prepare.split_by_label_quality(rows)
    return split.random_split(kept, position=("_file", "_row")).select("page_id", "text", "label_index", "split")


def label_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of each class within each side of the hash split."""
    return split.label_balance(split_training_rows(spark, tables_dir))


def featurized_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with the seven text features (default lexicon)."""
    return featurize(training_rows(spark, tables_dir))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary fitted on the training rows: term_index, term, total, doc_freq."""
    return vectorize.fit_vocabulary(featurized_training_rows(spark, tables_dir))


def _vectorized_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Training rows with their term counts and TF-IDF weights, and the size of
    the vocabulary.  An empty vocabulary adds no vectors."""
    rows = featurized_training_rows(spark, tables_dir)
    vocabulary = vectorize.choose_vocabulary(rows)
    if vocabulary.terms:
        counted = vectorize.count_vectorizer(vocabulary.terms).transform(rows)
        rows = vectorize.idf_scaler(vocabulary).transform(counted)
    return rows, len(vocabulary.terms)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training row, the vocabulary terms it contains and their counts."""
    rows, size = _vectorized_rows(spark, tables_dir)
    return vectorize.with_nonzero_entries(rows, "word_counts", size, "indices", "counts") \
        .select("page_id", "indices", "counts")


def fit_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vocabulary term, its document frequency and IDF weight."""
    rows = featurized_training_rows(spark, tables_dir)
    return vectorize.vocabulary_table(spark, vectorize.choose_vocabulary(rows))


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training row, its non-zero TF-IDF weights (indices, values)."""
    rows, size = _vectorized_rows(spark, tables_dir)
    return vectorize.with_nonzero_entries(rows, "tfidf_features", size) \
        .select("page_id", "indices", "values")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training row, its model input vector in long form (size, indices, values)."""
    rows, terms = _vectorized_rows(spark, tables_dir)
    size = terms + len(vectorize.STYLE_FEATURES)
    assembled = vectorize.assembler("tfidf_features" if terms else None).transform(rows).select("page_id", "features")
    return vectorize.with_nonzero_entries(assembled, "features", size) \
        .select("page_id", F.lit(size).alias("size"), "indices", "values")


def suggest_lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pairs typical of manipulative texts that no keyword list catches."""
    return keywords.suggest_terms(training_rows(spark, tables_dir))
