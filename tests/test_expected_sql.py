"""Jobs compared with expected-result SQL run by DuckDB over the same tables."""

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from lurelens.plans import corpus, corpus_sql, evaluation, evaluation_sql, pages, pages_sql, sentiment

CASES = {
    "drop_id": (corpus.drop_id, corpus_sql.DROP_ID_SQL),
    "drop_incomplete": (corpus.drop_incomplete, corpus_sql.DROP_INCOMPLETE_SQL),
    "rename_label": (corpus.rename_label, corpus_sql.RENAME_LABEL_SQL),
    "cast_label": (corpus.cast_label, corpus_sql.CAST_LABEL_SQL),
    "drop_bad_labels": (corpus.drop_bad_labels, corpus_sql.DROP_BAD_LABELS_SQL),
    "quarantine_bad_labels": (corpus.quarantine_bad_labels, corpus_sql.QUARANTINE_BAD_LABELS_SQL),
    "clean_text": (corpus.clean_text, corpus_sql.CLEAN_TEXT_SQL),
    "keyword_score": (corpus.keyword_score, corpus_sql.KEYWORD_SCORE_SQL),
    "urgency_score": (corpus.urgency_score, corpus_sql.URGENCY_SCORE_SQL),
    "scarcity_score": (corpus.scarcity_score, corpus_sql.SCARCITY_SCORE_SQL),
    "social_proof_score": (corpus.social_proof_score, corpus_sql.SOCIAL_PROOF_SCORE_SQL),
    "social_proof_score_variant": (corpus.social_proof_score_variant,
                                   corpus_sql.SOCIAL_PROOF_SCORE_VARIANT_SQL),
    "word_count": (corpus.word_count, corpus_sql.WORD_COUNT_SQL),
    "caps_ratio": (corpus.caps_ratio, corpus_sql.CAPS_RATIO_SQL),
    "tokenize": (corpus.tokenize, corpus_sql.TOKENIZE_SQL),
    "text_features": (corpus.text_features, corpus_sql.TEXT_FEATURES_SQL),
    "prepare_training_features": (corpus.prepare_training_features,
                                  corpus_sql.PREPARE_TRAINING_FEATURES_SQL),
    "materialize": (corpus.materialize, corpus_sql.MATERIALIZE_SQL),
    "train_test_split": (corpus.train_test_split, corpus_sql.TRAIN_TEST_SPLIT_SQL),
    "label_balance_by_split": (corpus.label_balance_by_split, corpus_sql.LABEL_BALANCE_BY_SPLIT_SQL),
    "fit_vocabulary": (corpus.fit_vocabulary, corpus_sql.FIT_VOCABULARY_SQL),
    "fit_idf": (corpus.fit_idf, corpus_sql.FIT_IDF_SQL),
    "term_counts": (corpus.term_counts, corpus_sql.TERM_COUNTS_SQL),
    "tfidf": (corpus.tfidf, corpus_sql.TFIDF_SQL),
    "suggest_lexicon_terms": (corpus.suggest_lexicon_terms, corpus_sql.SUGGEST_LEXICON_TERMS_SQL),
    "choose_threshold": (evaluation.choose_threshold, evaluation_sql.CHOOSE_THRESHOLD_SQL),
    "label_review_list": (evaluation.label_review_list, evaluation_sql.LABEL_REVIEW_LIST_SQL),
    "accuracy": (evaluation.accuracy, evaluation_sql.ACCURACY_SQL),
    "auroc": (evaluation.auroc, evaluation_sql.AUROC_SQL),
    "select_best": (evaluation.select_best, evaluation_sql.SELECT_BEST_SQL),
    "model_comparison": (evaluation.model_comparison, evaluation_sql.MODEL_COMPARISON_SQL),
    "verdict": (evaluation.verdict, evaluation_sql.VERDICT_SQL),
    "sentiment_label": (sentiment.sentiment_label, evaluation_sql.SENTIMENT_LABEL_SQL),
    "sentiment_agreement": (sentiment.sentiment_agreement, evaluation_sql.SENTIMENT_AGREEMENT_SQL),
    "validate_urls": (pages.validate_urls, pages_sql.VALIDATE_URLS_SQL),
    "ingest_submissions": (pages.ingest_submissions, pages_sql.INGEST_SUBMISSIONS_SQL),
    "submission_latency": (pages.submission_latency, pages_sql.SUBMISSION_LATENCY_SQL),
    "top_submitted_urls": (pages.top_submitted_urls, pages_sql.TOP_SUBMITTED_URLS_SQL),
    "urls_to_fetch": (pages.urls_to_fetch, pages_sql.URLS_TO_FETCH_SQL),
    "latest_fetch_per_url": (pages.latest_fetch_per_url, pages_sql.LATEST_FETCH_PER_URL_SQL),
    "status_gate": (pages.status_gate, pages_sql.STATUS_GATE_SQL),
    "fetch_pages": (pages.fetch_pages, pages_sql.FETCH_PAGES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)
