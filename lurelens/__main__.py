"""Run one job over a folder of tables and write its result.

    python -m lurelens JOB TABLES_DIR OUTPUT [--format parquet|json|csv]
                       [--master URL] [--work-dir DIR]

``python -m lurelens --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lurelens.plans import corpus, detection, evaluation, pages, sentiment
from lurelens.session import build_session
from lurelens.sources.results import FORMATS, write_results

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # corpus
    "drop_id": corpus.drop_id,
    "drop_incomplete": corpus.drop_incomplete,
    "rename_label": corpus.rename_label,
    "cast_label": corpus.cast_label,
    "drop_bad_labels": corpus.drop_bad_labels,
    "quarantine_bad_labels": corpus.quarantine_bad_labels,
    "clean_text": corpus.clean_text,
    "keyword_score": corpus.keyword_score,
    "urgency_score": corpus.urgency_score,
    "scarcity_score": corpus.scarcity_score,
    "social_proof_score": corpus.social_proof_score,
    "social_proof_score_variant": corpus.social_proof_score_variant,
    "word_count": corpus.word_count,
    "caps_ratio": corpus.caps_ratio,
    "tokenize": corpus.tokenize,
    "text_features": corpus.text_features,
    "prepare_training_features": corpus.prepare_training_features,
    "train_test_split": corpus.train_test_split,
    "random_split": corpus.random_split,
    "label_balance_by_split": corpus.label_balance_by_split,
    "fit_vocabulary": corpus.fit_vocabulary,
    "fit_idf": corpus.fit_idf,
    "term_counts": corpus.term_counts,
    "tfidf": corpus.tfidf,
    "assemble_features": corpus.assemble_features,
    # detector
    "train_detector": detection.train_detector,
    "train_logistic": detection.train_logistic,
    "train_forest": detection.train_forest,
    "predict": detection.predict,
    "score_texts": detection.score_texts,
    "model_roundtrip": detection.model_roundtrip,
    "analyze_pages": detection.analyze_pages,
    "rescore_snapshot": detection.rescore_snapshot,
    "page_top_terms": detection.page_top_terms,
    "flagged_pages_explained": detection.flagged_pages_explained,
    "vocabulary_coverage": detection.vocabulary_coverage,
    "verdicts_by_host": detection.verdicts_by_host,
    "detector_drift": detection.detector_drift,
    "cross_validate_detector": detection.cross_validate_detector,
    "tune_detector": detection.tune_detector,
    "detector_feature_weights": detection.detector_feature_weights,
    "score_passages": detection.score_passages,
    "audit_live_verdicts": detection.audit_live_verdicts,
    "suggest_lexicon_terms": corpus.suggest_lexicon_terms,
    # recorded classifier outputs
    "choose_threshold": evaluation.choose_threshold,
    "calibrate_scores": evaluation.calibrate_scores,
    "label_review_list": evaluation.label_review_list,
    "accuracy": evaluation.accuracy,
    "auroc": evaluation.auroc,
    "auroc_binned": evaluation.auroc_binned,
    "select_best": evaluation.select_best,
    "model_comparison": evaluation.model_comparison,
    "verdict": evaluation.verdict,
    # submissions and fetch log
    "validate_urls": pages.validate_urls,
    "ingest_submissions": pages.ingest_submissions,
    "submission_latency": pages.submission_latency,
    "top_submitted_urls": pages.top_submitted_urls,
    "urls_to_fetch": pages.urls_to_fetch,
    "fetch_pages": pages.fetch_pages,
    "extract_pages": pages.extract_pages,
    "submissions_with_results": pages.submissions_with_results,
    "status_gate": pages.status_gate,
    "text_gate": pages.text_gate,
    "decode_page_body": pages.decode_page_body,
    "html_to_text": pages.html_to_text,
    "latest_fetch_per_url": pages.latest_fetch_per_url,
    "fetch_health_by_host": pages.fetch_health_by_host,
    "page_keyword_scores": pages.page_keyword_scores,
    "keyword_matches": pages.keyword_matches,
    "keyword_scores_by_host": pages.keyword_scores_by_host,
    "standing_pressure_claims": pages.standing_pressure_claims,
    "track_counter_claims": pages.track_counter_claims,
    "shared_claim_wordings": pages.shared_claim_wordings,
    "lexicon_entry_hits": pages.lexicon_entry_hits,
    # sentiment
    "sentiment_label": sentiment.sentiment_label,
    "sentiment_agreement": sentiment.sentiment_agreement,
    "encode_texts": sentiment.encode_texts,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and write its result."""
    parser = argparse.ArgumentParser(prog="python -m lurelens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--work-dir", default=None, help="shared work folder (spark.checkpoint.dir)")
    parser.add_argument("--list", action="store_true", help="print the available jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in JOBS:
        parser.error("give a known job, a tables folder and an output folder (see --list)")
    conf = {"spark.checkpoint.dir": args.work_dir} if args.work_dir else {}
    spark = build_session(f"lurelens-{args.job}", master=args.master, conf=conf)
    write_results(JOBS[args.job](spark, args.tables_dir), args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
