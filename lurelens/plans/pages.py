"""Jobs over the submission feed and the fetch log.

Each job takes a session and the folder holding the input tables and
returns a DataFrame.  Jobs that keep tables write them under the session's
shared work folder unless the caller names an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelens.operators import claims, fetchlog, keywords, submissions as subs
from lurelens.operators.batches import BatchTable
from lurelens.session import scratch_path
from lurelens.sources import tables
from lurelens.sources.results import FORMATS, read_results, write_results as write_folder
from lurelens.plans.corpus import training_rows


def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.url_submissions(spark, tables_dir)


def _fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.page_fetches(spark, tables_dir)


# -- fetch log ---------------------------------------------------------------

def status_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct fetch: status code and the body only when the status is 200."""
    return fetchlog.status_gate(_fetches(spark, tables_dir))


def text_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct fetch: 'ok' when its accepted body has visible text, else 'failed'."""
    return fetchlog.text_gate(_fetches(spark, tables_dir))


def decode_page_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct fetch with a body: detected charset and decoded HTML."""
    return fetchlog.decode_page_body(_fetches(spark, tables_dir))


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct fetch with a body: its visible text."""
    return fetchlog.html_to_text(_fetches(spark, tables_dir))


def latest_fetch_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched URL: latest attempt, attempts and successful responses."""
    return fetchlog.latest_fetch_per_url(_fetches(spark, tables_dir))


def fetch_health_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: attempts split into ok, HTTP errors, transport errors and empty pages."""
    return fetchlog.fetch_health_by_host(_fetches(spark, tables_dir))


def page_keyword_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct status-200 fetch: keyword scores, word count and capitals ratio."""
    return keywords.page_keyword_scores(_fetches(spark, tables_dir))


def ok_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(url, fetch_id, text) of every fetched URL whose latest page has text."""
    return fetchlog.ok_pages(_fetches(spark, tables_dir))


def keyword_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current ok page: the lexicon entries it contains, by category."""
    pages = ok_pages(spark, tables_dir)
    return keywords.keyword_matches(pages).select("url", "urgency_terms", "scarcity_terms",
                                                  "social_proof_terms")


def keyword_scores_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: current ok pages using each kind of language, and mean scores."""
    return keywords.keyword_scores_by_host(ok_pages(spark, tables_dir))


def lexicon_entry_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lexicon entry: training texts and current ok pages containing it."""
    return keywords.lexicon_entry_hits(training_rows(spark, tables_dir), ok_pages(spark, tables_dir))


# -- submissions ---------------------------------------------------------------

def validate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct submitted URL string: normalised URL or refusal reason."""
    return subs.validate_urls(_subs(spark, tables_dir))


def ingest_submissions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean submissions table and the quarantine of refused
    requests (with raw URL and reason); return all requests once each."""
    out = out_dir or scratch_path(spark, "submissions")
    ingested = subs.ingest_submissions(_subs(spark, tables_dir))
    ingested.write.parquet(f"{out}/all")
    written = spark.read.parquet(f"{out}/all")
    written.filter(F.col("reason").isNotNull()) \
        .select("submission_id", "raw_url", "submitted_at", "received_at", "channel", "reason") \
        .write.parquet(f"{out}/quarantine")
    written.filter(F.col("reason").isNull()).drop("raw_url", "reason") \
        .write.parquet(f"{out}/clean")
    return written.select("submission_id", "url", "submitted_at", "received_at", "channel", "reason")


def submission_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and day, how long submissions take to reach the queue."""
    return subs.submission_latency(_subs(spark, tables_dir))


def top_submitted_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most requested valid URLs with their first and last request times."""
    return subs.top_submitted_urls(_subs(spark, tables_dir))


def urls_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid submitted URLs never fetched, with host and request counts."""
    return subs.urls_to_fetch(_subs(spark, tables_dir), _fetches(spark, tables_dir))


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct valid submitted URL: its latest logged response, or 'not_fetched'."""
    return subs.fetch_pages(_subs(spark, tables_dir), _fetches(spark, tables_dir))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct valid submitted URL: its page text, or a failure."""
    return subs.extract_pages(_subs(spark, tables_dir), _fetches(spark, tables_dir))


def submissions_with_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submission once, with the outcome of its URL."""
    ingested = subs.ingest_submissions(_subs(spark, tables_dir))
    return subs.submissions_with_results(ingested, extract_pages(spark, tables_dir))


# -- result folders and snapshots -------------------------------------------

RESULT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


def write_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-URL extraction results as Parquet, JSON lines and CSV
    folders (replacing earlier contents) and read each back:
    format, url, status, status_code, text."""
    out = out_dir or scratch_path(spark, "results")
    results = extract_pages(spark, tables_dir).select(*RESULT_SCHEMA.fieldNames())
    # Computed once (into a folder of this run), then written three times.
    staged = scratch_path(spark, "staged-results")
    results.write.parquet(staged)
    staged_df = spark.read.parquet(staged)
    back = None
    for fmt in FORMATS:
        path = f"{out}/{fmt}"
        write_folder(staged_df, path, fmt, mode="overwrite")
        part = read_results(spark, path, fmt, RESULT_SCHEMA).select(F.lit(fmt).alias("format"), "*")
        back = part if back is None else back.unionByName(part)
    return back


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def page_snapshot(spark: SparkSession, path: str) -> BatchTable:
    """The current-page table (the newest fetch of each URL) stored at ``path``."""
    return BatchTable(spark, path, SNAPSHOT_SCHEMA, fetchlog.LATEST_ORDER)


def apply_fetch_batch(snapshot: BatchTable, batch: DataFrame, name: str | None = None) -> None:
    """Merge a batch of fetch-log rows into the snapshot; older or repeated rows change
    nothing."""
    snapshot.add(fetchlog.latest_fetches(batch.select(*SNAPSHOT_SCHEMA.fieldNames())), name)


def standing_pressure_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page and urgency or scarcity entry: on how many of the days the page was seen
    it showed the entry."""
    return keywords.standing_claims(_fetches(spark, tables_dir))


def shared_claim_wordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pressure claims that the current pages of several shops word alike."""
    return claims.shared_wordings(_fetches(spark, tables_dir))


def track_counter_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page and claim with a number in it: how often the number rose and fell from
    fetch to fetch, which exposes countdowns that restart."""
    return claims.counter_changes(claims.counter_readings(_fetches(spark, tables_dir)))
