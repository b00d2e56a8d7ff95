"""Steps over the feed of submitted URLs (submission_id, url, submitted_at,
received_at, channel).

Validation and normalisation are per-row native expressions, so they need
no shuffle however skewed the URLs are.  Counting per URL is an aggregation
with map-side combining, which keeps a single very popular URL cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurelens.operators.metrics import running_totals
from lurelens.functions.urls import check_urls, fetchable_url, normalize_url, url_host
from lurelens.operators import fetchlog


def validate_urls(submissions: DataFrame, url_col: str = "url") -> DataFrame:
    """One row per distinct raw URL string (NULL included): raw_url, url
    (normalised, or NULL when refused) and reason (NULL when accepted)."""
    raw = submissions.select(F.col(url_col).alias("raw_url")).distinct()
    return check_urls(raw, "raw_url", "url", "reason").select("raw_url", "url", "reason")


def with_valid_url(submissions: DataFrame, url_col: str = "url") -> DataFrame:
    """Replace the raw URL by its normalised form and add ``reason``."""
    return check_urls(submissions, url_col, url_col, "reason")


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission_id (repeated deliveries are identical)."""
    return submissions.dropDuplicates(["submission_id"])


def submission_latency(submissions: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Per channel and UTC day of submission: requests, and how many seconds
    they took to reach the queue (``pNN``: the smallest delay that at least NN
    percent do not exceed).

    Equal delays are counted first and ranked over range partitions, so a busy
    channel is never sorted in one task.
    """
    sent, got = F.unix_micros("submitted_at"), F.unix_micros("received_at")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(sent / F.lit(86_400_000_000)).cast("int"))
    counts = (distinct_submissions(submissions).select("channel", day.alias("day"), (got - sent).alias("delay"))
              .groupBy("channel", "day", "delay").agg(F.count("*").alias("n")))
    ranked = running_totals(counts, ["channel", "day"], "delay", ["n"])
    totals = counts.groupBy("channel", "day").agg(F.sum("n").alias("submissions"), F.max("delay").alias("longest"))
    reached = 100 * (F.col("n_before") + F.col("n"))
    return (ranked.join(totals, ["channel", "day"]).groupBy("channel", "day", "submissions", "longest")
            .agg(*[(F.min(F.when(reached >= p * F.col("submissions"), F.col("delay"))) / 1e6).alias(f"p{p}")
                   for p in percents])
            .select("channel", "day", "submissions", *[f"p{p}" for p in percents],
                    (F.col("longest") / 1e6).alias("max_delay")))


def ingest_submissions(submissions: DataFrame) -> DataFrame:
    """Each request once, with its normalised URL and refusal reason.

    Columns: submission_id, url, submitted_at, received_at, channel, reason
    plus raw_url (the URL as sent), which writers keep for the quarantine.
    """
    once = distinct_submissions(submissions).withColumn("raw_url", F.col("url"))
    return with_valid_url(once).select("submission_id", "url", "submitted_at", "received_at",
                                       "channel", "reason", "raw_url")


def valid_submissions(submissions: DataFrame) -> DataFrame:
    """(submission_id, url, submitted_at) of accepted requests; repeated
    deliveries are not yet removed."""
    return (submissions.select("submission_id", "url", "submitted_at")
            .filter(fetchable_url("url"))
            .withColumn("url", normalize_url("url")))


def submitted_url_stats(submissions: DataFrame) -> DataFrame:
    """Per valid URL: distinct submissions, first and last submission time.

    Repeated deliveries are dropped by a first aggregation on
    (url, submission_id), which spreads a hot URL over many tasks; the
    second aggregation then combines per URL on the map side.
    """
    once = (valid_submissions(submissions)
            .groupBy("url", "submission_id")
            .agg(F.min("submitted_at").alias("submitted_at")))
    return once.groupBy("url").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"))


def submitted_urls(submissions: DataFrame) -> DataFrame:
    """The distinct valid normalised URLs."""
    return valid_submissions(submissions).select("url").distinct()


def top_submitted_urls(submissions: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested valid URLs, ties by URL: rank, url, submissions,
    first_submitted_at, last_submitted_at."""
    top = submitted_url_stats(submissions).orderBy(F.desc("submissions"), F.asc("url")).limit(k)
    # At most k rows remain.
    order = Window.orderBy(F.desc("submissions"), F.asc("url"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "url", "submissions",
                      "first_submitted_at", "last_submitted_at")


def urls_to_fetch(submissions: DataFrame, fetches: DataFrame) -> DataFrame:
    """Valid submitted URLs never fetched: url, host, submissions,
    first_submitted_at."""
    fetched = fetches.select("url").distinct()
    stats = submitted_url_stats(submissions).join(fetched, "url", "left_anti")
    return stats.select("url", url_host("url").alias("host"), "submissions", "first_submitted_at")


def fetch_pages(submissions: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every distinct valid submitted URL with its latest logged response:
    url, fetch_id, status_code, body, error ('not_fetched' when absent)."""
    latest = fetchlog.latest_fetches(fetches, ("fetch_id", "status_code", "body", "error"))
    joined = submitted_urls(submissions).join(latest, "url", "left")
    error = F.when(F.col("fetch_id").isNull(), F.lit("not_fetched")).otherwise(F.col("error"))
    return joined.select("url", "fetch_id", "status_code", "body", error.alias("error"))


def extract_pages(submissions: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every distinct valid submitted URL with its page text or a failure:
    url, fetch_id, status_code, status, text.  Only status-200 bodies are
    parsed; every URL yields one row."""
    pages = fetch_pages(submissions, fetches)
    return fetchlog.with_page_text(pages).select("url", "fetch_id", "status_code", "status", "text")


def submissions_with_results(ingested: DataFrame, extracted: DataFrame) -> DataFrame:
    """Every submission with the outcome of its URL: submission_id, url,
    submitted_at, status ('invalid', 'ok' or 'failed') and fetch_id.

    The outcome table has one row per URL; a skewed URL on the submission
    side is split by adaptive execution's skew-join handling.
    """
    outcomes = extracted.select("url", F.col("status").alias("_status"), "fetch_id")
    joined = ingested.join(outcomes, "url", "left")
    status = F.when(F.col("reason").isNotNull() | F.col("url").isNull(), F.lit("invalid")) \
        .otherwise(F.coalesce(F.col("_status"), F.lit("failed")))
    return joined.select("submission_id", "url", "submitted_at", status.alias("status"), "fetch_id")
