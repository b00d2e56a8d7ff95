"""Which fetch answered a request, and how long the requester waited.

A request is answered by the first fetch of its URL made at or after it.  Requests
and fetches of a URL are sorted by time within an hour only, so a URL with very many
of both never lies in one task; a request without a fetch in its own hour takes the
first one of the next hour that has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENTS = "url string, at timestamp, submission_id long, fetch_id long, status string"
_HOUR_MICROS = 3_600_000_000


def request_events(requests: DataFrame) -> DataFrame:
    """Requests (submission_id, url, submitted_at) as events."""
    return requests.select("url", F.col("submitted_at").alias("at"), "submission_id",
                           F.lit(None).cast("long").alias("fetch_id"), F.lit(None).cast("string").alias("status"))


def fetch_events(fetches: DataFrame) -> DataFrame:
    """Fetches (fetch_id, url, fetched_at, status) as events."""
    return fetches.select("url", F.col("fetched_at").alias("at"), F.lit(None).cast("long").alias("submission_id"),
                          "fetch_id", "status")


def first_fetch_after(events: DataFrame) -> DataFrame:
    """``submission_id, url, submitted_at, fetched_at, fetch_id, status`` of every
    request with a fetch of its URL at or after it; of fetches at one time the smallest
    id counts.  Repeated events give repeated rows.  Other columns of the request's
    event are kept, those of the fetch's lie in ``answer``."""
    fetch = F.when(F.col("fetch_id").isNotNull(), F.struct(
        F.col("at").alias("fetched_at"), *[c for c in events.columns if c not in ("at", "url", "submission_id")]))
    rows = events.select("*", fetch.alias("fetch"), F.floor(F.unix_micros("at") / F.lit(_HOUR_MICROS)).alias("hour"))
    # Running minima from late to early; rows of one time count together.
    within = Window.partitionBy("url", "hour").orderBy(F.desc("at"))
    later_hours = Window.partitionBy("url").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("url", "hour").agg(F.min("fetch").alias("first"))
             .select("url", "hour", F.min("first").over(later_hours).alias("next")))
    asked = rows.withColumn("own", F.min("fetch").over(within)).filter("submission_id IS NOT NULL")
    return (asked.join(hours, ["url", "hour"]).withColumn("answer", F.coalesce("own", "next"))
            .filter("answer IS NOT NULL").drop("fetch", "hour", "own", "next", "fetch_id", "status")
            .withColumnRenamed("at", "submitted_at")
            .select("*", "answer.fetched_at", "answer.fetch_id", "answer.status"))


def best_matches(matches: DataFrame) -> DataFrame:
    """One row per request: of several matches, found while fetches were still missing,
    the earliest fetch is right."""
    best = F.min(F.struct("fetched_at", "fetch_id", "status", "url", "submitted_at"))
    wait = (F.unix_micros("m.fetched_at") - F.unix_micros("m.submitted_at")) / F.lit(1e6)
    return (matches.groupBy("submission_id").agg(best.alias("m"))
            .select("submission_id", "m.url", "m.fetch_id", "m.status", wait.alias("wait_seconds")))
