"""Matching requests with fetches while both feeds arrive.

Each micro-batch adds its events to a kept table and looks up, for the URLs it
touches, the matches in which one of its own events takes part.  A match can only be
replaced by one with an earlier fetch, so the result is the earliest match per request
over all batches.  Late rows on either side therefore count in full, the order of
arrival is free, and a batch that is applied again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lurelens.functions.urls import fetchable_url, normalize_url
from lurelens.operators import fetchlog, waits
from lurelens.operators.batches import write_once, written_batches
from lurelens.streaming.jobs import _batch_name, _trigger

MATCHES = ("submission_id long, url string, submitted_at timestamp, fetched_at timestamp, fetch_id long, status string")


def start_match_fetches(submissions: DataFrame, fetches: DataFrame, table_path: str, checkpoint_path: str,
                        available_now: bool = False, processing_time: str | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Keep, under ``table_path``, which fetch answered each request first.

    ``submissions`` and ``fetches`` are streams of raw submissions and of the fetch log.
    Pages are parsed once, when they arrive; only their status is kept.
    """
    requests = (submissions.select("submission_id", "url", "submitted_at").filter(fetchable_url("url"))
                .withColumn("url", normalize_url("url")))
    read = fetchlog.with_page_text(fetches.select("fetch_id", "url", "fetched_at", "status_code", "body"))
    events = waits.request_events(requests).unionByName(waits.fetch_events(read))

    def match(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, _batch_name(batch, batch_id)
        write_once(batch, f"{table_path}/events", own)
        new = spark.read.schema(waits.EVENTS).parquet(written_batches(spark, f"{table_path}/events", own)[0])
        kept = written_batches(spark, f"{table_path}/events")
        old = [folder for folder in kept if f"/batch={own}-" not in folder]
        known = new.withColumn("fresh", F.lit(True))
        if old:
            touched = spark.read.schema(waits.EVENTS).parquet(*old).join(new.select("url").distinct(), "url", "left_semi")
            known = known.unionByName(touched.withColumn("fresh", F.lit(False)))
        found = waits.first_fetch_after(known).filter(F.col("fresh") | F.col("answer.fresh"))
        write_once(found.select("submission_id", "url", "submitted_at", "fetched_at", "fetch_id", "status"),
                    f"{table_path}/matches", own)

    writer = events.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(match)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def read_matches(spark: SparkSession, table_path: str) -> DataFrame:
    """``submission_id, url, fetch_id, status, wait_seconds`` of every answered request."""
    folders = written_batches(spark, f"{table_path}/matches")
    rows = spark.read.schema(MATCHES).parquet(*folders) if folders else spark.createDataFrame([], MATCHES)
    return waits.best_matches(rows)
