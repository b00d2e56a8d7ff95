"""Restartable Structured Streaming jobs.

Every job reads Parquet files as they land in a folder, with a declared
schema, and keeps its progress in a checkpoint folder, so stopping and
restarting it neither loses nor repeats rows:

* append jobs write through Spark's file sink, which commits each
  micro-batch exactly once;
* table-maintaining jobs use ``foreachBatch`` and make every batch's write
  idempotent (a batch replayed after a failure rewrites the same output).

Repeated log rows are removed with ``dropDuplicates`` on their id.  No
watermark is set, because late rows must be answered like any other; the
deduplication state therefore grows with the number of distinct ids, and
large deployments should run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lurelens.functions.urls import check_urls, fetchable_url, normalize_url
from lurelens.operators import fetchlog, keywords
from lurelens.operators.detector import score_texts
from lurelens.operators.batches import BatchTable, write_once, written_batches
from lurelens.sources.tables import PAGE_FETCHES, URL_SUBMISSIONS


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files landing under ``path`` (globs allowed)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_fetch_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of fetch-log files (declared schema)."""
    return read_stream(spark, path, PAGE_FETCHES, max_files_per_trigger)


def read_submission_stream(spark: SparkSession, path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of submission files (declared schema)."""
    return read_stream(spark, path, URL_SUBMISSIONS, max_files_per_trigger)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def _append(df: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool,
            processing_time: str | None, name: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def _batch_name(batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch across checkpoints, which all count from 0: by the
    id that Spark keeps in the checkpoint, and the number."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{(query or 'query').replace('-', '')}.{batch_id}"


def _pass_over(batch: DataFrame) -> None:
    """Read a batch whose output is already committed: Spark commits the state
    of a replayed batch only when its rows are consumed."""
    batch.write.format("noop").mode("overwrite").save()


def extract_pages_stream(fetches: DataFrame) -> DataFrame:
    """One row per distinct fetch: fetch_id, url, fetched_at, status, text."""
    once = fetches.select("fetch_id", "url", "fetched_at", "status_code", "body") \
        .dropDuplicates(["fetch_id"])
    return fetchlog.with_page_text(once).select(
        "fetch_id", "url", "fetched_at", "status", F.when(F.col("status") == "ok", F.col("text")).alias("text"))


def start_extract_pages(fetches: DataFrame, sink_path: str, checkpoint_path: str,
                        available_now: bool = False, processing_time: str | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Append the page text of every new fetch to ``sink_path``."""
    return _append(extract_pages_stream(fetches), sink_path, checkpoint_path, available_now,
                   processing_time, name)


def text_features_stream(fetches: DataFrame) -> DataFrame:
    """Keyword and style scores of every new status-200 fetch with a body."""
    accepted = fetches.filter((F.col("status_code") == 200) & F.col("body").isNotNull()) \
        .select("fetch_id", "url", "status_code", "body").dropDuplicates(["fetch_id"])
    pages = fetchlog.with_page_text(accepted)
    return keywords.keyword_scores(pages).select("fetch_id", "url", *keywords.SCORE_COLUMNS)


def start_text_features(fetches: DataFrame, sink_path: str, checkpoint_path: str,
                        available_now: bool = False, processing_time: str | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Append the keyword and style scores of every new status-200 fetch."""
    return _append(text_features_stream(fetches), sink_path, checkpoint_path, available_now,
                   processing_time, name)


DISTINCT_URLS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("first_submitted_at", T.TimestampType()),
    T.StructField("submissions", T.LongType()),
])


def distinct_urls_stream(submissions: DataFrame) -> DataFrame:
    """Running per-URL first submission time and request count."""
    valid = submissions.select("submission_id", "url", "submitted_at") \
        .filter(fetchable_url("url")).withColumn("url", normalize_url("url")) \
        .dropDuplicates(["submission_id"])
    return valid.groupBy("url").agg(F.min("submitted_at").alias("first_submitted_at"),
                                    F.count(F.lit(1)).alias("submissions"))


def distinct_url_table(spark: SparkSession, path: str) -> BatchTable:
    """The distinct URLs; counts only grow, so the largest is the newest."""
    return BatchTable(spark, path, DISTINCT_URLS_SCHEMA, ["submissions"])


def start_distinct_urls(submissions: DataFrame, table_path: str, checkpoint_path: str,
                        available_now: bool = False, processing_time: str | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Keep the distinct-URL table at ``table_path`` current: each batch adds the URLs
    whose counts it changed."""
    table = distinct_url_table(submissions.sparkSession, table_path)

    def commit(batch: DataFrame, batch_id: int) -> None:
        if not table.add(batch, _batch_name(batch, batch_id)):
            _pass_over(batch)

    writer = (distinct_urls_stream(submissions).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(commit))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


PAGE_VERDICTS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("verdict", T.BooleanType()),
])


def page_verdict_table(spark: SparkSession, path: str) -> BatchTable:
    """The verdict on the newest fetch of each URL."""
    return BatchTable(spark, path, PAGE_VERDICTS_SCHEMA, fetchlog.LATEST_ORDER)


def start_page_verdicts(fetches: DataFrame, detector: PipelineModel, table_path: str,
                        checkpoint_path: str, available_now: bool = False,
                        processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Keep a per-URL verdict table current from a fetch-log stream; the
    newest fetch of each URL wins even when rows arrive late."""
    table = page_verdict_table(fetches.sparkSession, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = fetchlog.current_pages(batch)
        scored = score_texts(detector, latest)
        table.add(scored.withColumn("verdict", F.when(F.col("status") == "ok", F.col("verdict"))),
                  _batch_name(batch, batch_id))

    writer = fetches.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


ANSWERS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("verdict", T.BooleanType()),
    T.StructField("sentiment", T.StringType()),
])


def answer_submissions(batch: DataFrame, page_results: DataFrame) -> DataFrame:
    """submission_id, url, status, verdict, sentiment for one batch of
    submissions, looked up in the per-URL results (url, status, verdict,
    sentiment); refused requests are 'invalid', unknown URLs 'failed'.

    The results table is first cut down to the batch's URLs with a semi join
    (whose small side adaptive execution broadcasts), so a small micro-batch
    never shuffles the whole results table.
    """
    checked = check_urls(batch.select("submission_id", "url"), "url", "url", "reason")
    wanted = checked.filter(F.col("url").isNotNull()).select("url").distinct()
    results = page_results.join(wanted, "url", "left_semi").select(
        "url", F.col("status").alias("_status"), F.col("verdict").alias("_verdict"),
        F.col("sentiment").alias("_sentiment"))
    joined = checked.join(results, "url", "left")
    invalid = F.col("reason").isNotNull()
    return joined.select(
        "submission_id", "url",
        F.when(invalid, F.lit("invalid")).otherwise(F.coalesce("_status", F.lit("failed"))).alias("status"),
        F.when(~invalid, F.col("_verdict")).alias("verdict"),
        F.when(~invalid, F.col("_sentiment")).alias("sentiment"))


def start_analyze_submissions(submissions: DataFrame, page_results: DataFrame | BatchTable,
                              sink_path: str, checkpoint_path: str, available_now: bool = False,
                              processing_time: str | None = None,
                              name: str | None = None) -> StreamingQuery:
    """Answer every new submission once from the per-URL results.

    ``page_results`` is a table (url, status, verdict, sentiment) or a
    table made of batches, which is read anew for every
    micro-batch so answers follow rescoring.  Each micro-batch is written to
    a fresh ``batch=<query>.<n>-<attempt>`` folder; a replayed batch whose answers
    are already committed writes nothing, so nothing is duplicated or deleted.
    """
    once = submissions.select("submission_id", "url").dropDuplicates(["submission_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        own = _batch_name(batch, batch_id)
        if written_batches(batch.sparkSession, sink_path, own):
            return _pass_over(batch)
        results = page_results.read() if isinstance(page_results, BatchTable) else page_results
        batch.persist(StorageLevel.MEMORY_AND_DISK)  # read twice, but deduplicated once
        try:
            write_once(answer_submissions(batch, results), sink_path, own)
        finally:
            batch.unpersist()

    writer = once.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def read_answers(spark: SparkSession, sink_path: str) -> DataFrame:
    """All committed answers written by ``start_analyze_submissions``."""
    committed = written_batches(spark, sink_path)
    if not committed:
        return spark.createDataFrame([], ANSWERS_SCHEMA)
    return spark.read.schema(ANSWERS_SCHEMA).parquet(*committed)
