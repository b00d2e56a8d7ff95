"""Fetching pages over HTTP as a Spark job.

Each distinct fetchable URL is requested once, inside ``mapInPandas`` tasks,
through a *transport*: a function ``(url, timeout, max_bytes) -> Response``.
The default transport uses the standard library with a timeout and asks only
hosts whose addresses are all public, also after redirects; tests and offline
runs inject their own.
A URL that fails yields a row with ``error`` set instead of failing the job.

Fetching has side effects and task retries repeat requests, so write the
fetched table once and run every later step from that table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelens.functions import http as _http
from lurelens.functions.http import FetchError, Resolver, Response, Transport, failure_text, fetch_public, public_transport, resolve_host
from lurelens.functions.urls import fetchable_url, normalize_url, url_host

cloudpickle.register_pickle_by_value(_http)

FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

ANSWERS = "url string, status_code int, body binary, error string"

__all__ = ["ANSWERS", "FETCHED", "FetchError", "Response", "Transport", "fetch_urls", "fetch_with", "public_transport"]


def fetch_urls(urls: DataFrame, url_col: str = "url", transport: Transport | None = None,
               timeout: float = 10.0, max_bytes: int | None = None,
               partitions: int | None = None, tasks_per_host: int = 4) -> DataFrame:
    """Fetch every distinct fetchable URL of ``urls`` once.

    URLs are normalised and refused ones (private hosts, bad schemes or
    ports) are never requested.  Rows are spread by host with at most
    ``tasks_per_host`` tasks per host, which bounds the load on any one shop
    while a very large host is still split.  Output columns: url, final_url,
    fetched_at, status_code, content_type, body, error, elapsed_ms.  With
    ``max_bytes`` a longer page becomes a row with the error ``size_limit``.
    """
    send = transport or public_transport
    spark = urls.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    wanted = (urls.select(F.col(url_col).alias("url")).filter(fetchable_url("url"))
              .select(normalize_url("url").alias("url")).distinct())
    spread_key = F.pmod(F.xxhash64("url"), F.lit(tasks_per_host))
    placed = wanted.repartition(n, url_host("url"), spread_key)
    return placed.mapInPandas(_http.fetch_batches(send, timeout, max_bytes), FETCHED)


def fetch_with(urls: DataFrame, send: Callable[[str, str, dict], Response], resolve: Resolver = resolve_host,
               together: int = 50) -> DataFrame:
    """Fetch every row's ``url`` through the caller's ``send`` and ``resolve``:
    ``url, status_code, body, error``.

    ``send(url, address, row)`` makes one request, without following redirects;
    ``row`` holds all columns of ``urls``, such as a proxy to use or a recorded answer.
    The host is checked before every request, redirects included, and one that has a
    private address is never asked (``private_host``).  A failure becomes a row.
    """
    answers = pa.schema([("url", pa.string()), ("status_code", pa.int32()), ("body", pa.binary()), ("error", pa.string())])

    def answer(row: dict) -> dict:
        out = {"url": row["url"], "status_code": None, "body": None, "error": None}
        try:
            reply = fetch_public(row["url"], lambda url, address: send(url, address, row), resolve)
            return out | {"status_code": reply.status_code, "body": reply.body}
        except Exception as err:  # whatever the caller's functions raise
            return out | {"error": failure_text(err)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, together):  # bounds the bodies held at once
                yield pa.RecordBatch.from_pylist([answer(r) for r in batch.slice(start, together).to_pylist()], answers)
    return urls.mapInArrow(run, ANSWERS)
