"""Steps over a log of HTTP fetches (fetch_id, url, fetched_at, status_code,
content_type, body, error, elapsed_ms, ...).

Repeated log rows share a fetch_id and are identical.  Jobs with a small result
per fetch parse pages where they are read and deduplicate that result.
The latest fetch of every URL is chosen from ids and times.  Its row is then looked up
by fetch_id, so a URL fetched very often (a hot flash-sale page) never piles up in one
task, and Spark can filter the other bodies out before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.pages import decoded_page, page_text
from lurelens.functions.urls import url_host

LATEST_ORDER = ("fetched_at", "fetch_id")


def ok_status(text: Column | str) -> Column:
    """'ok' when the page text has at least one character, else 'failed'."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.isNotNull() & (F.length(t) > 0), F.lit("ok")).otherwise(F.lit("failed"))


def accepted_body(status_code: str = "status_code", body: str = "body") -> Column:
    """The body when the response status is 200, else NULL."""
    return F.when(F.col(status_code) == 200, F.col(body))


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id (repeated log rows are identical)."""
    return fetches.dropDuplicates(["fetch_id"])


def distinct_bodies(fetches: DataFrame, *columns: str) -> DataFrame:
    """fetch_id, the given columns and the body, one row per fetch_id."""
    return distinct_fetches(fetches.select("fetch_id", *columns, "body"))


def status_gate(fetches: DataFrame) -> DataFrame:
    """(fetch_id, status_code, body) with body kept only for status 200."""
    return distinct_bodies(fetches, "status_code").select("fetch_id", "status_code", accepted_body().alias("body"))


def with_page_text(df: DataFrame, out_col: str = "text") -> DataFrame:
    """Add the visible text of accepted (status 200) bodies and the status.

    Parsing is the costliest step of every page job and runs in the input's
    partitions: give it a table read in many splits (``tables.page_fetches``
    spreads a small one) or the output of a shuffle.
    """
    return (df.withColumn(out_col, page_text(accepted_body()))
            .withColumn("status", ok_status(out_col)))


def text_gate(fetches: DataFrame) -> DataFrame:
    """(fetch_id, status): 'ok' when the accepted body has visible text.

    Pages are parsed where they are read and only the small result is
    deduplicated, so page bodies are never shuffled.
    """
    rows = fetches.select("fetch_id", "status_code", "body")
    return distinct_fetches(with_page_text(rows).select("fetch_id", "status"))


def decode_page_body(fetches: DataFrame) -> DataFrame:
    """(fetch_id, charset, html) for every fetch with a body."""
    rows = distinct_bodies(fetches).filter(F.col("body").isNotNull())
    return rows.select("fetch_id", decoded_page("body").alias("d")).select("fetch_id", "d.charset", "d.html")


def html_to_text(fetches: DataFrame) -> DataFrame:
    """(fetch_id, text) for every fetch with a body, whatever its status."""
    rows = distinct_bodies(fetches).filter(F.col("body").isNotNull())
    return rows.select("fetch_id", page_text("body").alias("text"))


def ok_fetches(fetches: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """fetch_id, the given columns and the text of every fetch whose page has text.

    Repeated log rows are still there: compute what is wanted of the texts first,
    then apply ``distinct_fetches`` to that, so texts are not shuffled."""
    rows = fetches.select("fetch_id", *columns, "status_code", "body")
    return with_page_text(rows).filter(F.col("status") == "ok").select("fetch_id", *columns, "text")


def latest_fetches(fetches: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The latest fetch of every URL (greatest fetched_at, then fetch_id)."""
    cols = [c for c in (columns or fetches.columns) if c != "url"]
    latest = fetches.groupBy("url").agg(F.max(F.struct(*LATEST_ORDER)).alias("latest")).select("latest.fetch_id")
    rows = fetches.select("url", *dict.fromkeys([*cols, "fetch_id"])).join(latest, "fetch_id", "left_semi")
    return distinct_fetches(rows).select("url", *cols)


def latest_fetch_per_url(fetches: DataFrame) -> DataFrame:
    """Per URL: its latest attempt, and how many attempts and successful
    (status 200, non-empty body) responses it had."""
    per_fetch = distinct_fetches(fetches.select(
        "fetch_id", "url", "fetched_at", "status_code", "error",
        ((F.col("status_code") == 200) & (F.length("body") > 0)).alias("_ok")))
    latest = F.max_by(F.struct("fetch_id", "fetched_at", "status_code", "error"),
                      F.struct(*LATEST_ORDER))
    return (per_fetch.groupBy("url")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("attempts"),
                 F.sum(F.coalesce(F.col("_ok").cast("long"), F.lit(0))).alias("ok_attempts"))
            .select("url", "_l.fetch_id", "_l.fetched_at", "_l.status_code", "_l.error",
                    "attempts", "ok_attempts"))


def current_pages(fetches: DataFrame) -> DataFrame:
    """Every URL's latest fetch with its page text and status:
    url, fetch_id, fetched_at, status_code, status, text."""
    latest = latest_fetches(fetches, ("fetch_id", "fetched_at", "status_code", "body"))
    return with_page_text(latest).select("url", "fetch_id", "fetched_at", "status_code",
                                         "status", "text")


def ok_pages(fetches: DataFrame) -> DataFrame:
    """(url, fetch_id, text) of every URL whose latest fetch has text."""
    return current_pages(fetches).filter(F.col("status") == "ok").select("url", "fetch_id", "text")


def fetch_health_by_host(fetches: DataFrame) -> DataFrame:
    """Per host: attempts, ok, HTTP errors, transport errors, empty pages and
    mean response time.  The four outcome counts add up to attempts."""
    rows = fetches.select("fetch_id", "url", "status_code", "body", "elapsed_ms")
    outcome = distinct_fetches(with_page_text(rows).select(
        "fetch_id", url_host("url").alias("host"), "status_code", "status", "elapsed_ms"))
    code = F.col("status_code")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return outcome.groupBy("host").agg(
        F.count(F.lit(1)).alias("attempts"),
        count_if(F.col("status") == "ok").alias("ok"),
        count_if(code.isNotNull() & (code != 200)).alias("http_errors"),
        count_if(code.isNull()).alias("transport_errors"),
        count_if((code == 200) & (F.col("status") == "failed")).alias("empty_pages"),
        F.avg("elapsed_ms").cast("double").alias("avg_elapsed_ms"))
