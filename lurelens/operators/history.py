"""What a page looked like when something happened to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def last_fetch_before(events: DataFrame, fetches: DataFrame, time_col: str) -> DataFrame:
    """Add ``fetch``, the latest of ``fetches`` (url, fetched_at, fetch_id, ...) of the
    event's URL that was not made after it.  Events without one are left out.

    Of fetches at one time the greatest id counts; repeated fetches change nothing.
    Rows of a URL are sorted within an hour only, so one with very many never lies in one
    task; an event without a fetch in its hour takes the last one of the hours before.
    """
    others = [c for c in fetches.columns if c not in ("url", "fetched_at", "fetch_id")]
    made = fetches.select("url", F.col("fetched_at").alias("at"), F.struct("fetched_at", "fetch_id", *others).alias("fetch"))
    happened = events.select("url", F.col(time_col).alias("at"), F.struct(*events.columns).alias("event"))
    rows = made.unionByName(happened, allowMissingColumns=True).withColumn(
        "hour", F.floor(F.unix_micros("at") / F.lit(_HOUR_MICROS)))
    # Rows of one time count together.
    within = Window.partitionBy("url", "hour").orderBy("at")
    earlier = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("url", "hour").agg(F.max("fetch").alias("last")).select(
        "url", "hour", F.max("last").over(earlier).alias("before"))
    asked = rows.withColumn("own", F.max("fetch").over(within)).filter("event IS NOT NULL")
    return (asked.join(hours, ["url", "hour"]).select("event.*", F.coalesce("own", "before").alias("fetch"))
            .filter("fetch IS NOT NULL"))
