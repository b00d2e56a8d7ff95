"""Pressure claims: text nodes of fetched pages that contain a lexicon entry.

A claim's wording is the node in lower case, with ``#`` for every run of digits and
one space for every run of white space, so "Only 3 left" and "ONLY 12 left" are worded
alike.  Its value is the list of its numbers.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.functions.lexicons import entries
from lurelens.functions.pages import page_passages
from lurelens.functions.text import SPACE_PATTERN
from lurelens.functions.urls import url_host
from lurelens.operators import fetchlog
from lurelens.session import work_dir

_HOUR_MICROS = 3_600_000_000


def with_passages(fetches: DataFrame) -> DataFrame:
    """Add ``passages``, the text nodes of accepted (status 200) bodies."""
    return fetches.withColumn("passages", page_passages(fetchlog.accepted_body()))


def current_passages(fetches: DataFrame) -> DataFrame:
    """``url, position, text`` of every text node of every URL's latest fetch, numbered
    from 1 in page order."""
    latest = with_passages(fetchlog.latest_fetches(fetches, ("status_code", "body")))
    return (latest.select("url", F.posexplode("passages").alias("at", "text"))
            .select("url", (F.col("at") + 1).cast("int").alias("position"), "text"))


def is_claim(text: Column, lexicon_name: str = "default") -> Column:
    """Whether a text contains an entry of any category, in any case."""
    terms = sorted({term.lower() for *_, term in entries(lexicon_name)})
    return reduce(or_, [F.lower(text).contains(term) for term in terms])


def wording(text: Column) -> Column:
    """The text in lower case, without its numbers and line breaks."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "#"), SPACE_PATTERN, " ")


def numbers(text: Column) -> Column:
    """The whole numbers in a text, of any length, in a form that sorts like them."""
    def sortable(digits: Column) -> Column:
        bare = F.regexp_replace(digits, "^0+", "")
        return F.struct(F.length(bare).alias("digits"), bare.alias("number"))
    return F.transform(F.regexp_extract_all(text, F.lit("[0-9]+"), 0), sortable)


def shared_wordings(fetches: DataFrame, min_hosts: int = 2, lexicon_name: str = "default") -> DataFrame:
    """Wordings of claims found on current pages of at least ``min_hosts`` hosts:
    wording, hosts, pages."""
    latest = with_passages(fetchlog.latest_fetches(fetches, ("status_code", "body")))
    claims = F.filter("passages", lambda text: is_claim(text, lexicon_name))
    # There is one row per URL, so a wording counts once per page without a shuffle.
    found = latest.select(url_host("url").alias("host"), F.explode(F.array_distinct(F.transform(claims, wording))).alias("wording"))
    per_host = found.groupBy("wording", "host").agg(F.count("*").alias("pages"))
    return (per_host.groupBy("wording").agg(F.count("*").alias("hosts"), F.sum("pages").alias("pages"))
            .filter(F.col("hosts") >= min_hosts))


def counter_readings(fetches: DataFrame, lexicon_name: str = "default") -> DataFrame:
    """``url, wording, fetched_at, fetch_id, value`` of every claim with a number in every
    fetch, unless the fetch shows several values in one wording."""
    claims = F.filter("passages", lambda text: text.rlike("[0-9]") & is_claim(text, lexicon_name))
    rows = with_passages(fetches.select("fetch_id", "url", "fetched_at", "status_code", "body"))
    shown = rows.select("url", "fetched_at", "fetch_id", F.inline(F.transform(
        claims, lambda text: F.struct(wording(text).alias("wording"), numbers(text).alias("value")))))
    return (shown.groupBy("url", "wording", "fetched_at", "fetch_id")
            .agg(F.min("value").alias("value"), F.max("value").alias("greatest"))
            .filter("value = greatest").drop("greatest"))


def counter_changes(readings: DataFrame) -> DataFrame:
    """How the value of each wording moved from fetch to fetch of its page: url, wording,
    readings, distinct_values, rises, falls.  Single readings are left out.

    Readings are compared within an hour first and then from hour to hour, so a page
    fetched very often never lies in one task.
    """
    claim = ["url", "wording"]
    work_dir(readings.sparkSession)  # makes sure a checkpoint folder is set
    readings = readings.checkpoint()  # pages are parsed once for both uses
    hour = F.floor(F.unix_micros("fetched_at") / F.lit(_HOUR_MICROS))
    when = F.struct("fetched_at", "fetch_id")

    def moves(new: str, old: Column) -> dict[str, Column]:
        return {"rise": F.coalesce((F.col(new) > old).cast("long"), F.lit(0)),
                "fall": F.coalesce((F.col(new) < old).cast("long"), F.lit(0))}

    within = Window.partitionBy(*claim, "hour").orderBy("fetched_at", "fetch_id")
    hours = (readings.withColumn("hour", hour).withColumns(moves("value", F.lag("value").over(within)))
             .groupBy(*claim, "hour").agg(
                 F.count("*").alias("readings"), F.sum("rise").alias("rises"), F.sum("fall").alias("falls"),
                 F.min_by("value", when).alias("first"), F.max_by("value", when).alias("last")))
    between = Window.partitionBy(*claim).orderBy("hour")
    changes = (hours.withColumns(moves("first", F.lag("last").over(between))).groupBy(*claim).agg(
        F.sum("readings").alias("readings"), F.sum(F.col("rises") + F.col("rise")).alias("rises"),
        F.sum(F.col("falls") + F.col("fall")).alias("falls")).filter("readings > 1"))
    values = readings.groupBy(*claim, "value").agg(F.lit(1)).groupBy(*claim).agg(F.count("*").alias("distinct_values"))
    return changes.join(values, claim).select(*claim, "readings", "distinct_values", "rises", "falls")
