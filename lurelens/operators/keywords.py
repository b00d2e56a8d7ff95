"""Keyword reports over texts and fetched pages."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.functions.lexicons import entries, lexicon
from lurelens.functions.text import caps_ratio, keyword_hits, keyword_score, tokenize, word_count
from lurelens.functions.urls import url_host
from lurelens.operators import fetchlog

SCORE_COLUMNS = ("urgency_score", "scarcity_score", "social_proof_score", "text_length", "caps_ratio")


def keyword_scores(df: DataFrame, text_col: str = "text", lexicon_name: str = "default") -> DataFrame:
    """Add the three keyword scores, word count and capitals ratio."""
    lex = lexicon(lexicon_name)
    return df.withColumns({
        "urgency_score": keyword_score(text_col, lex["urgency"]),
        "scarcity_score": keyword_score(text_col, lex["scarcity"]),
        "social_proof_score": keyword_score(text_col, lex["social_proof"]),
        "text_length": word_count(text_col),
        "caps_ratio": caps_ratio(text_col),
    })


def page_keyword_scores(fetches: DataFrame) -> DataFrame:
    """Per distinct status-200 fetch with a body: fetch_id, url and the five
    keyword and style scores of its visible text."""
    accepted = fetches.filter((F.col("status_code") == 200) & F.col("body").isNotNull())
    pages = fetchlog.with_page_text(accepted.select("fetch_id", "url", "status_code", "body"))
    return fetchlog.distinct_fetches(keyword_scores(pages).select("fetch_id", "url", *SCORE_COLUMNS))


def keyword_matches(pages: DataFrame, text_col: str = "text", lexicon_name: str = "default") -> DataFrame:
    """Add, per category, the lexicon entries the text contains."""
    lex = lexicon(lexicon_name)
    return pages.withColumns({
        "urgency_terms": keyword_hits(text_col, lex["urgency"]),
        "scarcity_terms": keyword_hits(text_col, lex["scarcity"]),
        "social_proof_terms": keyword_hits(text_col, lex["social_proof"]),
    })


def keyword_scores_by_host(pages: DataFrame) -> DataFrame:
    """Per host of (url, text) pages: pages, pages scoring above zero in each
    category, and mean scores."""
    scored = keyword_scores(pages).withColumn("host", url_host("url"))

    def positive(c: str):
        return F.sum(F.when(F.col(c) > 0, 1).otherwise(0)).cast("long")

    return scored.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        positive("urgency_score").alias("urgency_pages"),
        positive("scarcity_score").alias("scarcity_pages"),
        positive("social_proof_score").alias("social_proof_pages"),
        F.avg("urgency_score").cast("double").alias("avg_urgency"),
        F.avg("scarcity_score").cast("double").alias("avg_scarcity"),
        F.avg("social_proof_score").cast("double").alias("avg_social_proof"))


def entry_counts(df: DataFrame, text_col: str = "text", lexicon_name: str = "default",
                 out_col: str = "rows") -> DataFrame:
    """(category, position, term, rows containing the entry) in one pass.

    One global aggregation of 0/1 flags per entry: each partition combines
    its rows before anything is shuffled.
    """
    items = entries(lexicon_name)
    lowered = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    sums = [F.sum(lowered.contains(term.lower()).cast("long")).alias(f"e{i}")
            for i, (_, _, term) in enumerate(items)]
    totals = df.agg(*sums)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(cat).alias("category"), F.lit(pos).alias("position"), F.lit(term).alias("term"),
                 F.coalesce(F.col(f"e{i}"), F.lit(0)).cast("long").alias(out_col))
        for i, (cat, pos, term) in enumerate(items)]))
    return totals.select(stacked.alias("e")).select("e.*")


def lexicon_entry_hits(training_rows: DataFrame, pages: DataFrame,
                       lexicon_name: str = "default") -> DataFrame:
    """Per lexicon entry: training texts and pages that contain it."""
    docs = entry_counts(training_rows, lexicon_name=lexicon_name, out_col="documents")
    hits = entry_counts(pages, lexicon_name=lexicon_name, out_col="pages").drop("term")
    return docs.join(hits, ["category", "position"]).select(
        "category", F.col("position").cast("int"), "term", "documents", "pages")


def suggest_terms(training_rows: DataFrame, text_col: str = "text", label_col: str = "label_index",
                  lexicon_name: str = "default") -> DataFrame:
    """Words and pairs of neighbouring words that are relatively more frequent in texts
    of class 1 and contain no lexicon entry: term, positive_docs, negative_docs, lift.

    Terms count once per row and must occur in two rows.  Those that an entry catches
    are dropped before anything is shuffled.
    """
    positive = (F.col(label_col) == 1).cast("long")
    # Two numbers.
    sizes = training_rows.agg(F.coalesce(F.sum(positive), F.lit(0)).alias("p"), F.count("*").alias("n")).first()
    p, n = sizes.p, sizes.n - sizes.p
    rest = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("tokens", F.lit(1), rest), F.slice("tokens", F.lit(2), rest),
                       lambda a, b: F.concat_ws(" ", a, b))
    terms = (training_rows.select(tokenize(text_col).alias("tokens"), positive.alias("positive"))
             .select("positive", F.explode(F.array_distinct(F.concat("tokens", pairs))).alias("term")))
    caught = reduce(or_, [F.col("term").contains(e) for e in sorted({t.lower() for *_, t in entries(lexicon_name)})])
    found = terms.filter(~caught).groupBy("term").agg(F.sum("positive").alias("positive_docs"),
                                                      F.sum(1 - F.col("positive")).alias("negative_docs"))
    lift = ((F.col("positive_docs") + 1) / F.lit(p + 2)) / ((F.col("negative_docs") + 1) / F.lit(n + 2))
    return (found.filter("positive_docs + negative_docs >= 2")
            .filter(F.col("positive_docs") * F.lit(n) > F.col("negative_docs") * F.lit(p)).withColumn("lift", lift))


def standing_claims(fetches: DataFrame, categories: tuple[str, ...] = ("urgency", "scarcity"),
                    lexicon_name: str = "default") -> DataFrame:
    """On how many of the days a page was seen it showed each lexicon entry: url,
    category, term, days_shown, days_seen, first_day, last_day.

    Every fetch with page text counts, on the UTC day it was made.
    """
    lex = lexicon(lexicon_name)
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))

    def hits(category: str):
        return F.transform(keyword_hits("text", dict.fromkeys(lex[category])),
                           lambda term: F.struct(F.lit(category).alias("category"), term.alias("term")))

    none = F.lit(None).cast("string")
    shown = F.concat(*map(hits, categories), F.array(F.struct(none.alias("category"), none.alias("term"))))
    # One row per page, day and entry; the row without an entry says that the page was seen.
    days = (fetchlog.ok_fetches(fetches, ("url", "fetched_at")).select("url", day.alias("day"), F.explode(shown).alias("e"))
            .select("url", "day", "e.*").distinct())
    seen = days.filter("term IS NULL").groupBy("url").agg(F.count("*").alias("days_seen"))
    return (days.filter("term IS NOT NULL").groupBy("url", "category", "term")
            .agg(F.count("*").alias("days_shown"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .join(seen, "url").select("url", "category", "term", "days_shown", "days_seen", "first_day", "last_day"))
