"""License notices in texts, found by MinHash over overlapping windows.

Notices are cut into pieces of a few words, and texts into overlapping windows.  A
window's MinHash values over its two-word shingles, one per band, are joined with
those of the pieces; a pair that meets in a band is kept when the window holds
enough of the piece's shingles.  A document holds a notice when the pieces found
make up enough of it.  The number of bands follows from the least similar pair to
be found.  Everything is DataFrame functions; no Python runs on executors.

SPDX tags name their licenses themselves and are read as they are.

A window that holds enough of a piece lacks few of its shingles, so it has one of
any few more than that.  Only windows with one of these get MinHash values.

Defined results: NULL texts and texts under two words hold no notice; repeated
rows are reported each; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.license_texts import NOTICES
from lurelens.llm.shared import read_table

PIECE = 11  # shingles of a piece at most
_GAP = r"[\\s.,;:!?()\"*]+"
_WORDS = f"filter(split(lower(%s), '{_GAP}'), w -> w != '')"
_SHINGLES = "transform(sequence(%s, %s), i -> xxhash64(words[i], words[i + 1]))"


def bands_needed(similarity: float, miss: float = 1e-4) -> int:
    """Bands of one MinHash value so that pairs this similar meet in none with
    probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - similarity))


def _banded(rows: DataFrame, bands: int) -> DataFrame:
    """One row per band with the smallest hash of ``shingles`` in it."""
    least = f"transform(sequence(1, {bands}), band -> array_min(transform(shingles, x -> xxhash64(x, band))))"
    return rows.select("*", F.posexplode(F.expr(least)).alias("band", "least"))


def spdx_tags(docs: DataFrame) -> DataFrame:
    """``doc_id, license, containment, first_word`` for each license in an SPDX tag."""
    tag = "(?i)spdx-license-identifier:"
    name = r"\(*[A-Za-z0-9][\w.+-]*\)*"
    before = F.expr(_WORDS % "array_join(slice(parts, 1, at), ' spdx ')")
    return (docs.filter(F.lower("text").contains("spdx-license-identifier:"))
            .select(F.col("doc_id").cast("long"), F.split("text", tag).alias("parts"))
            .select("doc_id", "parts", F.posexplode("parts").alias("at", "part")).filter("at > 0")
            .withColumn("names", F.regexp_extract(
                "part", rf"^[ \t]*({name}(?:[ \t]+(?i:and|or|with)[ \t]+{name})*)", 1))
            .withColumn("names", F.regexp_replace("names", r"(?i)\s+with\s+[\w.+-]+", ""))  # an exception, no license
            .select("doc_id", F.size(before).alias("first_word"),
                    F.explode(F.split("names", r"(?i)\s+(?:and|or)\s+")).alias("license"))
            .withColumn("license", F.regexp_replace(F.regexp_replace("license", r"[()]|\.+(?=\)*$)", ""),
                                                    r"(?i)(-only|-or-later|\+)$", ""))
            .filter("license != ''")
            .select("doc_id", "license", F.lit(1.0).alias("containment"), "first_word"))


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES,
                 min_containment: float = 0.8) -> DataFrame:
    """``doc_id, license, containment, first_word`` for each license whose notice
    or SPDX tag a document holds; ``first_word`` is where the first such window or
    tag starts."""
    spark = docs.sparkSession
    rows = [F.struct(F.lit(i).alias("notice"), F.lit(f).alias("family"), F.lit(name).alias("license"),
                     F.lit(text).alias("text")) for i, (f, name, text) in enumerate(notices)]
    whole = (spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", F.expr(_WORDS % "text"))
             .withColumn("n", F.size("words") - 1).withColumn("parts", F.ceil(F.col("n") / PIECE).cast("int"))
             .withColumn("all", F.expr(f"array_distinct({_SHINGLES % (0, 'n - 1')})")))
    known = (whole.select("*", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
             .withColumn("pairs", F.expr(
                 "array_distinct(transform(sequence(cast(part * n div parts as int), cast((part + 1) * n div parts as int)"
                 " - 1), i -> struct(length(words[i]) + length(words[i + 1]) as letters, "
                 "xxhash64(words[i], words[i + 1]) as shingle)))"))
             .select("notice", F.col("pairs.shingle").alias("held"), F.expr(
                 # Long words are rare ones.
                 f"slice(array_sort(pairs, (a, b) -> b.letters - a.letters).shingle, 1, "
                 f"size(pairs) - cast(ceil({min_containment} * size(pairs)) as int) + 1)").alias("rare")))
    listed = known.select("held", "rare").collect()  # a row per piece
    longest = PIECE + 1
    width = 2 * longest - 1  # windows start every `longest` words, so each piece lies whole in one
    bands = bands_needed(min(math.ceil(min_containment * len(r.held)) / (width - 1) for r in listed))
    some = ",".join(f"{x}L" for x in sorted({x for r in listed for x in r.rare}))

    # The one-element transform binds the word list, so it is split only once a row.
    hits = (f"filter(transform(words, (w, i) -> if(xxhash64(w, get(words, i + 1)) in ({some}), i div {longest}, -1L)),"
            f" i -> i >= 0)")
    starts = (f"transform(array(words), words -> array_distinct(flatten(transform({hits}, "
              f"i -> array(i, greatest(i - 1, 0L))))))[0]")
    windows = (docs.select(F.col("doc_id").cast("long"), F.expr(_WORDS % "text").alias("words"))
               .select("doc_id", "words", F.explode(F.expr(starts)).alias("window"))
               .select("doc_id", "words", (F.col("window") * longest).cast("int").alias("first_word"))
               .filter(F.col("first_word") <= F.size("words") - 2)
               .select("doc_id", "first_word", F.expr(_SHINGLES % (
                   "first_word", f"least(first_word + {width - 2}, size(words) - 2)")).alias("shingles")))
    found = (_banded(windows, bands)
             .join(_banded(known.select("notice", F.col("held").alias("shingles")), bands)
                   .select("notice", "band", "least", F.col("shingles").alias("held")), ["band", "least"])
             .withColumn("found", F.array_intersect("held", "shingles"))
             .filter(F.size("found") >= min_containment * F.size("held"))
             .groupBy("doc_id", "notice")
             .agg(F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"),
                  F.min("first_word").alias("first_word"))
             .join(F.broadcast(whole.select("notice", "family", "license", "all")), "notice")
             .withColumn("containment", F.size("found") / F.size("all"))
             .filter(F.col("containment") >= min_containment))
    own = ("filter(notices, m -> m.containment = 1 or not exists(notices, o -> size(array_except(m.found, o.all)) = 0 "
           "and (size(o.found) > size(m.found) or size(o.found) = size(m.found) and o.notice < m.notice)))")
    return (found.groupBy("doc_id", "family")
            .agg(F.collect_list(F.struct("notice", "license", "containment", "first_word", "found", "all")).alias("notices"))
            .select("doc_id", F.inline(F.expr(own)))
            .select("doc_id", "license", "containment", "first_word")
            .unionAll(spdx_tags(docs))
            .groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices that each document holds."""
    return find_notices(read_table(spark, tables_dir, "documents"))
