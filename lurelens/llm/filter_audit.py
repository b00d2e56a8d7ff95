"""How text filters interact: what each removes, in every order they can run in.

Every document is reduced to its mask, the set of filters that it fails.  In a given
order it is removed by the first filter of its mask.  With all orders listed
lexicographically, those that begin with the same filters lie next to each other,
and the place of such a run follows from the Lehmer code of its beginning.  So the
orders in which one step removes a mask are a few intervals of ranks.  The number of
documents with that mask is added where an interval begins and subtracted where it
ends; running sums over the ranks then give the totals of all orders at once.

Defined results: a NULL text is an empty one; a NULL source counts as the empty
string; of rows with equal texts the one with the smallest id (NULL last) is the
original; documents without a label are neither good nor toxic; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.llm.shared import per_batch, read_table

FILTERS = "ABCDE"  # few words, repetitive, many capitals, symbols, copy of an earlier text
_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COUNTS = ("documents", "good", "toxic")


def removal_intervals(n: int) -> Iterator[tuple[int, int, int, int]]:
    """``mask, step, first, last``: in the orders ranked ``first`` to ``last - 1`` of
    all orders of ``n`` filters, documents with that mask are removed at that step."""
    def walk(mask: int, passed: int, unused: tuple[int, ...], first: int) -> Iterator[tuple[int, int, int, int]]:
        size = factorial(len(unused) - 1)  # orders that begin with the filters so far and a given next one
        for place, chosen in enumerate(unused):
            begin = first + place * size
            if mask >> chosen & 1:
                yield mask, passed + 1, begin, begin + size
            else:
                yield from walk(mask, passed + 1, unused[:place] + unused[place + 1:], begin)

    for mask in range(1, 1 << n):
        yield from walk(mask, 0, tuple(range(n)), 0)


def failed_text_filters(text: str) -> tuple[int, bytes]:
    """The mask of the filters A to D, which look at one text, and a digest of the text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # at ASCII white space
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
              100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 2 * len(text),
              len(raw.translate(None, _SYMBOLS)) < len(raw))
    return sum(1 << i for i, f in enumerate(failed) if f), hashlib.sha256(raw).digest()


def _judge(batch: pa.RecordBatch) -> pa.RecordBatch:
    masks, prints = zip(*(failed_text_filters(t or "") for t in batch.column("text").to_pylist()))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()),
                                       pa.array(prints)], names=["doc_id", "part", "mask", "print"])


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask`` and the numbers of such documents: all, good and toxic ones.

    A copy differs from its original in the last filter only.  So the originals are
    counted by themselves, and no row ever looks for its group of copies.
    """
    judged = (docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
              .mapInArrow(per_batch(_judge), "doc_id long, part string, mask int, print binary"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    rows = judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Per distinct text, source and label: how many, and the first of them.
    alike = rows.groupBy("print", *kind).agg(
        F.count("*").alias("n"), F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id")).alias("first"))
    originals = alike.groupBy("print").agg(F.min_by(F.struct(*kind), "first").alias("o")).select("o.*", F.lit(1).alias("n"))
    copy = 1 << FILTERS.index("E")
    moved = (alike.select(*kind, "n").withColumn("mask", F.col("mask") + copy)
             .unionByName(originals).unionByName(originals.withColumns({"mask": F.col("mask") + copy, "n": -F.col("n")})))
    return (moved.groupBy("part", "mask")
            .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")).filter("documents > 0"))


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the counts per mask:
    ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley``.  The masks' lowest bit stands for the first filter; the
    number of orders grows with the factorial of the number of filters."""
    n = len(filters)
    # 840 intervals and 120 orders for five filters, however many documents there are.
    intervals = counts.sparkSession.createDataFrame(list(removal_intervals(n)), "mask int, step int, first int, last int")
    orders = ["".join(p) for p in permutations(filters)]
    ends = F.explode(F.array(*[F.struct(F.col(at).alias("rank"), *[(sign * F.col(c)).alias(c) for c in COUNTS])
                               for at, sign in (("first", 1), ("last", -1))]))
    changes = (counts.join(F.broadcast(intervals), "mask").select("part", "step", ends.alias("e"))
               .groupBy("part", "step", "e.rank").agg(*[F.sum(f"e.{c}").alias(c) for c in COUNTS]))

    def per_filter(count) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(count(i), F.col("documents"))), F.lit(0)) for i in range(n)])

    parts = counts.groupBy("part").agg(
        F.sum("documents").alias("all"), per_filter(lambda i: F.col("mask").bitwiseAND(1 << i) > 0).alias("fails"),
        per_filter(lambda i: F.col("mask") == 1 << i).alias("alone"))
    grid = (parts.select("*", F.posexplode(F.array(*map(F.lit, orders))).alias("rank", "filter_order"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")))
    ranks = Window.partitionBy("part", "step").orderBy("rank")
    steps = Window.partitionBy("part", "rank").orderBy("step")
    which = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1)))
    totals = grid.join(changes, ["part", "step", "rank"], "left").select(
        "part", "all", "rank", "filter_order", "step", which.alias("filter"), F.element_at("fails", which).alias("fails"),
        F.element_at("alone", which).alias("unique_fails"),
        *[F.sum(F.coalesce(c, F.lit(0))).over(ranks).alias(c) for c in COUNTS])
    return totals.select(
        "part", "filter_order", "step", (F.col("all") - F.sum("documents").over(steps)).alias("kept"),
        F.col("documents").alias("removed"), (F.col("fails") - F.col("documents")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in all 120 orders."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return audit_orders(mask_counts(docs, labels))
