"""Connected components of a graph given as a table of links.

Two steps alternate until nothing changes: every node's larger neighbours are
linked to the smallest node around it, then every node and its smaller
neighbours are.  Each step is an aggregation and a join, so a node with very many
links is split over tasks; the number of rounds grows with the logarithm of the
graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelens.llm.shared import saved


def _with_least(rows: DataFrame, least: DataFrame) -> DataFrame:
    """``rows`` with ``m``, the least node around their ``a``.

    ``least`` is an aggregate of the same rows.  Joined on ``a`` itself it would keep
    their partitions, with all links of a node in one task; a join on another
    expression deals them out anew, and adaptive execution splits large ones.
    """
    key = F.struct("a").alias("key")
    return rows.select("*", key).join(least.select(key, "m"), "key").drop("key")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two long columns ``a``
    and ``b``, in either order); a component is named by its smallest node.

    Links from a node to itself are ignored, repeated links count once.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "links")
    state = None
    while True:
        new = (stars.count(), stars.agg(F.sum(F.xxhash64("a", "b") % (1 << 31))).first()[0])
        if new == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                stars.select("b", "b").distinct())
        state = new
        around = stars.unionAll(stars.select("b", "a"))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _with_least(around.filter("b > a"), least).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _with_least(large, least).filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = saved(small.unionAll(least.select("a", "m")).distinct(), "links")
