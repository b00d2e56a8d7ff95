"""Hard negatives: for an anchor and one that is like it, others that are nearly as close.

Vectors are rounded to integers, so inner products are exact.  Anchors are scored
against all rows in blocks, by Kronecker-packed products: the components of several
candidates, shifted so that none is negative, lie in separate bit fields of one wide
integer.  One multiplication per component of the anchor serves all of them, and the
fields of the sum are their scores.  The wide integers are 64-bit floats, which hold
integers of 53 bits exactly and are multiplied by the processor's matrix routines.

Two passes: the first finds the positives of each anchor, the second the negatives
within the range that each positive's score allows.

Defined results: rows with a NULL id, label or vector, or with a component that is
NULL, NaN or infinite, take no part; vectors are compared with those of the same
length only; rows with equal ids are candidates of their own; components beyond
``LARGEST`` after rounding count as that; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.llm.shared import saved

LARGEST = 1 << 22
EXACT_BITS = 53
BLOCK_ROWS = 1 << 16


def packed_products(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``anchors`` with every row of ``others``, as
    exact integers."""
    if not anchors.size or not others.size:
        return np.zeros((len(anchors), len(others)), np.int64)
    low_a, low_o = anchors.min(), others.min()
    a, o = anchors - low_a, others - low_o
    width = max(1, int(a.shape[1] * int(a.max()) * int(o.max())).bit_length())
    fields = EXACT_BITS // width
    if fields == 0:  # one product alone is too wide
        return anchors @ others.T
    size = -(-len(o) // fields)
    wide = np.zeros((size, o.shape[1]))
    for k in range(fields):
        part = o[k * size:(k + 1) * size]
        wide[:len(part)] += part * float(1 << k * width)
    sums = (a.astype(np.float64) @ wide.T).astype(np.int64)
    shifted = np.hstack([sums >> k * width & (1 << width) - 1 for k in range(fields)])[:, :len(o)]
    return shifted + low_a * o.sum(axis=1) + (low_o * a.sum(axis=1) + a.shape[1] * low_a * low_o)[:, None]


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of every row; of equal ones
    the first columns."""
    least = np.iinfo(np.int64).min
    left, every = np.where(allowed, scores, least), np.arange(len(scores))
    rows, columns = [], []
    for _ in range(min(k, scores.shape[1])):
        best = left.argmax(axis=1)
        there = left[every, best] > least
        rows.append(every[there])
        columns.append(best[there])
        left[every, best] = least
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (every[:0], every[:0])


def usable_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector``: rows that take part, components rounded down to
    integers after scaling."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rounded = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.lit(float(scale)) * x.cast("double")))).cast("int"))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
            .filter(F.forall("embedding", lambda x: finite(x.cast("double"))))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), rounded.alias("vector")))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.int64)
    return values.reshape(table.num_rows, -1)


def _search(find, names: list[str]):
    """Apply ``find`` to a block of anchors, a few at a time, and a block of candidates
    sorted by id."""
    def run(anchors: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("vec_id")
        a, o = _matrix(anchors), _matrix(others)
        ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
        step = max(1, (1 << 21) // max(1, len(o)))  # bounds the scores held at once
        found = [find(packed_products(a[at:at + step], o), anchors.slice(at, step), ids, labels)
                 for at in range(0, len(a), step)] if anchors.num_rows and others.num_rows else []
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)
    return run


def _positives(k: int):
    def find(scores, anchors, ids, labels):
        own, label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        row, column = best_columns(scores, (labels == label[:, None]) & (ids != own[:, None]), k)
        return own[row], ids[column], scores[row, column]
    return find


def _negatives(k: int, low: int, high: int):
    def find(scores, anchors, ids, labels):
        own, other = anchors["vec_id"].to_numpy(), labels != anchors["label"].to_numpy()[:, None]
        positives = anchors["positives"].to_pylist()
        out = [[np.zeros(0, np.int64)] * 5]
        for place in range(max(map(len, positives), default=0)):
            at = np.array([i for i, p in enumerate(positives) if len(p) > place])
            positive, score = np.array([(p[place]["positive_id"], p[place]["positive_score"])
                                        for p in positives if len(p) > place]).T
            part = scores[at]
            fits = other[at] & (100 * part <= high * score[:, None]) & (100 * part >= low * score[:, None])
            row, column = best_columns(part, fits, k)
            out.append([own[at][row], positive[row], score[row], ids[column], part[row, column]])
        return [np.concatenate(c) for c in zip(*out)]
    return find


def _in_blocks(anchors: DataFrame, others: DataFrame, blocks: tuple[int, int], find, names: list[str]) -> DataFrame:
    """Every block of anchors meets every block of candidates in a task of its own."""
    def placed(df: DataFrame, own: str, other: str) -> DataFrame:
        count = dict(zip(("i", "j"), blocks))
        # New columns, as both tables may come from one.
        return df.toDF(*df.columns).select("*", F.size("vector").alias("d"), F.pmod(F.xxhash64("vec_id"), F.lit(count[own])).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count[other] - 1).cast("long"))).alias(other))
    return (placed(anchors, "i", "j").groupBy("d", "i", "j").cogroup(placed(others, "j", "i").groupBy("d", "i", "j"))
            .applyInArrow(_search(find, names), ", ".join(f"{n} long" for n in names)))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables hold ``vec_id, label, vector`` with integer components.  An anchor's
    positives are the closest others of its label.  For each, the closest rows of
    other labels follow whose score is ``low`` to ``high`` percent of the positive's.
    Of equal scores the smaller ids come first.
    """
    spark = vectors.sparkSession
    rows, wanted = vectors.count(), anchors.count()
    tasks = 2 * spark.sparkContext.defaultParallelism
    blocks = (max(1, -(-wanted // BLOCK_ROWS)), max(1, -(-rows // BLOCK_ROWS), min(tasks, -(-rows // 1024))))
    near = _in_blocks(anchors, vectors, blocks, _positives(n_positives), ["anchor_id", "positive_id", "positive_score"])
    closest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = saved(near.withColumn("place", F.row_number().over(closest)).filter(F.col("place") <= n_positives)
                      .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")),
                      "positives")
    judged = anchors.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    far = _in_blocks(judged, vectors, blocks, _negatives(n_negatives, low, high),
                     ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    closest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (far.withColumn("rank", F.row_number().over(closest)).filter(F.col("rank") <= n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def mine(embeddings: DataFrame, anchor_every: int = 50) -> DataFrame:
    """Hard negatives for the rows of ``vec_id, embedding, label`` whose id is divisible
    by ``anchor_every``, among all rows."""
    vectors = saved(usable_vectors(embeddings), "vectors")
    return hard_negatives(vectors, vectors.filter(F.col("vec_id") % anchor_every == 0))
