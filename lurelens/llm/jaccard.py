"""N-gram Jaccard join: documents whose sets of word shingles overlap enough.

1. Every document is reduced to a sketch: the size and a fingerprint of its
   shingle set, and ``signatures``, each a hash of several MinHash values.
   Documents with equal sets are one from here on.
2. Documents that share a signature belong to one family.  There are so many
   signatures that a pair at the threshold shares none with probability below
   1e-7, and each takes so many values that a common passage makes no family.
3. Within a family, a T-occurrence search finds the links.  For a document with
   inverted lists of its shingles, the short lists are merged and the long ones
   (DivideSkip) only probed by binary search for documents that can still reach
   the required overlap.  A large family is searched in blocks, each pair of
   blocks in a task of its own.

The search looks for links between groups that are not yet connected, so large
groups of copies do not produce all their pairs; components are exact.

Defined results: NULL texts and texts without words have an empty set and no
links; a text shorter than a shingle is one shingle; ``doc_id`` must be unique
and not NULL; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lurelens.llm.components import connected_components
from lurelens.llm.shared import per_batch, read_table, row_hashes, saved, window_hashes

N_VALUES = 6  # MinHash values in a signature


class Shingler:
    """Sets of hashed word shingles; each distinct word is hashed once."""

    def __init__(self, size: int, limit: int = 250_000):
        self.size, self.limit = size, limit
        self.known: dict[bytes, int] = {}

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text the sorted distinct hashes of its shingles, A-Z in lower case."""
        if len(self.known) > self.limit:
            self.known.clear()
        known = self.known
        rows = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
        for word in set().union(*rows).difference(known):
            known[word] = xxh3_64_intdigest(word)
        for words in rows:
            values = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
            yield np.unique(window_hashes(values, min(self.size, max(1, len(words)))))


def signatures_needed(percent: int, miss: float = 1e-7) -> int:
    """Signatures so that a pair at the threshold shares one, but for probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** N_VALUES))


def min_hashes(held: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least of a set's 32-bit hashes times each factor."""
    low = (held >> np.uint64(32)).astype(np.uint32)
    return np.min([(low[k:k + 512, None] * factors).min(axis=0) for k in range(0, len(low), 512)], axis=0)


def _sketch(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, bands = Shingler(size), signatures_needed(percent)
        factors = np.random.default_rng(1).integers(0, 1 << 31, bands * N_VALUES, np.uint32) * np.uint32(2) + np.uint32(1)

        def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, prints, signatures = [], [], []
            for held in shingler.sets(batch.column("text").to_pylist()):
                counts.append(len(held))
                prints.append(int((held ^ (held >> np.uint64(31))).sum(dtype=np.uint64).view(np.int64)))
                if len(held):
                    values = min_hashes(held, factors).reshape(bands, N_VALUES).astype(np.uint64)
                    values[:, 0] |= np.arange(bands, dtype=np.uint64) << np.uint64(32)
                    signatures.append(row_hashes(values).view(np.int64))
                else:
                    signatures.append(np.zeros(0, np.int64))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(prints, pa.int64()),
                 pa.array(signatures, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "print", "signatures"])
        yield from per_batch(sketch)(batches)
    return run


def overlap_search(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each set, as the number of its first member, when sets
    link whose intersection is at least ``percent`` of their union."""
    root = np.arange(len(sets))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(size)
    shingles, member = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(order)), size)
    lists = owner[np.argsort(member, kind="stable")]  # documents of each shingle, ascending
    stop = np.cumsum(np.bincount(member, minlength=len(shingles)))
    start = np.concatenate(([0], stop[:-1]))
    for x in range(1, len(order)):
        own = member[ends[x] - size[x]:ends[x]]
        need = -(-percent * size[x] // 100)  # the union holds at least this set
        by_length = own[np.argsort(stop[own] - start[own], kind="stable")]
        longest = int(stop[by_length[-1]] - start[by_length[-1]])
        skipped = min(need - 1, int(need / (0.0085 * np.log2(longest + 1) + 1)))
        short, long = by_length[:size[x] - skipped], np.sort(by_length[size[x] - skipped:])
        merged = np.concatenate([lists[start[s]:stop[s]] for s in short])
        found, count = np.unique(merged[merged < x], return_counts=True)
        able = (count + skipped >= need) & (100 * size[found] >= percent * size[x])
        found, count = found[able], count[able]
        best = np.argsort(-count, kind="stable")
        for y, shared in zip(found[best].tolist(), count[best].tolist()):
            if find(order[x]) == find(order[y]):
                continue
            theirs = member[ends[y] - size[y]:ends[y]]
            if skipped:
                at = np.minimum(np.searchsorted(theirs, long), size[y] - 1)
                shared += int((theirs[at] == long).sum())
            if 100 * shared >= percent * (size[x] + size[y] - shared):
                a, b = sorted((find(order[x]), find(order[y])))
                root[b] = a
    return np.array([find(i) for i in range(len(sets))])


def _links(size: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        ids = group["doc_id"].to_numpy()
        first = ids[overlap_search(list(Shingler(size).sets(group["text"].tolist())), percent)]
        return pd.DataFrame({"a": ids, "b": first})[ids != first]
    return run


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_docs: int = 2000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when their shingle sets' intersection is at least ``percent``
    of the union; a component is named by the smallest document id in it.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = saved(texts.mapInArrow(
        _sketch(shingle_words, percent), "doc_id long, n_shingles long, print long, signatures array<long>"), "sketches")
    # Totals per group are written before they are joined to the group's rows: the
    # join then deals out the rows anew, and Spark can split a very large group.
    alike = saved(sketches.filter("n_shingles > 0").groupBy("n_shingles", "print").agg(F.min("doc_id").alias("first")),
                  "alike")
    signed = sketches.join(alike.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.explode("signatures").alias("signature"))
    shared = saved(signed.groupBy("signature").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).filter("n > 1"),
                   "shared-signatures")
    families = connected_components(signed.join(shared, "signature").select(F.col("doc_id").alias("a"), "b"))

    blocks = saved(families.groupBy("component").agg(F.ceil(F.count("*") / block_docs).alias("blocks")), "families")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # A family of one block is one task's work; of more blocks, each pair of them is.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array("block")))
    placed = (families.join(blocks, "component").withColumn("block", own)
              .select(F.col("node").alias("doc_id"), "component", "block", F.explode(others).alias("other")))
    # The placed documents grow with the input, so they are never broadcast.
    links = (texts.join(placed.hint("merge"), "doc_id")
             .groupBy("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .applyInPandas(_links(shingle_words, percent), "a long, b long"))
    joined = connected_components(links)
    return (sketches.select("doc_id", "n_shingles", "print").join(alike, ["n_shingles", "print"], "left")
            .join(joined, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, without those that are near
    duplicates of a document with a smaller id."""
    later = similar_groups(docs, shingle_words, percent).filter("doc_id > component_id").select("doc_id")
    return docs.join(later.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)
