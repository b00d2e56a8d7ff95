"""Toxicity classifier: FTRL-proximal logistic regression over hashed word features.

A document's features are its words, their beginnings (inflected forms share them),
pairs of neighbouring words and pairs with one word between them (skip-grams), each
hashed to a bucket; a feature counts once, however often it occurs and however long
the text is.  Every weight has a learning
rate of its own, and the L1 penalty leaves most of them at zero, so what is sent to
the tasks is a short list of buckets and weights.

Training uses at most ``train_rows`` labelled documents, chosen by a hash of the id,
with their whole texts.

Defined results: a NULL or blank text has no features and gets the score of the
intercept alone; documents without a label are scored like others; an empty table
gives an empty result.  Without labels of both kinds training raises ``ValueError``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lurelens.llm.shared import per_batch, read_table, row_hashes

BITS = 20
_PUNCTUATION = ".,;:!?\"'()[]{}*#&%$|<>-_~^=+/\\`@"
_NEXT, _SKIP = np.uint64(1), np.uint64(2)
_BEGINNINGS = (4, 6)  # letters


class WordFeatures:
    """Buckets of word features; each distinct word is hashed once."""

    def __init__(self, limit: int = 250_000):
        self.limit = limit
        self.known: dict[str, int] = {}
        self.hashes = np.zeros((0, 1 + len(_BEGINNINGS)), np.uint64)  # of each known word and its beginnings

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > self.limit:
            self.known.clear()
            self.hashes = self.hashes[:0]
        fresh = list(words.difference(self.known))
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        bare = [w.strip(_PUNCTUATION) or w for w in fresh]
        self.hashes = np.vstack([self.hashes, np.array(
            [[xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")),
              *(xxh3_64_intdigest(w[:n].encode("utf-8", "surrogatepass"), n) for n in _BEGINNINGS)] for w in bare],
            np.uint64).reshape(-1, self.hashes.shape[1])])

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Text number and bucket of every feature, each time that it occurs."""
        rows = [(t or "").lower().split() for t in texts]
        words = set().union(*rows)
        if not self.known.keys() >= words:
            self._learn(words)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        hashes = self.hashes[np.fromiter((self.known[w] for r in rows for w in r), np.int64, len(row))]
        word, found, places = hashes[:, 0], list(hashes.T), [row] * hashes.shape[1]
        for gap, kind in ((1, _NEXT), (2, _SKIP)):
            together = row[gap:] == row[:-gap]
            found.append(row_hashes(np.stack([word[:-gap] ^ kind, word[gap:]], axis=1)[together]))
            places.append(row[gap:][together])
        bucket = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
        return np.concatenate(places), bucket


def counted_once(row: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features without repeats inside a text, in order of text and bucket."""
    both = np.unique(row << BITS | bucket)
    return both >> BITS, both & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """The intercept and the buckets whose weight is not zero."""

    intercept: float
    buckets: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, np.float32)
        out[self.buckets] = self.weights
        return out


def fit_ftrl(documents: list[np.ndarray], labels: np.ndarray, rate: float = 1.0, smoothing: float = 1.0,
             l1: float = 5.0, l2: float = 0.0, passes: int = 5, seed: int = 1) -> ToxicityModel:
    """Learn from documents, given as arrays of distinct buckets, one at a time.

    ``gradient`` holds each weight's shifted sum of gradients and ``squares`` the sum
    of their squares, which sets its learning rate ``rate / (smoothing + sqrt(squares))``.
    """
    if len(set(labels.tolist())) < 2:
        raise ValueError("training needs documents of both labels")
    always = 1 << BITS  # the intercept's place, which has no penalty
    gradient, squares = np.zeros(always + 1), np.zeros(always + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        z, penalty = gradient[at], np.where(at == always, 0.0, l1)
        return np.where(np.abs(z) <= penalty, 0.0,
                        (np.sign(z) * penalty - z) / ((smoothing + np.sqrt(squares[at])) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(documents)):
            at = np.append(documents[i], always)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            before = np.sqrt(squares[at])
            squares[at] += error * error
            gradient[at] += error - (np.sqrt(squares[at]) - before) / rate * w
    final = weights(np.arange(always + 1))
    kept = np.flatnonzero(final[:-1])
    return ToxicityModel(float(final[-1]), kept, final[kept].astype(np.float32))


def held_out():
    """Documents whose labels are never learned from: a quarter, by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(docs: DataFrame, labels: DataFrame, train_rows: int = 4000) -> ToxicityModel:
    """Fit on at most ``train_rows`` labelled documents that are not held out."""
    known = (labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
             .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, bucket = counted_once(*WordFeatures().of(batch.column("text").to_pylist()))
        ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32)))],
            names=["doc_id", "label", "buckets"])
    # A few thousand ids, bounded by train_rows.
    found = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
             .mapInArrow(per_batch(run), "doc_id long, label int, buckets array<int>").toArrow().sort_by("doc_id"))
    return fit_ftrl([np.asarray(b.values) for b in found["buckets"]], found["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    def run(batches):
        weights, features = model.dense(), WordFeatures()

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            row, bucket = features.of(batch.column("text").to_pylist())
            weighs = weights[bucket] != 0
            row, bucket = counted_once(row[weighs], bucket[weighs])
            total = np.bincount(row, weights[bucket], minlength=batch.num_rows) + model.intercept
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc_id", "score"])
        yield from per_batch(score, 500)(batches)
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and score every document."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, read_table(spark, tables_dir, "labels")))
