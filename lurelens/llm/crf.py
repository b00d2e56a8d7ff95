"""Quality classifier: a linear-chain conditional random field over lines.

Every line of a document is labelled good or bad from its own features and those
of its neighbours; the chain weighs how likely labels follow each other.  The
quality of a document is the mean of its lines' forward-backward marginals,
weighted by line length, put on the scale of a probability by a logistic curve.

Only documents have labels, so training takes a document's label for each of its
lines.  It uses at most ``train_rows`` labelled documents, chosen by a hash.

Defined results: a NULL or blank text is one empty line; lines without words are
skipped; documents without a label are scored like others; an empty table gives
an empty result.  Without labels of both kinds training raises ``ValueError``.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.shared import per_batch, read_table

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = b"abcdefghijklmnopqrstuvwxyz"
_SYMBOLS = b"#*$%&<>@^_=+~\\/{}[]"
N_OWN = 13


def line_features(line: bytes) -> list[float]:
    """Style of one line: length, character classes, repetition, sentence end."""
    words, size = line.split(), len(line)
    n = len(words)
    if not n:
        return [0.0] * N_OWN

    def share(chars: bytes) -> float:
        return (size - len(line.translate(None, chars))) / size

    upper, lower = share(_UPPER), share(_LOWER)
    return [min(size, 2000) / 2000, min(n, 20) / 20, upper / (upper + lower + 1e-9), lower, share(_SYMBOLS),
            share(b"|"), share(b"!?"), share(b"0123456789"), share(b".,;:"),
            sum(map(eq, words, words[1:])) / n, 1 - len(set(words)) / n, min(size / n, 40) / 40,
            float(words[-1][-1:] in b".!?\"'")]


def document_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with words, and their lengths."""
    lines = [x for x in (text or "").encode("utf-8", "surrogatepass").split(b"\n") if x.strip()] or [b""]
    return np.array([line_features(x) for x in lines]), np.array([max(1, len(x)) for x in lines])


def with_neighbours(own: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A constant, each line's features, and those of the lines before and after
    it in its document (zeros at the ends)."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[starts], after[starts + lengths - 1] = 0, 0
    return np.hstack([np.ones((len(own), 1)), own, before, after])


def forward_backward(score: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and the expected count of each pair of labels.

    ``score`` is a line's log-odds of being good; lines of a document lie next to
    each other.  Documents advance together, one line per step.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, ordered = starts[order], -lengths[order]
    good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    emit = np.stack([1 - good, good], axis=1)
    forward, backward, pairs = emit.copy(), np.ones_like(emit), np.zeros((2, 2))
    steps = int(-ordered[0]) if len(ordered) else 0
    for t in range(steps):
        at = starts[:np.searchsorted(ordered, -t, side="left")] + t
        if t:
            forward[at] *= forward[at - 1] @ transitions
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for t in range(steps - 1, 0, -1):
        at = starts[:np.searchsorted(ordered, -t, side="left")] + t
        ahead = emit[at] * backward[at]
        joint = forward[at - 1][:, :, None] * transitions * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = ahead @ transitions.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and shift of a logistic curve through 0/1 labels (Newton's method)."""
    design, theta = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (y - p) - penalty * theta
        theta = theta + np.linalg.solve((design.T * (p * (1 - p))) @ design + penalty * np.eye(2), slope).clip(-1, 1)
    return float(theta[0]), float(theta[1])


@dataclass
class LineModel:
    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def line_marginals(self, own: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return forward_backward(with_neighbours(own, starts, lengths) @ self.weights, self.transitions,
                                starts, lengths)[0]

    def document_scores(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """P(good) of each document."""
        return 1 / (1 + np.exp(-(self.slope * _log_odds(self.mean_marginals(documents)) + self.shift)))

    def mean_marginals(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted mean of the marginals of each document's lines."""
        lengths = np.array([len(size) for _, size in documents])
        starts = np.cumsum(lengths) - lengths
        size = np.concatenate([s for _, s in documents])
        p = self.line_marginals(np.vstack([x for x, _ in documents]), starts, lengths)
        return np.add.reduceat(p * size, starts) / np.add.reduceat(size, starts)


def fit_line_model(documents: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 200, rate: float = 0.1,
                   penalty: float = 1e-3) -> LineModel:
    """Fit to documents given as line features, line lengths and label: maximise
    the penalised likelihood of the labels by gradient ascent (Adam)."""
    if len({label for *_, label in documents}) < 2:
        raise ValueError("training needs documents of both labels")
    lengths = np.array([len(x) for x, *_ in documents])
    starts = np.cumsum(lengths) - lengths
    x = with_neighbours(np.vstack([x for x, *_ in documents]), starts, lengths)
    label = np.array([y for *_, y in documents])
    y = np.repeat(label, lengths)
    seen = np.diag([float((lengths[label == k] - 1).sum()) for k in (0, 1)])  # labels never change inside a document
    theta = np.zeros(x.shape[1] + 4)
    mean, var = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        p, pairs = forward_backward(x @ theta[:-4], np.exp(theta[-4:]).reshape(2, 2), starts, lengths)
        slope = np.concatenate([(y - p) @ x, (seen - pairs).ravel()]) / len(y) - penalty * theta
        mean, var = 0.9 * mean + 0.1 * slope, 0.999 * var + 0.001 * slope ** 2
        theta += rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(var / (1 - 0.999 ** t)) + 1e-8)
    model = LineModel(theta[:-4], np.exp(theta[-4:]).reshape(2, 2))
    means = model.mean_marginals([(own, size) for own, size, _ in documents])
    model.slope, model.shift = fit_curve(_log_odds(means), label)
    return model


def held_out():
    """Documents whose labels are never learned from: a fifth, by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_line_model(docs: DataFrame, labels: DataFrame, train_rows: int = 4000) -> LineModel:
    """Fit on at most ``train_rows`` labelled documents that are not held out."""
    known = (labels.select("doc_id", F.col("quality").cast("int").alias("label"))
             .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
    # A few thousand ids, bounded by train_rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, size = zip(*(document_lines(t) for t in batch.column("text").to_pylist()))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array([x.ravel() for x in own], pa.list_(pa.float64())),
             pa.array(size, pa.list_(pa.int64()))], names=["doc_id", "label", "own", "size"])
    found = (rows.mapInArrow(per_batch(run), "doc_id long, label int, own array<double>, size array<long>")
             .toArrow().sort_by("doc_id"))
    return fit_line_model([(np.array(own).reshape(-1, N_OWN), np.array(size), label) for own, size, label in
                           zip(*(found[c].to_pylist() for c in ("own", "size", "label")))])


def score_documents(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.document_scores([document_lines(t) for t in batch.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(per_batch(run), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the model does not reject."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.document_scores([document_lines(t) for t in batch.column("text").to_pylist()])
        return batch.filter(pa.array(scores >= threshold))
    return docs.mapInArrow(per_batch(run), docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and score every document."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, train_line_model(docs, read_table(spark, tables_dir, "labels")))
