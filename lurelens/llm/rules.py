"""Quality rules as a short-circuit cascade.

Each rule looks at one document and rejects it or not.  The rules are timed on a
sample, ordered by documents rejected per second, and applied in that order to
every document until one rejects it.  The order changes the cost, never the
verdict.

Defined results: a NULL text has no words, so it fails the base check; texts of
any length are judged whole; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.shared import per_batch, read_table

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\x0b\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))


class Measured:
    """A text as UTF-8 bytes, with what several rules share computed once."""

    def __init__(self, text: str | None):
        self.raw = (text or "").encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.raw.translate(None, _SPACE + _CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice."""
        n = len(self.words)
        if n < 4:
            return 0
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64, n)
        pairs = ids[:-1] * len(number) + ids[1:]
        if len(number) >= 2_000_000:  # three ids no longer fit in 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(number) + ids[2:]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        found = np.zeros(n, bool)
        for at in (order[1:][same], order[:-1][same]):
            for k in range(3):
                found[at + k] = True
        return int(found.sum())


def base_failed(doc: Measured) -> bool:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return len(doc.words) < 50 or 100 * doc.n_repeat_words > 50 * len(doc.words)


# Each rule is True for a document to reject.
RULES: dict[str, Callable[[Measured], bool]] = {
    # More than one symbol for every four words: markup residue, tables, decoration.
    "symbols": lambda d: 4 * d.n_symbols > len(d.words),
    "repeated lines": lambda d: 10 * d.n_dup_lines > 3 * len(d.lines),
    # Words of natural languages are 2 to 20 letters long on average.
    "word length": lambda d: not 2 * len(d.words) <= d.word_chars <= 20 * len(d.words),
    # Text in capitals: upper-case ASCII letters outnumber lower-case ones.
    "capitals": lambda d: 2 * (len(d.raw) - len(d.raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")))
    > len(d.raw) - len(d.raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")),
    "stuttering": lambda d: 5 * sum(a == b for a, b in pairwise(d.words)) > len(d.words),
}


def _time_rules(rules: dict[str, Callable[[Measured], bool]]):
    def run(frames):
        spent, rejected, seen = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0), 0
        for frame in frames:
            for text in frame["text"]:
                seen += 1
                for name, rule in rules.items():
                    doc = Measured(text)  # each rule pays for what it needs
                    start = time.perf_counter()
                    rejected[name] += bool(rule(doc))
                    spent[name] += time.perf_counter() - start
        yield pd.DataFrame([(n, spent[n], rejected[n], seen) for n in rules], columns=["rule", "s", "rejected", "seen"])
    return run


def rule_order(docs: DataFrame, rules: dict[str, Callable[[Measured], bool]] = RULES,
               sample_rows: int = 1000) -> list[str]:
    """Rule names by rejections per second on at most ``sample_rows`` rows, best first."""
    sample = docs.select("text").sample(0.1, seed=7).limit(sample_rows)
    timed = (sample.mapInPandas(_time_rules(rules), "rule string, s double, rejected long, seen long")
             .groupBy("rule").agg(F.sum("s").alias("s"), F.sum("rejected").alias("rejected"), F.sum("seen").alias("n"))
             .collect())
    # Half a rejection is added, so that rules that rejected none are ordered by cost.
    gain = {r.rule: (r.rejected + 0.5) / max(r.s, 1e-9) for r in timed}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def apply_rules(docs: DataFrame, rules: dict[str, Callable[[Measured], bool]] = RULES,
                sample_rows: int = 1000) -> DataFrame:
    """Measures and verdict of every document, and the rule that rejected it
    (``rejected_by``: ``base``, a rule name or NULL)."""
    cascade = [(name, rules[name]) for name in rule_order(docs, rules, sample_rows)]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text").to_pylist():
            doc = Measured(text)
            failed = base_failed(doc)
            by = "base" if failed else next((name for name, rule in cascade if rule(doc)), None)
            rows.append((len(doc.words), doc.word_chars, doc.n_symbols, doc.n_dup_lines, doc.n_repeat_words,
                         failed, by is None, by))
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                 "rejected_by"]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v, k) for v, k in zip(zip(*rows), kinds))], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_batch(run), "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                        "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
