"""Mixing sources to target weights by Sainte-Laguë apportionment.

Documents are dealt to shards by a seeded hash.  In each shard the words of
every source form a line that is cut into blocks of (nearly) equal size, and
blocks are allotted to sources by highest quotients ``votes / (2 * seats + 1)``.
A seeded draw then picks which blocks are taken, and how often.  Blocks in a row are
taken together: documents lie in random order, so they are as good as single blocks,
and only the documents at both ends of the row are cut.

Defined results: a NULL text has no words; a NULL source is a source of its
own, ordered last; sources without words have target 0; an empty table gives an
empty result.  Equal seeds give equal results, whatever the row order.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.shared import WORD, read_table, saved

WEIGHTS = (5, 2, 1)


def source_targets(sizes: dict[str | None, int], weights: Sequence[int] = WEIGHTS,
                   max_repeats: int = 3) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order (None last) get the weights in turn and share
    the sum of all sizes; a target stops at ``max_repeats`` times its source's
    size and the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = sum(sizes.values()), list(order)
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] >= max_repeats * sizes[s] * total]
        if not full:
            targets |= {s: left * weight[s] / total for s in open_}
            break
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(max_repeats * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def apportion(votes: Sequence[float], seats: int, caps: Sequence[int]) -> list[int]:
    """Sainte-Laguë: each seat goes to the highest ``vote / (2 * own seats + 1)``
    (the first of equals), except where a party holds its cap."""
    spare = seats - len(votes) / 2
    # Rounding down from a divisor this large gives only seats that highest quotients win too.
    scale = spare / sum(votes) if spare > 0 and sum(votes) > 0 else 0
    won = [min(int(v * scale), cap) for v, cap in zip(votes, caps)]
    heap = [(-v / (2 * n + 1), i) for i, (v, n, cap) in enumerate(zip(votes, won, caps)) if n < cap and v > 0]
    heapq.heapify(heap)
    left = seats - sum(won)
    while left > 0 and heap:
        _, i = heapq.heappop(heap)
        won[i] += 1
        left -= 1
        if won[i] < caps[i]:
            heapq.heappush(heap, (-votes[i] / (2 * won[i] + 1), i))
    return won


def _take_blocks(size: np.ndarray, blocks: int, quota: int, rng: np.random.Generator
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw ``quota`` blocks of the line of documents of these sizes: the edges
    of the blocks, how often each is taken, and the words taken per document."""
    total = int(size.sum())
    edges = np.arange(blocks + 1, dtype=np.int64) * total // blocks
    times = np.full(blocks, quota // blocks, dtype=np.int64)
    times[(rng.integers(blocks) + np.arange(quota % blocks)) % blocks] += 1
    before = np.concatenate(([0], np.cumsum(times * np.diff(edges))))
    ends = np.concatenate(([0], np.cumsum(size)))
    at = np.clip(np.searchsorted(edges, ends, side="right") - 1, 0, blocks - 1)
    return edges, times, np.diff(before[at] + times[at] * (ends - edges[at]))


def _chosen_text(text: str, start: int, edges: np.ndarray, times: np.ndarray) -> list[str]:
    """One text per repeat: repeat k holds the blocks taken more than k times."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    first = int(np.searchsorted(edges, start, side="right")) - 1
    last = int(np.searchsorted(edges, start + len(spans), side="left"))
    out = []
    for k in range(int(times[first:last].max(initial=0))):
        runs: list[list[int]] = []
        for b in range(first, last):
            lo, hi = max(int(edges[b]) - start, 0), min(int(edges[b + 1]) - start, len(spans))
            if times[b] <= k or lo >= hi:
                continue
            if runs and runs[-1][1] == lo:
                runs[-1][1] = hi
            else:
                runs.append([lo, hi])
        if runs == [[0, len(spans)]]:
            out.append(text)
        elif runs:
            out.append("\n".join(text[spans[lo][0]:spans[hi - 1][1]] for lo, hi in runs))
    return out


def _mix_shard(pdf: pd.DataFrame, sources: dict, block_words: int, max_repeats: int, seed: int,
               columns: list[str] | None) -> pd.DataFrame:
    pdf = pdf.sort_values(["_mix_order", "_mix_size"], kind="stable")
    names = pdf["_mix_source"].where(pdf["_mix_source"].notna(), None)
    parts = {s: np.flatnonzero((names == s) if s is not None else names.isna())
             for s in sorted(set(names), key=lambda s: (s is None, s or ""))}
    size = pdf["_mix_size"].to_numpy(np.int64)
    live = [(s, rows, int(size[rows].sum())) for s, rows in parts.items() if size[rows].sum()]
    blocks = [-(-words // block_words) for _, _, words in live]
    votes = [sources[s][1] / sources[s][0] * n for (s, _, _), n in zip(live, blocks)]
    quotas = apportion(votes, round(sum(votes)), [max_repeats * n for n in blocks])
    taken = np.zeros(len(pdf), np.int64)
    texts: list[tuple[int, str]] = []
    for i, ((_, rows, _), n, quota) in enumerate(zip(live, blocks, quotas)):
        rng = np.random.default_rng([seed, int(pdf["_mix_shard"].iloc[0]), i])
        edges, times, taken[rows] = _take_blocks(size[rows], n, quota, rng)
        if columns:
            starts = np.cumsum(size[rows]) - size[rows]
            texts += [(r, t) for r, start in zip(rows, starts) if taken[r]
                      for t in _chosen_text(pdf["text"].iat[r], int(start), edges, times)]
    if columns:
        out = pdf.iloc[[r for r, _ in texts]][columns].copy()
        out["text"] = [t for _, t in texts]
        if "n_chars" in columns:
            out["n_chars"] = [len(t) for _, t in texts]
        return out
    return pd.DataFrame({
        "doc_id": pdf["doc_id"].to_numpy(), "size": size,
        "source_size": [sources[s][0] for s in names], "target": [sources[s][1] for s in names], "taken": taken})


def _sharded(docs: DataFrame, sizes: DataFrame, seed: int, shard_words: int, max_repeats: int):
    """Documents with their shard, and per source its size and target."""
    # One row per source reaches the driver, never per document.
    totals = {r["_mix_source"]: r["n"] for r in
              sizes.groupBy("_mix_source").agg(F.sum("_mix_size").alias("n")).collect()}
    targets = source_targets(totals, max_repeats=max_repeats)
    shards = max(1, -(-sum(totals.values()) // shard_words))
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.withColumn("_mix_order", order).withColumn(
        "_mix_shard", F.pmod(F.xxhash64("_mix_order", F.lit(1)), F.lit(shards)))
    return rows, {s: (n, targets[s]) for s, n in totals.items()}


def _with_size(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumns({"_mix_source": F.col("source"), "_mix_size": words})


def mix_sizes(docs: DataFrame, block_words: int = 64, max_repeats: int = 3, seed: int = 42,
              shard_words: int = 2_000_000) -> DataFrame:
    """How many words of each document the mix takes, repeats counted:
    ``doc_id, size, source_size, target, taken``."""
    sizes = saved(_with_size(docs).select("doc_id", "_mix_source", "_mix_size"), "mix-sizes")
    rows, sources = _sharded(sizes, sizes, seed, shard_words, max_repeats)
    return rows.groupBy("_mix_shard").applyInPandas(
        lambda pdf: _mix_shard(pdf, sources, block_words, max_repeats, seed, None),
        "doc_id long, size long, source_size long, target double, taken long")


def mix_documents(docs: DataFrame, block_words: int = 64, max_repeats: int = 3, seed: int = 42,
                  shard_words: int = 2_000_000) -> DataFrame:
    """The mixed documents, with the columns of ``docs``.

    A document whose blocks are all taken once comes back unchanged; one taken
    several times comes back as several rows, each holding the blocks taken at
    least that often; one without taken blocks is left out.
    """
    sized = _with_size(docs)
    rows, sources = _sharded(sized, sized, seed, shard_words, max_repeats)
    columns = docs.columns
    return rows.groupBy("_mix_shard").applyInPandas(
        lambda pdf: _mix_shard(pdf, sources, block_words, max_repeats, seed, columns), docs.schema)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mix_sizes(read_table(spark, tables_dir, "documents"))
