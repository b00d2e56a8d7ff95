"""Removal of passages that repeat, by column-wise suffix sorting.

A byte is removed when a string of ``length`` bytes covers it that also starts
earlier: in a document with a smaller id, or further up in the same one.

1. Of documents with equal texts only the first is looked at from here on.
2. Every window of ``length`` bytes is assigned to its anchor, the 32-byte string
   in it with the smallest hash (the first of equals).  Equal windows have equal
   anchors at equal places, so repeats can only lie among windows of anchors that
   occur more than once.  Windows next to each other mostly share an anchor and
   travel as one stretch of text.
3. The stretches of each anchor are aligned at it and suffix-sorted together.
   Columns are inserted from right to left, one symbol per stretch and round: the
   order of the suffixes follows from the symbols and the order of the round
   before (the symbols in that order are a column of the collection's
   Burrows-Wheeler transform), and so do the common prefixes of neighbours.
   Neighbours that share ``length`` symbols are equal windows.  Sorted stretches
   arrive as a stream from Spark's shuffle files; of an anchor with very many,
   only those with a new window are kept in memory.

Defined results: a NULL text is an empty one; texts shorter than ``length`` lose
nothing; ``doc_id`` must be unique and not NULL; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.llm.shared import per_batch, read_table, saved

ANCHOR = 32
_STEP = 1 << 19  # windows looked at together in a long text
_BITS = 10  # of a stretch's place for each of its number of windows and the way to its anchor
_MIX = np.uint64(0x9E3779B97F4A7C15)


def anchored_stretches(data: np.ndarray, length: int) -> np.ndarray:
    """Rows ``anchor hash, first window, windows, bytes from there to the anchor``
    that cover every window of a text once."""
    out = []
    for begin in range(0, len(data) - length + 1, _STEP):
        part = data[begin:begin + _STEP + length - 1]
        value, size = (part.astype(np.uint64) + np.uint64(1)) * _MIX, 1
        while size < ANCHOR:  # hash of 2, 4, ... bytes from each position on
            value = (value[:-size] ^ (value[:-size] >> np.uint64(31))) * _MIX + value[size:]
            size *= 2
        value ^= value >> np.uint64(32)
        value *= _MIX
        # The place in the low bits makes the first of equal hashes the smallest.
        least = value >> np.uint64(20) << np.uint64(20) | np.arange(len(value), dtype=np.uint64)
        span, size = length - ANCHOR + 1, 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < span:
            least = np.minimum(least[:size - span], least[span - size:])
        at = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1))
        out.append(np.stack([value[at[first]].view(np.int64), first + begin,
                             np.diff(np.append(first, len(at))), at[first] - first]))
    return np.hstack(out) if out else np.zeros((4, 0), np.int64)


def repeated_windows(anchors: np.ndarray, texts: list[bytes], lead: np.ndarray, length: int) -> np.ndarray:
    """For each stretch (row) and window column, whether a window is there that an
    earlier stretch of the same anchor holds, too.  Stretches come sorted by
    anchor; column 0 is the leftmost place a window can have."""
    places = length - ANCHOR + 1
    sizes = np.array([len(t) for t in texts])
    offset = places - 1 - lead
    row = np.repeat(np.arange(len(texts)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes - offset, sizes)
    symbols = np.zeros((places - 1 + length, len(texts)), np.uint8)
    symbols[column, row] = np.frombuffer(b"".join(texts), np.uint8)
    group = np.cumsum(np.concatenate(([0], np.diff(anchors) != 0))) << 8
    found = np.zeros((places, len(texts)), bool)
    order, common = np.arange(len(texts)), np.zeros(len(texts) + 1, np.int16)
    common[1:-1] = np.where(np.diff(group) == 0, length, 0)  # empty suffixes are equal
    for j in range(len(symbols) - 1, -1, -1):
        key = group + symbols[j, order]
        moved = np.argsort(key, kind="stable")
        same = np.flatnonzero(np.diff(key[moved]) == 0) + 1
        # Of two neighbours now, the least common prefix between their former places, and one.
        between = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
        fresh = np.zeros_like(common)
        if len(same):
            fresh[same] = np.minimum(np.minimum.reduceat(common, between)[::2] + 1, length)
        order, common = order[moved], fresh
        if j < places:
            here = (offset[order] <= j) & (j + length <= offset[order] + sizes[order])
            equal = np.cumsum(common[:-1] < length)[here]
            if len(equal):
                rows = order[here]
                starts = np.flatnonzero(np.diff(equal, prepend=-1))
                first = np.minimum.reduceat(rows, starts)
                found[j, rows] = rows != np.repeat(first, np.diff(np.append(starts, len(rows))))
    return found.T


def _stretches(length: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, found = [], []
        for doc_id, text, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "copy"))):
            if not copy and text:
                found.append(anchored_stretches(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), length))
                ids.append(np.full(found[-1].shape[1], doc_id, np.int64))
        anchor, start, windows, lead = np.hstack(found) if found else np.zeros((4, 0), np.int64)
        place = (start << _BITS | windows) << _BITS | lead
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids) if ids else start), pa.array(anchor),
                                           pa.array(place)], names=["doc_id", "anchor", "place"])
    return run


def _cut(length: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "parts"))):
            if parts:
                raw, low = text.encode("utf-8", "surrogatepass"), (1 << _BITS) - 1
                for part in parts:
                    start, windows, lead = (part["place"] >> 2 * _BITS, part["place"] >> _BITS & low, part["place"] & low)
                    rows.append((part["anchor"], doc_id, start, lead, raw[start:start + windows + length - 1]))
        return pa.RecordBatch.from_arrays(
            [pa.array(v, k) for v, k in zip(zip(*rows) if rows else [[]] * 5, [pa.int64()] * 4 + [pa.binary()])],
            names=["anchor", "doc_id", "start", "lead", "part"])
    return run


def _removed_ranges(length: int, together: int = 40_000):
    """Byte ranges that repeat, from stretches sorted by anchor, document and start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # earlier stretches of the last anchor that hold new windows
        for batch in _regrouped(batches, together):
            old = kept.num_rows if kept else 0
            table = pa.concat_tables([kept, batch]) if old else batch
            anchors, lead = (table[c].to_numpy() for c in ("anchor", "lead"))
            found = repeated_windows(anchors, table["part"].to_pylist(), lead, length)
            windows = np.array([len(p) for p in table["part"].to_pylist()]) - length + 1
            kept = table.filter(pa.array((anchors == anchors[-1]) & (found.sum(axis=1) < windows)))
            edges = np.diff(found[old:].astype(np.int8), axis=1, prepend=0, append=0)
            row, begin = np.nonzero(edges == 1)
            end = np.nonzero(edges == -1)[1]
            base = table["start"].to_numpy()[old:] - (length - ANCHOR) + lead[old:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["doc_id"].to_numpy()[old:][row]), pa.array(base[row] + begin),
                 pa.array(base[row] + end + length - 1)], names=["doc_id", "from", "to"])
    return run


def _regrouped(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    waiting, count = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            waiting.append(batch.slice(at, rows))
            count += waiting[-1].num_rows
            if count >= rows:
                yield pa.Table.from_batches(waiting)
                waiting, count = [], 0
    if count:
        yield pa.Table.from_batches(waiting)


def merged_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps; those that touch become one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _digest(length: int):
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, copy, ranges in zip(*(batch.column(c).to_pylist() for c in ("text", "copy", "ranges"))):
            raw = (text or "").encode("utf-8", "surrogatepass")
            spans = merged_ranges([(r["from"], r["to"]) for r in ranges or ()])
            if copy and len(raw) >= length:
                spans = [(0, len(raw))]
            digest, at = hashlib.sha256(), 0
            for begin, end in [*spans, (len(raw), len(raw))]:
                digest.update(raw[at:begin])
                at = end
            rows.append((len(raw), sum(b - a for a, b in spans), len(spans), digest.hexdigest(),
                         [{"from": a, "to": b} for a, b in spans]))
        kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v, k) for v, k in zip(zip(*rows), kinds))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])
    return run


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed`` of every
    document; ``removed`` lists the byte ranges to cut from its UTF-8 text."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    prints = texts.select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    firsts = prints.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = saved(prints.join(firsts, ["a", "b"]).filter("doc_id > first")
                   .select("doc_id", F.lit(True).alias("copy")), "copies")
    # Texts are joined by document id three times with tables that grow with the
    # documents; as merge joins these share one shuffle of the texts.
    stretches = texts.join(copies.hint("merge"), "doc_id", "left").mapInArrow(
        per_batch(_stretches(length)), "doc_id long, anchor long, place long")
    again = stretches.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).filter("n > 1")
    parts = again.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place")).alias("parts"))
    ranges = (texts.join(parts.hint("merge"), "doc_id", "left")
              .mapInArrow(per_batch(_cut(length)), "anchor long, doc_id long, start long, lead long, part binary")
              .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
              .mapInArrow(_removed_ranges(length), "doc_id long, from long, to long")
              .groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("ranges")))
    return texts.join(ranges.join(copies, "doc_id", "full").hint("merge"), "doc_id", "left").mapInArrow(
        per_batch(_digest(length)), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                    "removed array<struct<from: long, to: long>>")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that repeat."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
