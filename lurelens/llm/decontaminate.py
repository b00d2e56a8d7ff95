"""Benchmark decontamination by template windows.

Words are canonicalised: numbers, names (capitalised words) and units become typed
placeholders, other words lose case and punctuation.
Windows of canonical words are looked up in a hash table of the benchmark's
windows.  A run of matches along one alignment counts when a window of it is
verbatim.  Otherwise it rests on exchanged values and must fill each slot
consistently: wherever the benchmark repeats a value, the document repeats its
own.  So a question is found when its numbers and names were exchanged, too.  Windows of plain
words, without placeholders, are looked up as well, so exact copies are found
whatever their case.  An item counts as found when a third of it, or 25 words, matched:
a common phrase alone is no copy.

Defined results: items shorter than a window are found where all their words stand in
a row; those of less than four words, which occur in any text, only where they are the
whole document.  NULL and empty texts match nothing; repeated benchmark items are
reported each; an empty table on either side gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lurelens.llm.shared import WORD, per_batch, read_table, window_hashes

# An item is found when this share of its words matched, or this many.
SHARE, PASSAGE = 1 / 3, 25
# Items of fewer words are found as whole documents only.
PHRASE = 4
NUMBER, NAME, UNIT = np.array([1, 2, 3], np.uint64)
# Lower-case unit words that follow a number.
UNITS = frozenset("mm cm m km g kg t l ml s min h hour hours minute minutes second seconds day days week weeks month "
                  "months year years inch inches foot feet yard yards mile miles pound pounds lb lbs oz ounce ounces "
                  "gallon gallons litre litres liter liters metre metres meter meters percent % $ € £ dollar dollars "
                  "euro euros cent cents mph kmh km/h".split())
_STRIP = ".,;:!?\"'()[]{}*#&%$|<>"


def _plain(word: str) -> str:
    return (word.strip(_STRIP) or word).lower()


class Canonical:
    """Turns words into template ids; each distinct word is examined once."""

    def __init__(self, limit: int = 250_000):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.table = np.zeros((0, 4), np.uint64)

    def _examine(self, word: str) -> tuple[int, bool, bool, bool]:
        bare, low = word.strip(_STRIP), _plain(word)
        return (xxh3_64_intdigest(low) | 4, any(c.isdigit() for c in bare), bare[:1].isupper(), low in UNITS)

    def templates(self, words: list[str], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template ids and plain ids of the words, and which are slots; texts begin
        at ``starts``."""
        if len(self.number) > self.limit:
            self.clear()
        number = self.number
        ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
        if len(number) > len(self.table):
            fresh = list(number)[len(self.table):] if len(self.table) else list(number)
            self.table = np.vstack([self.table, np.array([self._examine(w) for w in fresh], np.uint64)])
        word, digits, capital, unit = self.table[ids].T
        first = np.zeros(len(words) + 1, bool)
        first[starts] = True
        after_number = np.concatenate(([False], (digits > 0)[:-1])) & ~first[:-1]
        kinds = [digits > 0, (unit > 0) & after_number, capital > 0]
        return np.select(kinds, [NUMBER, UNIT, NAME], word), word, reduce(np.logical_or, kinds)


def _split(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    rows = [(t or "").split() for t in texts]
    lengths = np.array([len(r) for r in rows], np.int64)
    return [w for r in rows for w in r], np.cumsum(lengths) - lengths, lengths


class BenchmarkIndex:
    """Windows of a block of benchmark items by hash."""

    def __init__(self, items: list[tuple[int, str | None]], size: int, literals: int):
        self.size, self.literals = size, literals
        self.words, starts, lengths = _split([text for _, text in items])
        templates, plain, self.slots = Canonical().templates(self.words, starts)
        self.item = {}
        self.short = set()  # lengths of items that no window fits in
        self.places: dict[int, list[int]] = defaultdict(list)  # window hash -> positions in words
        hashes = np.stack([window_hashes(templates, size), window_hashes(plain, size)], axis=1)
        fixed = np.concatenate(([0], np.cumsum(~self.slots)))
        for (item_id, _), start, length in zip(items, starts.tolist(), lengths.tolist()):
            for at in range(start, start + length - size + 1):
                template, plain_words = hashes[at].tolist()
                # Templates of few literal words would match much that is no copy.
                loose = fixed[at + size] - fixed[at] < literals
                for key in {plain_words} if loose else {template, plain_words}:
                    self.places[key].append(at)
                self.item[at] = (item_id, start, length)
            if 0 < length < size:
                self.places[int(window_hashes(plain[start:start + length], length)[0])].append(start)
                self.item[start] = (item_id, start, length)
                self.short.add(length)
        self.hashes = np.array(sorted(self.places), np.uint64)
        self.marks = np.zeros(1 << 22, bool)  # rules out most windows by one lookup
        self.marks[(self.hashes >> np.uint64(42)).astype(np.int64)] = True

    def _is_verbatim(self, place: int, width: int, words: list[str], at: int) -> bool:
        return all(_plain(a) == _plain(b) for a, b in zip(self.words[place:place + width], words[at:at + width]))

    def matches(self, words: list[str], hits: set[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        """``item_id``, matched words and exchanged slots of each item that the
        windows of one document, given as ``(position in words, hash)``, hold."""
        runs = defaultdict(list)
        for at, key in hits:
            for place in self.places[key]:
                runs[self.item[place], at - place].append(place)
        # Words left out or put in shift the rest of a copy, so runs of one item add up.
        found: dict[tuple[int, int, int], set[int]] = defaultdict(set)
        longest: dict[tuple[int, int, int], tuple[int, int]] = {}
        for (item, shift), places in runs.items():
            width = min(self.size, item[2])
            covered = {p + k for p in places for k in range(width)}
            filled: dict[str, set[str]] = defaultdict(set)
            for p in covered:
                if self.slots[p]:
                    filled[_plain(self.words[p])].add(_plain(words[p + shift]))
            if all(len(values) == 1 for values in filled.values()) or any(
                    self._is_verbatim(place, width, words, place + shift) for place in places):
                changed = sum(values != {value} for value, values in filled.items())
                found[item] |= covered
                longest[item] = max(longest.get(item, (0, 0)), (len(covered), changed))
        best: dict[int, tuple[int, int]] = {}
        for item, covered in found.items():
            if len(covered) >= min(SHARE * item[2], PASSAGE):
                best[item[0]] = max(best.get(item[0], (0, 0)), (len(covered), longest[item][1]))
        for item_id, (matched, changed) in best.items():
            yield item_id, matched, changed


def _matches_of(index: BenchmarkIndex, canonical: Canonical, texts: list[str | None]
                ) -> Iterator[tuple[int, int, int, int]]:
    """Row number, ``item_id``, matched words and exchanged slots of each match."""
    words, starts, lengths = _split(texts)
    templates, plain, _ = canonical.templates(words, starts)
    hits: dict[int, set[tuple[int, int]]] = defaultdict(set)
    ends = starts + lengths
    for ids, size in [(templates, index.size), (plain, index.size), *((plain, n) for n in sorted(index.short))]:
        hashes = window_hashes(ids, size)
        maybe = np.flatnonzero(index.marks[(hashes >> np.uint64(42)).astype(np.int64)])
        maybe = maybe[np.isin(hashes[maybe], index.hashes)]
        row = np.searchsorted(ends, maybe, side="right")
        inside = maybe + size <= ends[row]
        if size < PHRASE:
            inside &= lengths[row] == size
        for r, at in zip(row[inside].tolist(), maybe[inside].tolist()):
            hits[r].add((at, int(hashes[at])))
    for r, found in hits.items():
        for match in index.matches(words, found):
            yield r, *match


def _blocks(benchmark: DataFrame, window: int, literals: int, block_words: int) -> Iterator[BenchmarkIndex]:
    items = benchmark.select(F.col("item_id").cast("long"), "text",
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n"))
    count = max(1, -(-(items.agg(F.sum("n")).first()[0] or 0) // block_words))
    for k in range(count):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        yield BenchmarkIndex([(r.item_id, r.text) for r in part.collect()], window, literals)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 8, literals: int = 5,
                      block_words: int = 1_000_000) -> DataFrame:
    """``doc_id, item_id, matched_words, changed_slots`` for every benchmark item
    found in a document.

    ``window`` words must match, either exactly or as canonical words of which at
    least ``literals`` are no placeholders.  The benchmark is sent to the tasks in blocks of about
    ``block_words`` words, with one pass over the documents for each.
    """
    def finder(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            canonical = Canonical()

            def find(batch: pa.RecordBatch) -> pa.RecordBatch:
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[r], *match) for r, *match in
                        _matches_of(index, canonical, batch.column("text").to_pylist())]
                return pa.RecordBatch.from_arrays(
                    [pa.array(v, pa.int64()) for v in (zip(*rows) if rows else [[]] * 4)],
                    names=["doc_id", "item_id", "matched_words", "changed_slots"])
            yield from per_batch(find)(batches)
        return run

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return reduce(DataFrame.unionAll, [
        rows.mapInArrow(finder(index), "doc_id long, item_id long, matched_words long, changed_slots long")
        for index in _blocks(benchmark, window, literals, block_words)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 8, literals: int = 5,
                      block_words: int = 1_000_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    def dropper(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            canonical = Canonical()

            def drop(batch: pa.RecordBatch) -> pa.RecordBatch:
                keep = np.ones(batch.num_rows, bool)
                keep[[r for r, *_ in _matches_of(index, canonical, batch.column("text").to_pylist())]] = False
                return batch.filter(pa.array(keep))
            yield from per_batch(drop)(batches)
        return run

    for index in _blocks(benchmark, window, literals, block_words):
        docs = docs.mapInArrow(dropper(index), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
