"""Token ids of documents in ORC files, in ascending order of document id.

ORC stores the ids with integer run-length encoding in stripes that tasks read
in parallel; row indexes and a Bloom filter on ``doc_id`` let a reader skip
stripes without the wanted documents.

Defined results: a NULL text is an empty one and holds only the end id; rows
with equal or NULL ids are all kept, next to each other (NULL first); an empty
table gives an empty folder that reads back as an empty table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurelens.llm.shared import per_batch, read_table
from lurelens.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Letters, then any other ASCII character but an apostrophe, which may start a token like 's.
LETTERS_FIRST = r"(?s)^(?P<word>[A-Za-z]+)(?P<end>[\x00-&(-@\[-`{-\x7F].*)$"
STORED = "position long, doc_id long, n_tokens long, ids array<int>"


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values))


class PieceEncoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct piece once.

    Such a tokenizer never merges across the start of a word, so a text may be
    cut before every space that a non-space character follows, and the ids of
    its pieces joined.  A text with a space before other white space or at its end,
    or with the string of a special token, is encoded in one go.  Pieces and their
    ids are kept from batch to batch, up to ``kept_bytes``.
    """

    def __init__(self, path: str, kept_bytes: int = 8 << 20):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.kept_bytes = kept_bytes
        self.pieces, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def after_space(self, pieces: list[str], together: int = 500) -> pa.ListArray:
        """The ids of each piece with a space before it.  Many are encoded at a time;
        each starts at a token that holds a space."""
        values, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for k in range(0, len(pieces), together):
            some = [f" {p}" for p in pieces[k:k + together]]
            rows = self.whole(["".join(some)])
            starts = np.flatnonzero(self.opens[rows[0]])
            if len(starts) == len(some):
                sizes.append(np.diff(starts, append=len(rows[0])))
            else:
                rows = self.whole(some)
                sizes.append(np.array([len(r) for r in rows]))
            values += rows
        return _lists(np.concatenate(values), np.concatenate(sizes))

    def fresh_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of pieces with a space before them.  A piece like ``word,`` is cut after
        its letters, where no token crosses, so that word and ending are encoded once each."""
        cut = pc.extract_regex(pieces, LETTERS_FIRST)
        words = pc.coalesce(pc.struct_field(cut, "word"), pieces).dictionary_encode()
        ends = pc.fill_null(pc.struct_field(cut, "end"), "").dictionary_encode()
        end_ids = self.whole(ends.dictionary.to_pylist())
        table = pa.concat_arrays([self.after_space(words.dictionary.to_pylist()),
                                  _lists(np.concatenate([np.zeros(0, np.int32), *end_ids]), np.array([*map(len, end_ids)], np.int64))])
        order = np.stack([words.indices.to_numpy(), ends.indices.to_numpy() + len(words.dictionary)], axis=1)
        joined = table.take(pa.array(order.ravel()))
        return pa.ListArray.from_arrays(joined.offsets.take(pa.array(np.arange(0, len(joined) + 1, 2))), joined.values)

    def uncut(self, texts: pa.Array) -> pa.Array:
        """Which texts must be encoded in one go."""
        found = pc.or_(pc.match_substring_regex(texts, r" \s"), pc.ends_with(texts, " "))
        for token in self.special:
            found = pc.or_(found, pc.match_substring(texts, token))
        return found

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text (NULL: empty), followed by ``end_id``."""
        n = len(texts)
        texts = pc.fill_null(texts, "")
        uncut = self.uncut(texts)
        split = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
        cuts = split.offsets.to_numpy().astype(np.int64)
        cuts -= cuts[0]
        found = split.flatten().dictionary_encode()
        known = pc.index_in(found.dictionary, value_set=self.pieces)
        new = known.is_null()
        fresh = found.dictionary.filter(new)
        fresh_ids = self.fresh_pieces(fresh)
        heads = self.whole(pc.if_else(uncut, texts, pc.list_element(split, 0)).to_pylist())

        # One table of id lists: kept pieces, fresh ones, the texts' beginnings, the end.
        table = pa.concat_arrays([self.ids, fresh_ids, _lists(np.concatenate([*heads, np.array([end_id], np.int32)]),
                                                             np.array([*map(len, heads), 1]))])
        place = known.fill_null(0).to_numpy().astype(np.int64)
        place[new.to_numpy(zero_copy_only=False)] = len(self.ids) + np.arange(len(fresh))
        row = np.arange(n)
        order = np.empty(cuts[-1] + n, np.int64)
        order[np.arange(cuts[-1]) + np.repeat(row, np.diff(cuts))] = place[found.indices.to_numpy()]
        order[cuts[:-1] + row] = len(table) - 1 - n + row
        order[cuts[1:] + row] = len(table) - 1
        joined = table.take(pa.array(order))

        if self.pieces.nbytes + self.ids.nbytes > self.kept_bytes:
            # Start again from all pieces of this batch, so frequent ones stay.
            self.pieces, self.ids = found.dictionary, table.take(pa.array(place))
        else:
            self.pieces, self.ids = pa.concat_arrays([self.pieces, fresh]), pa.concat_arrays([self.ids, fresh_ids])
        bounds = joined.offsets.to_numpy()[np.append(cuts[:-1] + row, len(order))]
        return pa.ListArray.from_arrays(pa.array(bounds), joined.values)


def _encode_rows(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_path)

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = encoder.encode(batch.column("text"), end_id)
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids.value_lengths().cast(pa.int64()), ids],
                                              names=["doc_id", "n_tokens", "ids"])
        yield from per_batch(encode, 2000)(batches)
    return run


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 0) -> None:
    """Encode every text and write ``position, doc_id, n_tokens, ids`` as ORC.

    ``position`` ascends with the document id over all files; ``end_id`` closes
    every document.  The tokenizer file must exist at the same path on every
    executor; by default it is the one in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode_rows(tokenizer_path, end_id), "doc_id long, n_tokens long, ids array<int>")
     .select(F.monotonically_increasing_id().alias("position"), "doc_id", "n_tokens", "ids")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.stripe.size", str(16 << 20)).option("compression", "zstd").orc(path))


def read_token_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows; with ``doc_ids`` only those documents, skipping the
    stripes whose statistics or Bloom filters exclude them."""
    stored = spark.read.schema(STORED).orc(path)
    return stored if doc_ids is None else stored.filter(F.col("doc_id").isin(doc_ids))


def _digest(batch: pa.RecordBatch) -> pa.RecordBatch:
    lists = batch.column("ids")
    ids, offsets = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
    crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
    return pa.RecordBatch.from_arrays(
        [batch.column("position"), batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)),
         pa.array(crc, pa.int64())], names=["position", "doc_id", "n_tokens", "ids_crc32"])


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document lies in the stream of all ids, with a checksum:
    ``doc_id, start, n_tokens, ids_crc32``."""
    # The upper bits of a position number the file's place in the order; one
    # total per file shifts the running sums, so no task needs all documents.
    part = F.shiftright("position", 33).alias("part")
    totals = read_token_ids(spark, path).groupBy(part).agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rows = (read_token_ids(spark, path).select("position", "doc_id", "ids")
            .mapInArrow(per_batch(_digest), "position long, doc_id long, n_tokens long, ids_crc32 long"))
    running = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("position")) - F.col("n_tokens")
    return (rows.withColumn("part", part).join(before, "part")
            .select("doc_id", (F.col("before") + running).alias("start"), "n_tokens", "ids_crc32"))


def tokenized(docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to the shared work folder and list them."""
    path = scratch_path(docs.sparkSession, "token-ids")
    write_token_ids(docs, path)
    return token_spans(docs.sparkSession, path)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of every document and list what the files hold."""
    return tokenized(read_table(spark, tables_dir, "documents"))
