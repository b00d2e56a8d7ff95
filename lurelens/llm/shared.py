"""Helpers that several operators use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lurelens.session import scratch_path

# A word is a run of characters other than ASCII white space.  On UTF-8 bytes
# this is what bytes.split() separates by.
WORD = r"[^\x20\x09-\x0D]+"


_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` unsigned 64-bit values from each position on."""
    n = max(0, len(values) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ values[k:k + n]) * _FACTOR
        out ^= out >> np.uint64(29)
    return out


def row_hashes(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of a table of unsigned 64-bit values."""
    return window_hashes(values.ravel(), values.shape[1])[::values.shape[1]]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared work folder and read
    it back: later steps reuse it, and lost executors never recompute it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_batch(fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], rows: int = 1000
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that applies ``fn`` to slices of at most
    ``rows`` rows, which bounds the memory of a task.  Arrow gives freed memory back
    after every batch: Spark keeps Python workers from task to task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = fn(batch.slice(start, rows))
                if out is not None and out.num_rows:
                    yield out
            batch = out = None
            pa.default_memory_pool().release_unused()
    return run
