"""Shared pieces: table reads, bounded text batches and streams of whole groups."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelquant.config import checkpoint_root, ship_library
from panelquant.sources.tables import table_path

# Join sides are broadcast up to this measured size and shuffled beyond it.
BROADCAST_BYTES = 16 << 20
# Text handled at once in a Python task; a single longer text is a batch of its own.
BATCH_BYTES = 8 << 20
# Whether Spark deletes shuffle files at the end of a query instead of at some later garbage collection.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def in_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package available on the executors.

    Python workers live on between tasks, so each hands back the memory its batches took.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(batches)
        pa.default_memory_pool().release_unused()
        # NumPy and Python free into the C library's heap, which only glibc can be told to hand back.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut and the files of its shuffles freed."""
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def join_side(df: DataFrame) -> DataFrame:
    """``df``, which should be materialised, to be broadcast in a join if it is small.

    Otherwise both sides are shuffled, and adaptive execution splits a key that
    holds many rows.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def text_batches(batches: Iterable[pa.RecordBatch], column: str = "text",
                 limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes (of a list column: items) of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        lengths = pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for lo, hi in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
            yield batch.slice(lo, hi - lo)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of a string column, null as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 1 << 17) -> Iterator[pa.Table]:
    """Tables of ``rows`` rows or more in which no value of the sorted column ``key`` is cut."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
            count = batch.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def shared_block_masks(bits: int) -> list[int]:
    """Masks of every choice of two blocks out of ``bits`` + 2 that 64 bits are cut into.

    Two numbers that differ in up to ``bits`` bits agree under at least one mask.
    """
    edges = np.linspace(0, 64, bits + 3).astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(a | b) for a, b in combinations(blocks, 2)]
