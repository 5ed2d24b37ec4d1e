"""Helpers for processing Arrow batches in Python workers with low, stable memory usage."""

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from kinledger.llm.ragged import sizes_to_offsets, find_runs

# Texts are processed in slices of about this size so that a worker's arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Spark's default batches are much larger, and several copies of each are held off-heap.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Release freed memory to the OS. Reused workers would otherwise retain the peak memory of earlier tasks."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the session's Arrow batch size unless it was set explicitly. This does not affect results."""
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Group consecutive rows into slices of about `slice_bytes`. Oversized values are never split."""
    offsets = sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    return [
        slice(start, start + size)
        for start, size in zip(*find_runs(offsets // slice_bytes), strict=True)
    ]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run a memory-intensive function with `mapInArrow` on small batches, then release unused memory."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df)
    return df.mapInArrow(apply, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to row slices sized by `text` bytes. `func` returns a dict of columns with any number of rows."""

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]))

    return map_batches(df, apply, schema)


def map_text_column(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply `func` to slices of the `text` column as an Arrow UDF. It must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield func(texts[row_slice])
        release_memory()

    limit_arrow_batch_size(df)
    return arrow_udf(apply, data_type)("text")
