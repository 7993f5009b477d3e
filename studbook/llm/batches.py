"""Helpers for running NumPy and Arrow code on size-bounded chunks of text."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from studbook.session import settings

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use about 20 times as much memory as their input text.
CHUNK_BYTES = 2 * 1024**2


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to a few chunks each.

    A batch is held in both the Python worker and executor off-heap memory, where it cannot spill.
    """
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}
    )


def release_unused_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS, or the process stays at its peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + limit
        stop = max(int(np.searchsorted(ends, max_end, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes of a string or binary array, never splitting values."""
    return iter_bounded_slices(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def map_chunks(
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to a string or binary column in an Arrow UDF, one chunk at a time."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch, limit):
                yield function(batch[chunk_slice])
                pa.default_memory_pool().release_unused()
        release_unused_memory()

    # Mark the UDF non-deterministic so Spark does not re-evaluate it for each filter on its result.
    return apply_in_chunks.asNondeterministic()(values)


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. The inverse of ``unpack_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a fixed-size model, with its class definition, to each worker once."""
    broadcast = spark.sparkContext.broadcast(_CloudpickleWrapper(model))
    release_unused_memory()
    return broadcast
