"""Helpers for processing Arrow batches of text with bounded memory."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to `SLICE_BYTES` for jobs that run inside this context.

    By default a batch has 10,000 rows, and each task holds several off-heap copies
    of it. The original session setting is restored on exit.
    """
    original_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, original_limit)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `column` exceeds `SLICE_BYTES` by at most one value.

    Python workers are reused across tasks, so unused memory is released to the OS at the end.
    """
    for batch in batches:
        start_offsets = byte_offsets(batch[column])[:-1]
        start_rows = np.unique(start_offsets // SLICE_BYTES, return_index=True)[1]
        for start, end in pairwise([*start_rows, batch.num_rows]):
            yield batch.slice(start, end - start)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _raw_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1].astype(
        np.int64, copy=False
    )


def byte_offsets(values: pa.Array) -> np.ndarray:
    """Return each string or binary value's offset in `values_buffer`, plus the final end offset."""
    offsets = _raw_offsets(values)
    return offsets - offsets[0]


def values_buffer(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the bytes of a string or binary array."""
    offsets = _raw_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def array_from_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Wrap `data` in a large string or binary array. `offsets` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(data.itemsize)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return 0, 1, ..., size - 1 for each size, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
