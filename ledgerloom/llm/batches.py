"""Helpers for processing Arrow batches."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

TEXT_BYTES_PER_BATCH = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets its own limit.

    The JVM and Python both keep buffers several times the size of the largest batch. The setting
    is not restored afterwards, because plans are evaluated lazily.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, TEXT_BYTES_PER_BATCH)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of up to `TEXT_BYTES_PER_BATCH` of `text`, plus at most one row of any size."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]))[:-1]
        slice_starts = np.flatnonzero(
            np.diff(byte_offsets // TEXT_BYTES_PER_BATCH, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as its value. Plain broadcasts pickle classes only by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
