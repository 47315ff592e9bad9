"""Run NumPy code on a text column in Arrow slices of a few megabytes.

Spark strings can contain invalid UTF-8; those bytes are converted to replacement characters.
"""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import ColumnOrName
from salesmart.llm.arrays import split_by_budget

# Intermediate arrays are about 20x the size of the input text, so this bounds task memory.
SLICE_BYTES = 2**21
_ROW_BYTES = 64


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes without splitting any text."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    for start, end in split_by_budget(row_sizes, slice_bytes):
        yield texts[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF that returns one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and run it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(F.make_valid_utf8(text))


def map_slices(
    func: Callable[[pa.Array], pa.RecordBatch],
    documents: DataFrame,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``text`` and return its output rows, e.g. partial counts."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, iter_slices(batch.column(0), slice_bytes))
        pa.default_memory_pool().release_unused()

    return documents.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        apply, schema
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class, which may not be installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
