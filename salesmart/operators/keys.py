"""Surrogate key generation without a central sequence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.scratch import materialize


def generate_surrogate_keys(last_key: int) -> Column:
    """Generate a unique, positive key greater than ``last_key`` for each row.

    Each partition uses its own id range, so no sort, shuffle or second pass is needed, but keys
    have gaps. Values are nondeterministic until written: use this in the last step before a write
    and read the keys back from storage. On 63-bit overflow the key is null, which fails the
    required-column check and blocks publishing.
    """
    return F.try_add(F.monotonically_increasing_id() + 1, F.lit(max(last_key, 0)))


def with_dense_keys(df: DataFrame, key: str, last_key: int) -> DataFrame:
    """Add a ``key`` column of consecutive values after ``last_key``, without sorting the rows.

    Rows are materialized with per-partition ids, so the keys are stable across reads. The global
    window that computes the offsets processes only one row per partition.
    """
    id_columns = {"_task": F.spark_partition_id(), key: F.monotonically_increasing_id()}
    with_ids = materialize(df.withColumns(id_columns))
    partition_stats = with_ids.groupBy("_task").agg(
        F.count("*").alias("rows"), F.max(key).alias("last")
    )
    offset = (
        F.sum("rows").over(Window.orderBy("_task")) - F.col("last") + max(last_key, 0)
    )
    with_offsets = with_ids.join(
        materialize(partition_stats.select("_task", offset.alias("_shift"))), "_task"
    )
    return with_offsets.select((F.col(key) + F.col("_shift")).alias(key), *df.columns)
