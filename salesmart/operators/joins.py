"""Joins and unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only when both join inputs come
    directly from a shuffle and nothing downstream relies on the join's partitioning. An input that
    was just deduplicated or aggregated on the key, or a later ``groupBy`` on the key, silently
    disables that optimization. Adding the key's hash to the join keys forces dedicated shuffles,
    so skewed partitions can always be split. Spark still broadcasts ``lookup`` when its runtime
    size allows.

    Hashes do not compress, so the full hash is used only for composite keys, where it speeds up
    the sort. For a single key it is reduced to a nearly constant boolean.
    """
    keys = [on] if isinstance(on, str) else on
    shuffle_key = F.xxhash64(*keys)
    join_keys = ["_route", *keys]
    if len(keys) == 1:
        shuffle_key = shuffle_key != 0
        join_keys = [*keys, "_route"]
    left = df.withColumn("_route", shuffle_key)
    return left.join(lookup.withColumn("_route", shuffle_key), join_keys, how).drop(
        "_route"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
