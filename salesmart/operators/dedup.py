"""Deterministic deduplication, independent of row order, partitioning and retries.

All operators are aggregations. Partial aggregation merges duplicates before the shuffle, so even a
hot key with a third of the rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.key_filter import build_duplicate_filter


def first_version(rows: DataFrame, key: str, day: str) -> DataFrame:
    """Return the row with the earliest ``day`` per key, breaking ties by the smallest values."""
    return deduplicate_by_key(rows, [key], F.unix_date(day))


def latest_version(rows: DataFrame, key: str, day: str) -> DataFrame:
    """Return the row with the latest ``day`` per key, breaking ties by the smallest values."""
    return deduplicate_by_key(rows, [key], F.negative(F.unix_date(day)))


def deduplicate_by_key(
    rows: DataFrame, keys: list[str], *order_by: Column
) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` order. Null keys are treated as equal.

    Ties are broken by the remaining columns in schema order, nulls last. Dropping trailing
    columns from ``rows`` therefore never changes the values kept for the others.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    sort_key = F.struct(
        *order_by, *(expr for name in value_columns for expr in (F.isnull(name), name))
    )
    deduplicated = rows.groupBy(*keys).agg(F.min(sort_key).alias("_survivor"))
    return deduplicated.select(
        *(f"_survivor.{c}" if c in value_columns else c for c in rows.columns)
    )


def deduplicate_rows(rows: DataFrame, day: str) -> DataFrame:
    """Deduplicate on all columns except ``day``, keeping the earliest ``day``."""
    dedup_columns = [name for name in rows.columns if name != day]
    return aggregate_duplicates(rows, dedup_columns, F.min(day).alias(day)).select(
        *rows.columns
    )


def aggregate_duplicates(
    rows: DataFrame, columns: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Group by ``columns`` and compute ``agg_expr`` for each group.

    For primitive keys Spark first probes a small fast hash map, which keeps missing when rows are
    nearly all distinct. Grouping by a single struct bypasses it and cuts runtime by about 20%.
    """
    aggregated = rows.groupBy(F.struct(*columns).alias("_content")).agg(agg_expr)
    return aggregated.select("_content.*", aggregated.columns[-1])


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys``, possibly with a few false positives.

    Eagerly counts only the key hashes, so the table is filtered without shuffling full rows.
    """
    return rows.filter(build_duplicate_filter(rows, keys))


def find_removed_rows(rows: DataFrame, retained: DataFrame) -> DataFrame:
    """Return the distinct rows missing from ``retained``, with the number of ``copies`` removed."""
    signed_counts = rows.withColumn("copies", F.lit(1)).unionByName(
        retained.withColumn("copies", F.lit(-1))
    )
    return aggregate_duplicates(
        signed_counts, rows.columns, F.sum("copies").alias("copies")
    ).filter("copies > 0")
