"""Check that surrogate keys are stable across loads and restarts; earlier extracts rely on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import coalesce_zero
from salesmart.operators.joins import union_all
from salesmart.plans.star_schema import FACT_SALES, GOLD_TABLES, GoldTable
from salesmart.plans.warehouse import Snapshot


def check_key_continuity(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Compare snapshots of one warehouse, oldest first, and return one row per gold table.

    ``rows_at_first`` comes from the first snapshot, ``row_count`` and ``distinct_keys`` from the
    last. ``changed_keys`` counts members whose surrogate key changed or that are missing from the
    last snapshot. Fact rows are identified only by surrogate key, so they count only when missing.
    """
    return union_all(
        _check_table_continuity(gold, [snapshot[gold] for snapshot in snapshots])
        for gold in GOLD_TABLES
    )


def _check_table_continuity(
    gold: GoldTable, snapshots: Sequence[DataFrame]
) -> DataFrame:
    key = F.col(gold.key)
    is_first = F.col("state") == 0
    is_last = F.col("state") == len(snapshots) - 1
    history = union_all(
        df.withColumn("state", F.lit(index)) for index, df in enumerate(snapshots)
    )
    member_stats = history.groupBy(
        gold.key if gold is FACT_SALES else gold.natural_key
    ).agg(
        F.count_if(is_first).alias("at_first"),
        F.count_if(is_last).alias("at_last"),
        F.max(F.when(is_last, key)).alias("last_key"),
        (F.min(key) != F.max(key)).alias("renumbered"),
    )
    return member_stats.agg(
        F.lit(gold.name).alias("table_name"),
        coalesce_zero(F.sum("at_first")).alias("rows_at_first"),
        coalesce_zero(F.sum("at_last")).alias("row_count"),
        (F.count if gold is FACT_SALES else F.count_distinct)("last_key").alias(
            "distinct_keys"
        ),
        F.count_if(F.col("renumbered") | (F.col("at_last") == 0)).alias("changed_keys"),
    )
