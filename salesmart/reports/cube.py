"""Precomputed dashboard totals for every combination of month, state and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import CATEGORY
from salesmart.functions import money
from salesmart.functions.columns import ratio
from salesmart.functions.dates import month_start
from salesmart.plans.star import Star, describe, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT
from salesmart.sources.tables import save

MONTH, STATE = "month_start", "customer_state"


def cube(star: Star) -> DataFrame:
    """Aggregate items, exact distinct orders, revenue and mean score over all eight grouping sets.

    A plain cube with a distinct count would shuffle every item eight times. An order has one month
    and one state, so order counts are additive across those dimensions and only need computing
    with and without category. Each item is therefore expanded to two rows, and the remaining
    grouping sets are rolled up from that small aggregate.
    """
    items = describe(
        star.items("review_score", STATE), star, DIM_PRODUCT, CATEGORY, how="left"
    )
    pre_aggregated = (
        items.withColumn(MONTH, month_start("full_date"))
        .groupingSets(
            [[MONTH, STATE], [MONTH, STATE, CATEGORY]], MONTH, STATE, CATEGORY
        )
        .agg(
            (F.grouping(CATEGORY) == 0).alias("by_category"),
            F.count("*").alias("items_sold"),
            F.count_distinct("order_id").alias("orders"),
            money.exact_sum("price").alias("revenue"),
            F.sum("review_score").alias("scores"),
            F.count("review_score").alias("scored"),
        )
    )
    base_keys = ["by_category", CATEGORY]
    grouping_sets = [
        base_keys,
        [*base_keys, MONTH],
        [*base_keys, STATE],
        [*base_keys, MONTH, STATE],
    ]
    totals = pre_aggregated.groupingSets(grouping_sets, *base_keys, MONTH, STATE).agg(
        (F.grouping(MONTH) == 0).alias("by_month"),
        (F.grouping(STATE) == 0).alias("by_state"),
        F.sum("items_sold").alias("items_sold"),
        F.sum("orders").alias("orders"),
        money.total_or_zero("revenue").alias("revenue"),
        ratio(F.sum("scores"), F.sum("scored")).alias("mean_score"),
    )
    grouping_flags = ("by_month", "by_state", "by_category")
    metrics = ("items_sold", "orders", "revenue", "mean_score")
    return totals.select(*grouping_flags, MONTH, STATE, CATEGORY, *metrics)


def sales_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the dashboard's sales cube for an export folder."""
    return save(cube(from_exports(spark, data_dir)), out_dir, "sales_cube")
