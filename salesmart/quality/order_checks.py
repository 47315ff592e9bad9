"""Consistency checks for orders that pass cleaning but are logically invalid."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import APPROVED_AT, DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from salesmart.functions import money
from salesmart.functions.dates import seconds_between
from salesmart.plans.silver import Silver, from_exports

LIFECYCLE_TIMESTAMPS = (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)


def times_out_of_sequence(silver: Silver) -> DataFrame:
    """Return each order lifecycle ``step`` timestamped before a step that should precede it.

    These orders distort delivery time metrics, which exclude orders delivered before purchase.
    """
    time_deltas = [
        F.struct(
            F.lit(later).alias("step"),
            F.lit(earlier).alias("dated_before"),
            seconds_between(later, earlier).alias("seconds_early"),
        )
        for earlier, later in combinations(LIFECYCLE_TIMESTAMPS, 2)
    ]
    orders = silver.table("orders", "order_id", *LIFECYCLE_TIMESTAMPS)
    return orders.select("order_id", F.inline(F.array(*time_deltas))).filter(
        "seconds_early > 0"
    )


def double_counted_lines(silver: Silver) -> DataFrame:
    """Find order lines counted more than once because they were resent with different raw values.

    ``excess_revenue`` is the sum of a line's prices across versions minus the highest price.
    """
    items = silver.table("order_items", "order_id", "order_item_id", "price")
    excess_revenue = money.round_to_cents(
        money.add(money.exact_sum("price"), -F.max("price"))
    )
    return (
        items.filter(F.isnotnull("order_item_id"))
        .groupBy("order_id", "order_item_id")
        .agg(F.count("*").alias("versions"), excess_revenue.alias("excess_revenue"))
        .filter("versions > 1")
    )


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exported orders with out-of-sequence purchase, approval, shipping or delivery times."""
    return times_out_of_sequence(from_exports(spark, data_dir))


def repeated_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exported order lines duplicated in the fact table, with the resulting excess revenue."""
    return double_counted_lines(from_exports(spark, data_dir))
