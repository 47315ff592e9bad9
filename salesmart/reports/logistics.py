"""Logistics reports: delivery times and open order backlog."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.datasets import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from salesmart.functions.dates import SECONDS_PER_DAY, as_date, seconds_between
from salesmart.functions.text import as_label
from salesmart.operators.joins import skew_safe_join
from salesmart.operators.ordering import quantile, with_running_totals
from salesmart.operators.series import fill_gaps
from salesmart.plans.dimensions import with_attributes
from salesmart.plans.facts import build_order_headers
from salesmart.plans.silver import Silver, from_exports
from salesmart.plans.star_schema import DIM_SELLER
from salesmart.reports.service import is_late_delivery

ROUTE_COLUMNS = ["seller_state", "customer_state"]
ABANDONED_STATUSES = ("canceled", "unavailable")


def route_times(silver: Silver) -> DataFrame:
    """Return the mean, exact median and exact 90th percentile of delivery days per route.

    An order counts once on each of its routes. The quantiles come from running totals over a
    histogram of durations, so a skewed route is never processed by a single task.
    """
    order_sellers = silver.table("order_items", "order_id", "seller_id").distinct()
    origins = (
        with_attributes(order_sellers, silver, DIM_SELLER, "seller_state")
        .filter(F.isnotnull("seller_state"))
        .select("order_id", "seller_state")
        .distinct()
    )
    deliveries = build_order_headers(
        silver, PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT, "customer_state"
    ).select(
        "order_id",
        "customer_state",
        seconds_between(PURCHASED_AT, DELIVERED_AT).alias("seconds"),
        is_late_delivery().alias("late"),
    )
    histogram = (
        skew_safe_join(
            origins,
            deliveries.filter("seconds >= 0 AND customer_state IS NOT NULL"),
            "order_id",
        )
        .groupBy(*ROUTE_COLUMNS, "seconds")
        .agg(F.count("*").alias("orders"), F.count_if("late").alias("late_orders"))
    )
    mean_seconds = F.sum(F.col("seconds").cast("double") * F.col("orders")) / F.sum(
        "orders"
    )
    return (
        with_running_totals(histogram, ["seconds"], {"orders": "orders"}, ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("orders").alias("orders"),
            (mean_seconds / SECONDS_PER_DAY).alias("mean_days"),
            (quantile("seconds", "orders", Fraction(1, 2)) / SECONDS_PER_DAY).alias(
                "median_days"
            ),
            (quantile("seconds", "orders", Fraction(9, 10)) / SECONDS_PER_DAY).alias(
                "p90_days"
            ),
            F.sum("late_orders").alias("late_orders"),
        )
    )


def backlog(silver: Silver) -> DataFrame:
    """Return daily counts of open (placed but undelivered) and overdue orders.

    To avoid exploding an order into one row per open day, each order emits a +1 delta on the day
    it opens or becomes overdue and a -1 delta on the day it is delivered. The counts are running
    totals of these deltas over the calendar, one row per day.
    """
    orders = silver.table(
        "orders", "order_status", PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT
    )
    is_abandoned = as_label("order_status").isin(*ABANDONED_STATUSES).eqNullSafe(True)
    order_dates = orders.filter(F.isnotnull(PURCHASED_AT) & ~is_abandoned).select(
        as_date(PURCHASED_AT).alias("placed"),
        as_date(DELIVERED_AT).alias("arrived"),
        F.date_add(as_date(ESTIMATED_DELIVERY_AT), 1).alias("due"),
    )
    purchase_date = F.col("placed")
    delivery_date = F.col("arrived")
    overdue_date = _clamp_min_date(F.col("due"), purchase_date)

    def build_delta(
        event_date: Column, opened: int = 0, closed: int = 0, overdue: int = 0
    ) -> Column:
        return F.struct(
            event_date.alias("full_date"),
            F.lit(opened).alias("opened"),
            F.lit(closed).alias("closed"),
            F.lit(overdue).alias("overdue"),
        )

    deltas = F.array(
        build_delta(purchase_date, opened=1),
        build_delta(_clamp_min_date(delivery_date, purchase_date), closed=1),
        build_delta(overdue_date, overdue=1),
        build_delta(_clamp_min_date(delivery_date, overdue_date), overdue=-1),
    )
    daily_deltas = (
        order_dates.select(F.inline(deltas))
        .groupBy("full_date")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "closed", "overdue")))
        .withColumn(
            "last_purchase", F.expr("max(if(opened > 0, full_date, NULL)) OVER ()")
        )
        .filter("full_date <= last_purchase")
        .drop("last_purchase")
    )
    running_window = Window.orderBy("full_date")
    return fill_gaps(daily_deltas, "full_date", "day").select(
        "full_date",
        F.sum(F.col("opened") - F.col("closed"))
        .over(running_window)
        .alias("open_orders"),
        F.sum("overdue").over(running_window).alias("overdue_orders"),
    )


def _clamp_min_date(date_col: Column, min_date: Column) -> Column:
    """Return the later of two dates. Unlike ``greatest``, return null if either is null."""
    return F.when(date_col < min_date, min_date).when(date_col >= min_date, date_col)


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and late orders by seller state and customer state."""
    return route_times(from_exports(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily open and overdue order counts for an export folder."""
    return backlog(from_exports(spark, data_dir))
