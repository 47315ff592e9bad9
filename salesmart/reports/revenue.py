"""Revenue time series reports.

The item fact table repeats an order's payment on each of its items. The legacy dashboard query sums
that column, so it counts a payment once per item. ``by_month`` reproduces that metric for
compatibility with existing dashboards; order-grain revenue counts each payment once.

All reports start at order grain, so none needs a distinct count or an item-level join.
Window functions run over daily or monthly aggregates, never over individual orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.datasets import EXPORT_DATE, PURCHASED_AT
from salesmart.functions import money
from salesmart.functions.columns import ratio
from salesmart.functions.dates import calendar_columns, month_start
from salesmart.operators.series import fill_gaps
from salesmart.plans import silver
from salesmart.plans.facts import prepare_orders
from salesmart.plans.star import Star, from_exports


def by_month(star: Star) -> DataFrame:
    """Return orders and revenue per month, counting each order's payment once per item."""
    grouped = _get_order_payments(star).groupBy(
        *calendar_columns("full_date", "year", "month")
    )
    totals = grouped.agg(
        F.count("*").alias("orders"), _item_grain_revenue().alias("revenue")
    )
    return totals.orderBy("year", "month")


def by_month_per_order(star: Star) -> DataFrame:
    """Return orders, order-grain revenue and the mean value of paid orders per month."""
    grouped = _get_order_payments(star).groupBy(
        *calendar_columns("full_date", "year", "month")
    )
    totals = grouped.agg(
        F.count("*").alias("orders"),
        F.count("payment_value").alias("paid_orders"),
        money.total("payment_value").alias("revenue"),
    )
    return totals.withColumn("mean_order_value", ratio("revenue", "paid_orders"))


def by_quarter(star: Star) -> DataFrame:
    """Return orders, items sold, and both item-grain and order-grain revenue per quarter."""
    grouped = _get_order_payments(star).groupBy(
        *calendar_columns("full_date", "year", "quarter")
    )
    return grouped.agg(
        F.count("*").alias("orders"),
        F.sum("item_count").alias("items_sold"),
        _item_grain_revenue().alias("revenue"),
        money.total("payment_value").alias("order_grain_revenue"),
    )


def growth_by_state(star: Star) -> DataFrame:
    """Return each state's monthly revenue with MoM and YoY ratios and a running total."""
    orders = _get_order_payments(star, "customer_state").filter(
        F.isnotnull("customer_state")
    )
    grouped = orders.groupBy(
        "customer_state", month_start("full_date").alias("month_start")
    )
    totals = grouped.agg(money.total_or_zero("payment_value").alias("revenue"))
    state_window = Window.partitionBy("customer_state").orderBy("month_start")
    growth_columns = {
        "month_ratio": ratio("revenue", F.lag("revenue", 1).over(state_window)),
        "year_ratio": ratio("revenue", F.lag("revenue", 12).over(state_window)),
        "cumulative_revenue": money.exact_sum("revenue", over=state_window),
    }
    series = fill_gaps(totals, "month_start", "month", ["customer_state"])
    return series.withColumns(growth_columns)


def daily_trend(star: Star) -> DataFrame:
    """Return daily orders and revenue, with moving averages that are null for partial windows."""

    def compute_moving_average(days: int) -> Column:
        window = Window.orderBy("full_date").rowsBetween(1 - days, Window.currentRow)
        mean = money.exact_sum("revenue", over=window) / days
        return F.when(F.count("*").over(window) == days, mean)

    moving_averages = {
        "mean_7_days": compute_moving_average(7),
        "mean_28_days": compute_moving_average(28),
    }
    return _aggregate_daily_totals(star).withColumns(moving_averages)


def seasonality(star: Star) -> DataFrame:
    """Return mean daily revenue by month of year and weekday, and its ratio to the overall mean."""
    grouped = _aggregate_daily_totals(star).groupBy(
        *calendar_columns("full_date", "month", "day_of_week")
    )
    totals = grouped.agg(
        F.count("*").alias("days"),
        F.sum("orders").alias("orders"),
        money.exact_sum("revenue").alias("revenue"),
    )
    global_window = Window.partitionBy()
    mean = ratio("revenue", "days")
    total_days = F.sum("days").over(global_window)
    overall_mean = ratio(money.exact_sum("revenue", over=global_window), total_days)
    seasonality_columns = {
        "mean_revenue": mean,
        "seasonal_index": ratio(mean, overall_mean),
    }
    return totals.withColumns(seasonality_columns).drop("revenue")


def compute_restatement(tables: silver.Silver, as_of: date) -> DataFrame:
    """Compare monthly orders and revenue as known on ``as_of`` with their current values.

    Deduplication keeps the earliest export of every row. The point-in-time snapshot is therefore
    the subset of current silver rows exported by ``as_of``, so both are computed in one pass.
    """
    in_snapshot = F.col(EXPORT_DATE) <= as_of
    orders = prepare_orders(
        tables.table("orders", "order_id", PURCHASED_AT, EXPORT_DATE)
    )
    items_by_order = tables.table("order_items", "order_id", EXPORT_DATE).groupBy(
        "order_id"
    )
    payments = tables.table("payments", "order_id", "payment_value", EXPORT_DATE)
    payment_totals = payments.groupBy("order_id").agg(
        money.exact_sum(F.when(in_snapshot, F.col("payment_value"))).alias("paid_then"),
        money.exact_sum("payment_value").alias("paid_now"),
    )
    was_reported = in_snapshot & F.col("had_items")
    monthly_totals = (
        orders.filter(F.isnotnull("full_date"))
        .join(items_by_order.agg(F.bool_or(in_snapshot).alias("had_items")), "order_id")
        .join(payment_totals, "order_id", "left")
        .groupBy(*calendar_columns("full_date", "year", "month"))
        .agg(
            F.count_if(was_reported).alias("orders_then"),
            F.count("*").alias("orders_now"),
            money.total_or_zero(F.when(was_reported, F.col("paid_then"))).alias(
                "revenue_then"
            ),
            money.total_or_zero("paid_now").alias("revenue_now"),
        )
    )
    has_changed = F.expr("orders_then != orders_now OR revenue_then != revenue_now")
    restatement_columns = {
        "revenue_change": money.add("revenue_now", -F.col("revenue_then")),
        "restated": (F.col("orders_then") > 0) & has_changed,
    }
    return monthly_totals.withColumns(restatement_columns)


def _get_order_payments(star: Star, *extra_columns: str) -> DataFrame:
    return star.orders("payment_value", *extra_columns).filter(F.isnotnull("full_date"))


def _item_grain_revenue() -> Column:
    return money.total("payment_value", times="item_count")


def _aggregate_daily_totals(star: Star) -> DataFrame:
    grouped = _get_order_payments(star).groupBy("full_date")
    totals = grouped.agg(
        F.count("*").alias("orders"),
        money.total_or_zero("payment_value").alias("revenue"),
    )
    return fill_gaps(totals, "full_date", "day")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly dashboard metrics for an export folder, counting a payment once per item."""
    return by_month(from_exports(spark, data_dir))


def monthly_revenue_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue for an export folder, counting each payment once."""
    return by_month_per_order(from_exports(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly orders, items sold and revenue for an export folder."""
    return by_quarter(from_exports(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue growth by state for an export folder."""
    return growth_by_state(from_exports(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue for an export folder, with 7- and 28-day moving averages."""
    return daily_trend(from_exports(spark, data_dir))


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue seasonality by month of year and weekday for an export folder."""
    return seasonality(from_exports(spark, data_dir))


def revenue_restatement(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 1)
) -> DataFrame:
    """Show how rows exported after ``as_of`` changed the monthly revenue reported on that date."""
    return compute_restatement(silver.from_exports(spark, data_dir), as_of)
