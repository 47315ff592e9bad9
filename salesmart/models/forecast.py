"""Forecast daily revenue per state over a four-week horizon.

A single state's daily series is too noisy to fit on its own. The forecast is top-down: the recent
market-wide level, times the state's market share, times the market's day-of-week seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.functions.columns import coalesce_zero, ratio
from salesmart.models.store import ModelStore
from salesmart.plans.star import Star, from_exports
from salesmart.sources.scratch import materialize

STATE = "customer_state"
HORIZON_DAYS = 28
# Lookback windows in whole weeks: short for the drifting level, a year for the more stable shares.
LEVEL_DAYS = 8 * 7
SHARE_DAYS = 52 * 7


def aggregate_daily_state_revenue(star: Star) -> DataFrame:
    """Sum revenue by state and date, omitting days on which the state had no orders."""
    orders = star.orders("payment_value", STATE)
    orders = orders.filter(F.isnotnull("full_date") & F.isnotnull(STATE))
    revenue = money.total_or_zero("payment_value").alias("revenue")
    return orders.groupBy(STATE, "full_date").agg(revenue)


def forecast_revenue(daily_revenue: DataFrame, held_out: int = 0) -> DataFrame:
    """Forecast four weeks ahead from ``daily_revenue``, excluding its last ``held_out`` days.

    Expects the materialized output of :func:`aggregate_daily_state_revenue`. ``baseline`` is the
    state's mean daily revenue over the history used. Revenue is only summed, so days without
    orders need no rows, and the window functions process one row per state.
    """
    date_bounds = daily_revenue.agg(F.min("full_date"), F.max("full_date")).first()
    min_date, max_date = (day or date.today() for day in date_bounds)
    cutoff = max_date - timedelta(days=held_out)
    history = daily_revenue.filter(F.col("full_date") <= cutoff)
    num_days = (cutoff - min_date).days + 1
    age_days = F.datediff(F.lit(cutoff), "full_date")

    def sum_revenue_if(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("revenue"))))

    def sum_over_states(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy())

    state_stats = history.groupBy(STATE).agg(
        (F.sum("revenue") / num_days).alias("baseline"),
        (sum_revenue_if(age_days < LEVEL_DAYS) / min(num_days, LEVEL_DAYS)).alias(
            "level"
        ),
        sum_revenue_if(age_days < SHARE_DAYS).alias("year"),
        *(
            sum_revenue_if(age_days % 7 == day).alias(f"weekday_{day}")
            for day in range(7)
        ),
    )
    # Weekdays are indexed backwards from the cutoff date.
    weekday_means = [
        ratio(sum_over_states(f"weekday_{day}"), F.lit(len(range(day, num_days, 7))))
        for day in range(7)
    ]
    seasonality = [ratio(mean, sum(weekday_means) / 7) for mean in weekday_means]
    days_ahead = F.col("ahead")
    weekday_factor = F.coalesce(F.col("pattern")[F.pmod(-days_ahead, 7)], F.lit(1.0))
    return (
        state_stats.withColumn("pattern", F.array(*seasonality))
        .withColumn(
            "daily", sum_over_states("level") * ratio("year", sum_over_states("year"))
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))))
        .select(
            STATE,
            F.date_add(F.lit(cutoff), days_ahead).alias("full_date"),
            F.greatest(F.col("daily") * weekday_factor, F.lit(0.0)).alias(
                "forecast_revenue"
            ),
            "baseline",
        )
    )


def outlook(star: Star) -> DataFrame:
    """Forecast each state's daily revenue for the 28 days after the last order."""
    return forecast_revenue(materialize(aggregate_daily_state_revenue(star))).drop(
        "baseline"
    )


def backtest(star: Star) -> DataFrame:
    """Forecast the last four weeks from earlier data and join the actual revenue."""
    daily_revenue = materialize(aggregate_daily_state_revenue(star))
    actual = coalesce_zero("revenue").alias("actual_revenue")
    comparison = forecast_revenue(daily_revenue, held_out=HORIZON_DAYS).join(
        daily_revenue, [STATE, "full_date"], "left"
    )
    return comparison.select(STATE, "full_date", actual, "forecast_revenue", "baseline")


def publish_state_forecasts(star: Star, store: ModelStore) -> DataFrame:
    """Save the four-week backtest and publish the forecast and baseline RMSE."""
    forecasts = store.save_table(backtest(star), "forecasts")
    metrics = forecasts.selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(actual_revenue - forecast_revenue, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(actual_revenue - baseline, 2))) AS baseline_error",
    )
    store.publish(metrics)
    return forecasts.drop("baseline")


def forecast_state_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the state revenue forecast on the last four weeks in an export directory."""
    store = ModelStore(spark, out_dir, "state_revenue")
    return publish_state_forecasts(from_exports(spark, data_dir), store)


def state_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast state revenue for the four weeks after the last order in an export directory."""
    return outlook(from_exports(spark, data_dir))
