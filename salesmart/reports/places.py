"""Sales by customer location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.plans.star import Star, describe, from_exports
from salesmart.plans.star_schema import DIM_CUSTOMER

STATE, CITY = "customer_state", "customer_city"


def sales_by_place(star: Star) -> DataFrame:
    """Return orders and revenue per state and per city. Cities are ranked within their state.

    States are rolled up from the city totals, and ranking runs only on aggregated rows.
    """
    orders = describe(star.orders("payment_value"), star, DIM_CUSTOMER, STATE, CITY)
    city_totals = orders.groupBy(STATE, CITY).agg(
        F.count("*").alias("orders"), money.exact_sum("payment_value").alias("revenue")
    )
    totals = city_totals.groupingSets([[STATE], [STATE, CITY]], STATE, CITY).agg(
        F.when(F.grouping(CITY) == 1, "state").otherwise("city").alias("level"),
        F.sum("orders").alias("orders"),
        money.total_or_zero("revenue").alias("revenue"),
    )
    rank_window = Window.partitionBy(
        "level", F.when(F.col("level") == "city", F.col(STATE))
    )
    rank = F.rank().over(rank_window.orderBy(F.desc("revenue"))).cast("long")
    return totals.select(
        "level", STATE, CITY, "orders", "revenue", rank.alias("revenue_rank")
    )


def geo_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, order volume and revenue rank by state and city for an export folder."""
    return sales_by_place(from_exports(spark, data_dir))
