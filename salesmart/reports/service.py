"""Service quality reports: review scores by category and seller, and monthly seller scorecards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import (
    DELIVERED_AT,
    CATEGORY,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from salesmart.functions import money
from salesmart.functions.columns import ratio
from salesmart.functions.dates import as_date, month_start
from salesmart.operators.joins import skew_safe_join
from salesmart.plans import silver
from salesmart.plans.dimensions import get_valid_members
from salesmart.plans.facts import aggregate_review_scores
from salesmart.plans.star import Star, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT, DIM_SELLER, GoldTable

# Scores at or below this threshold count as bad reviews.
LOW_SCORE_THRESHOLD = 2


def is_late_delivery() -> Column:
    """Return whether the delivery date is after the estimated date, or null if either is null."""
    return as_date(DELIVERED_AT) > as_date(ESTIMATED_DELIVERY_AT)


def scores_by_category(star: Star) -> DataFrame:
    """Return the mean review score per non-null category, weighted by item count."""
    by_category = (
        _aggregate_scores_by(star, DIM_PRODUCT)
        .filter(F.isnotnull(CATEGORY))
        .groupBy(CATEGORY)
    )
    return by_category.agg(
        F.sum("items_sold").alias("items_sold"),
        F.sum("scored_items").alias("scored_items"),
        ratio(F.sum("scores"), F.sum("scored_items")).alias("mean_score"),
    )


def scores_by_seller(star: Star) -> DataFrame:
    """Return each seller's mean review score, weighting orders by that seller's item count."""
    mean_score = ratio("scores", "scored_items").alias("mean_score")
    seller_totals = _aggregate_scores_by(star, DIM_SELLER)
    return seller_totals.select(
        "seller_id", "seller_state", "items_sold", "scored_items", mean_score
    )


def scorecards(tables: silver.Silver) -> DataFrame:
    """Aggregate revenue and order counts by seller and month.

    Counts cover all orders, late shipments, late deliveries and bad reviews. Items are
    pre-aggregated to one row per seller and order to avoid four distinct counts.
    """
    items = tables.table(
        "order_items", "order_id", "seller_id", "shipping_limit_date", "price"
    )
    shipments = items.groupBy("order_id", "seller_id").agg(
        money.exact_sum("price").alias("revenue"),
        F.min("shipping_limit_date").alias("due"),
    )
    orders = tables.table(
        "orders",
        "order_id",
        PURCHASED_AT,
        SHIPPED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
    )
    order_outcomes = orders.join(
        aggregate_review_scores(tables), "order_id", "left"
    ).select(
        "order_id",
        SHIPPED_AT,
        month_start(PURCHASED_AT).alias("month_start"),
        is_late_delivery().alias("late"),
        (F.col("review_score") <= LOW_SCORE_THRESHOLD).alias("bad"),
    )
    monthly_metrics = (
        skew_safe_join(
            shipments, order_outcomes.filter(F.isnotnull("month_start")), "order_id"
        )
        .groupBy("seller_id", "month_start")
        .agg(
            money.total_or_zero("revenue").alias("revenue"),
            F.count("*").alias("orders"),
            F.count_if(F.col(SHIPPED_AT) > F.col("due")).alias("late_handovers"),
            F.count_if("late").alias("late_arrivals"),
            F.count_if("bad").alias("bad_reviews"),
        )
    )
    return monthly_metrics.join(
        get_valid_members(tables, DIM_SELLER).select("seller_id"), "seller_id"
    )


def _aggregate_scores_by(star: Star, dimension: GoldTable) -> DataFrame:
    """Aggregate scores by dimension key before joining the dimension, to avoid join skew."""
    by_key = star.items("review_score").groupBy(dimension.key)
    totals = by_key.agg(
        F.count("*").alias("items_sold"),
        F.count("review_score").alias("scored_items"),
        F.sum("review_score").alias("scores"),
    )
    return totals.join(star.dimension(dimension), dimension.key)


def review_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score per product category from an export directory."""
    return scores_by_category(from_exports(spark, data_dir))


def review_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score per seller from an export directory."""
    return scores_by_seller(from_exports(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly seller scorecards from an export directory."""
    return scorecards(silver.from_exports(spark, data_dir))
