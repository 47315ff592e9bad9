"""Estimate the freight tariff of each shipping route from historical charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import ratio
from salesmart.plans.star import Star, describe, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT, DIM_SELLER


def route_tariffs(
    star: Star, min_items: int = 30, min_distinct_weights: int = 3
) -> DataFrame:
    """Regress freight on weight in kg for each route with enough items and distinct weights.

    The least-squares fit needs only means and sums of squares, which support partial aggregation.
    All routes are fitted in one aggregation, without moving a route's rows into a single task.
    """
    items = describe(
        star.items("customer_state"), star, DIM_PRODUCT, "product_weight_g"
    )
    valid_items = describe(items, star, DIM_SELLER, "seller_state").filter(
        "freight_value > 0 AND product_weight_g > 0"
        " AND seller_state IS NOT NULL AND customer_state IS NOT NULL"
    )
    freight = F.col("freight_value")
    weight_kg = F.col("product_weight_g") / 1000
    covariance = F.covar_pop(freight, weight_kg)
    rate = ratio(covariance, F.var_pop(weight_kg))
    residual_variance = F.greatest(F.var_pop(freight) - rate * covariance, F.lit(0.0))
    return (
        valid_items.groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("items_used"),
            (F.avg(freight) - rate * F.avg(weight_kg)).alias("base_charge"),
            rate.alias("rate_per_kg"),
            F.sqrt(residual_variance).alias("rmse"),
            F.count_distinct("product_weight_g").alias("weights"),
        )
        .filter(
            (F.col("items_used") >= min_items)
            & (F.col("weights") >= min_distinct_weights)
        )
        .drop("weights")
    )


def fit_freight_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base charge and a rate per kilogram for each route in an export directory."""
    return route_tariffs(from_exports(spark, data_dir))
