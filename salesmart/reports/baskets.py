"""Market basket analysis for bundles and promotions."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import CATEGORY
from salesmart.functions.columns import ratio
from salesmart.operators.cooccurrence import find_frequent_pairs
from salesmart.operators.joins import skew_safe_join
from salesmart.plans.dimensions import with_attributes
from salesmart.plans.facts import build_order_headers
from salesmart.plans.silver import Silver, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT
from salesmart.sources.scratch import materialize


def product_pairs(silver: Silver) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    basket_items = materialize(
        _get_distinct_order_products(silver).toDF("basket", "member")
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    return find_frequent_pairs(basket_items).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("together").alias("orders_together"),
        F.col("with_a").alias("orders_a"),
        F.col("with_b").alias("orders_b"),
        (ratio("together", "with_a") * ratio(basket_count, "with_b")).alias("lift"),
    )


def category_sets(
    silver: Silver, min_orders: int = 5, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Mine frequent category itemsets with parallel FP-growth."""
    categorized = with_attributes(
        _get_distinct_order_products(silver), silver, DIM_PRODUCT, CATEGORY
    )
    # A basket holds distinct categories, so the translation lookup bounds its size.
    baskets = categorized.filter(F.isnotnull(CATEGORY)).groupBy("order_id")
    baskets = materialize(
        baskets.agg(F.collect_set(CATEGORY).alias("items")).select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(min_support * basket_count))
    # FP-growth rounds minSupport * count up; subtract 0.5 so it rounds to exactly min_count.
    model = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / max(basket_count, 1))).fit(
        baskets
    )
    return model.freqItemsets.filter(F.col("freq") >= min_count).select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("orders"),
        ratio("freq", F.lit(basket_count)).alias("support"),
    )


def _get_distinct_order_products(silver: Silver) -> DataFrame:
    """Return the distinct (order_id, product_id) pairs of known orders."""
    order_products = silver.table("order_items", "order_id", "product_id").distinct()
    return skew_safe_join(
        order_products, build_order_headers(silver).select("order_id"), "order_id"
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product pairs frequently bought together in an export folder."""
    return product_pairs(from_exports(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent category itemsets in an export folder."""
    return category_sets(from_exports(spark, data_dir))
