"""Category and product rankings by revenue.

Items are pre-aggregated per product before joining the product dimension, so a best seller cannot
skew that join. Windows over categories are bounded by the row count of the translation lookup.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.datasets import CATEGORY
from salesmart.functions import money
from salesmart.functions.columns import ratio
from salesmart.operators.ordering import with_running_totals
from salesmart.plans.star import Star, describe, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT

# ABC class thresholds: exclusive upper bounds on the revenue share of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def best_categories(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` non-null categories by item price revenue, in descending order."""
    by_category = (
        _aggregate_product_sales(star).filter(F.isnotnull(CATEGORY)).groupBy(CATEGORY)
    )
    totals = by_category.agg(
        money.total("revenue").alias("total_revenue"),
        F.sum("items_sold").alias("items_sold"),
    )
    return totals.orderBy(F.desc_nulls_last("total_revenue"), CATEGORY).limit(count)


def ranked_categories(star: Star) -> DataFrame:
    """Return each category's revenue share and ranks; uncategorized items form their own group."""
    items = describe(star.items(), star, DIM_PRODUCT, CATEGORY, how="left")
    totals = items.groupBy(CATEGORY).agg(
        F.count("*").alias("items_sold"),
        F.count_distinct("order_id").alias("orders"),
        money.total_or_zero("price").alias("revenue"),
    )
    ranking_columns = {
        "revenue_share": ratio(
            "revenue", money.exact_sum("revenue", over=Window.partitionBy())
        ),
        "items_rank": F.rank().over(Window.orderBy(F.desc("items_sold"))).cast("long"),
        "revenue_rank": F.rank().over(Window.orderBy(F.desc("revenue"))).cast("long"),
    }
    return totals.withColumns(ranking_columns)


def ranked_products(star: Star) -> DataFrame:
    """Rank products with positive revenue overall and within category, and assign ABC classes."""
    products = _aggregate_product_sales(star).select(
        "product_id",
        CATEGORY,
        "items_sold",
        money.round_to_cents("revenue").alias("revenue"),
    )
    sort_keys = [F.desc("revenue"), "product_id"]
    products_with_revenue = products.filter("revenue > 0")
    exact_part, overflow_part = money.split("revenue")
    metrics = {"products": F.lit(1), "exact": exact_part, "absurd": overflow_part}
    ranked = with_running_totals(products_with_revenue, sort_keys, metrics)
    ranked = with_running_totals(
        ranked, sort_keys, {"peers": F.lit(1)}, groups=[CATEGORY]
    )

    def is_preceding_share_below(percent: int) -> Column:
        """Check if higher-ranked products earn under ``percent`` of revenue; exact at the boundary."""
        differences = (
            (
                (F.col(f"{name}_so_far") - metrics[name]) * 100
                - F.col(f"{name}_in_all") * percent
            )
            for name in ("exact", "absurd")
        )
        return sum(difference.cast("double") for difference in differences) < 0

    abc_class = (
        F.when(is_preceding_share_below(CLASS_A_PERCENT), "A")
        .when(is_preceding_share_below(CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    running_total, grand_total = (
        F.expr(f"exact_{suffix} + absurd_{suffix}") for suffix in ("so_far", "in_all")
    )
    return ranked.select(
        *products.columns,
        F.col("products_so_far").alias("overall_rank"),
        F.col("peers_so_far").alias("category_rank"),
        ratio(running_total, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _aggregate_product_sales(star: Star) -> DataFrame:
    by_product = star.items().groupBy(DIM_PRODUCT.key)
    totals = by_product.agg(
        F.count("*").alias("items_sold"), money.exact_sum("price").alias("revenue")
    )
    return totals.join(star.dimension(DIM_PRODUCT), DIM_PRODUCT.key)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue in an export folder."""
    return best_categories(from_exports(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories in an export folder by items sold and by revenue."""
    return ranked_categories(from_exports(spark, data_dir))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products in an export folder by revenue, with ABC classes for inventory planning."""
    return ranked_products(from_exports(spark, data_dir))
