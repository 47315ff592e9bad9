"""Approximate aggregates using sketches: fixed-size summaries built per task and then merged.

Only one sketch per group and task is shuffled, regardless of the group's row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import CUSTOMER_UNIQUE_ID, CATEGORY, REVIEWS
from salesmart.functions.dates import calendar_columns
from salesmart.plans.cleaning import get_original_scores
from salesmart.plans.dimensions import with_attributes
from salesmart.plans.facts import build_item_facts
from salesmart.plans.silver import Silver, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT
from salesmart.sources.exports import read_export
from salesmart.sources.tables import save

# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# A HyperLogLog (HLL) sketch has 2 ** 14 registers: 16 KB at most, with a standard error of 0.8%.
SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.1% of the rows.
MAX_TRACKED_SELLERS = 4096

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def estimate_median_score(raw_reviews: DataFrame) -> DataFrame:
    """Return one row with the approximate median score and the non-null and null score counts."""
    return get_original_scores(raw_reviews).agg(
        F.percentile_approx("review_score", 0.5, PERCENTILE_ACCURACY).alias(
            "median_score"
        ),
        F.count("review_score").alias("scored_reviews"),
        F.count_if(F.isnull("review_score")).alias("missing_scores"),
    )


def build_monthly_sketches(silver: Silver) -> DataFrame:
    """Return items sold and HLL sketches of distinct orders and buyers per category and month."""

    def build_hll_sketch(name: str) -> Column:
        # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_BITS
        )

    items = _get_categorized_items(silver, CUSTOMER_UNIQUE_ID).filter(
        F.isnotnull("full_date")
    )
    return items.groupBy(CATEGORY, *calendar_columns("full_date", "year", "month")).agg(
        F.count("*").alias("items_sold"),
        build_hll_sketch("order_id").alias("orders"),
        build_hll_sketch(CUSTOMER_UNIQUE_ID).alias("buyers"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders and buyers per category by month, year and overall."""
    grouping_sets = [[CATEGORY, "year", "month"], [CATEGORY, "year"], [CATEGORY]]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("items_sold").alias("items_sold"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )


def orders_and_buyers(silver: Silver, out_dir: str | None = None) -> DataFrame:
    """Save the monthly sketches and use them to estimate distinct counts for all periods."""
    return estimate_distinct_counts(
        save(build_monthly_sketches(silver), out_dir, "monthly_sketches")
    )


def price_quantiles(silver: Silver) -> DataFrame:
    """Return each category's exact price range and approximate quartiles and 95th percentile."""
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    by_category = _get_categorized_items(silver).groupBy(CATEGORY)
    return by_category.agg(
        F.count("price").alias("priced_items"),
        F.min("price").alias("min_price"),
        *(quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)),
        F.max("price").alias("max_price"),
    ).filter("priced_items > 0")


def heavy_sellers(silver: Silver, share: float = 0.015) -> DataFrame:
    """Return the heavy hitters: sellers estimated to have at least ``share`` of a category's items.

    The default is midway between 1% and 2%, a margin well above the sketch's error, so every
    seller with at least 2% is included and none with less than 1%.
    """
    top_sellers = F.expr(
        f"approx_top_k(seller_id, {int(1 / share) + 1}, {MAX_TRACKED_SELLERS})"
    )
    by_category = (
        _get_categorized_items(silver)
        .filter(F.isnotnull("seller_id"))
        .groupBy(CATEGORY)
    )
    return (
        by_category.agg(
            top_sellers.alias("leaders"), F.count("*").alias("category_items")
        )
        .select(
            CATEGORY,
            F.inline("leaders").alias("seller_id", "approx_items"),
            "category_items",
        )
        .filter(F.col("approx_items") >= share * F.col("category_items"))
    )


def _get_categorized_items(silver: Silver, *extra_columns: str) -> DataFrame:
    items = with_attributes(
        build_item_facts(silver, *extra_columns), silver, DIM_PRODUCT, CATEGORY
    )
    return items.filter(F.isnotnull(CATEGORY))


def approx_median_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median used to impute missing review scores in an export folder."""
    return estimate_median_score(read_export(spark, data_dir, REVIEWS))


def approx_distinct_orders_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct orders and buyers of each category and period in an export folder."""
    return orders_and_buyers(from_exports(spark, data_dir), out_dir)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of item prices in each category of an export folder."""
    return price_quantiles(from_exports(spark, data_dir))


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter sellers in each category of an export folder."""
    return heavy_sellers(from_exports(spark, data_dir))
