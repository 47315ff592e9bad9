"""Recommend popular, not yet purchased products based on each buyer's category affinity.

A product's score is the probability that the buyer picks its category next, times the product's
share of that category. The first factor smooths the buyer's history with a market-wide prior.

This avoids a cross join of buyers and products. Within a category the score follows popularity,
so a buyer's best products are at the top of their category rankings or the overall ranking. Reading
each ranking to a depth of k plus the number of products already purchased gives the exact top k.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.datasets import CUSTOMER_UNIQUE_ID, CATEGORY
from salesmart.functions.columns import ratio
from salesmart.models.store import TEST_FROM, ModelStore
from salesmart.operators.joins import skew_safe_join
from salesmart.operators.key_filter import (
    build_membership_filter,
    build_duplicate_filter,
)
from salesmart.operators.ordering import with_running_totals
from salesmart.plans.star import Star, describe, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT
from salesmart.sources.scratch import materialize
from salesmart.sources.storage import COMPRESSION

# Weight of the market-wide prior, as an equivalent number of the buyer's own purchases.
MARKET_WEIGHT = 4.0
# Rankings are joined by page, so one request row per buyer fetches a whole page.
PAGE_SIZE = 16
# Buyers with more products than this are skewed keys; their candidates are spread across tasks.
LONG_HISTORY = 1_000
# Candidates compress so well that size-based partitioning would put too many rows in one task.
PURCHASES_PER_TASK = 50_000
OVERALL = "overall"
PURCHASE_KEY = [CUSTOMER_UNIQUE_ID, "product_id"]


def get_first_purchases(star: Star) -> DataFrame:
    """Return the first purchase date and category for each buyer and known product."""
    items = star.items(CUSTOMER_UNIQUE_ID).filter(
        F.isnotnull("full_date") & F.isnotnull(CUSTOMER_UNIQUE_ID)
    )
    first_purchases = items.groupBy(CUSTOMER_UNIQUE_ID, DIM_PRODUCT.key).agg(
        F.min("full_date").alias("first_bought")
    )
    return describe(first_purchases, star, DIM_PRODUCT, "product_id", CATEGORY).drop(
        DIM_PRODUCT.key
    )


def rank_by_popularity(history: DataFrame) -> DataFrame:
    """Compute product ``rank`` and ``share`` by distinct buyers, overall and per category."""
    buyer_counts = history.groupBy("product_id", CATEGORY).agg(
        F.count("*").alias("buyers")
    )
    ranked = with_running_totals(
        _expand_ranking_scopes(buyer_counts),
        [F.desc("buyers"), "product_id"],
        {"products": F.lit(1), "buyers": "buyers"},
        groups=["ranking"],
    )
    return ranked.select(
        "ranking",
        "product_id",
        F.col("products_so_far").alias("rank"),
        ratio("buyers", "buyers_in_all").alias("share"),
        ratio("buyers", history.agg(F.count("*")).scalar()).alias("market_share"),
    )


def recommend(history: DataFrame, rankings: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products for each buyer in ``history``.

    Candidates of non-skewed buyers are shuffled once by buyer, then merged and ranked locally.
    """
    is_skewed = build_duplicate_filter(
        history, [CUSTOMER_UNIQUE_ID], more_than=LONG_HISTORY
    )
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(history.count() // PURCHASES_PER_TASK, parallelism)
    regular_candidates = _generate_candidates(
        history.filter(~is_skewed), rankings, count
    ).repartition(num_partitions, CUSTOMER_UNIQUE_ID)
    skewed_candidates = _generate_candidates(history.filter(is_skewed), rankings, count)
    return _select_top_k(regular_candidates, count).union(
        _select_top_k(skewed_candidates, count)
    )


def _generate_candidates(
    history: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Score the top products in each buyer's rankings; append past purchases with a null score."""
    max_rank = F.col("owned") + count
    page_requests = (
        _expand_ranking_scopes(history)
        .groupBy(CUSTOMER_UNIQUE_ID, "ranking")
        .agg(F.count("*").alias("owned"))
        .withColumn(
            "page", F.explode(F.sequence(F.lit(1), F.ceil(max_rank / PAGE_SIZE)))
        )
    )
    paged_rankings = rankings.withColumn("page", F.ceil(F.col("rank") / PAGE_SIZE))
    affinity = F.when(F.col("ranking") == OVERALL, 0).otherwise(
        F.col("owned") * F.col("share")
    )
    return (
        skew_safe_join(page_requests, paged_rankings, ["ranking", "page"])
        .filter(F.col("rank") <= max_rank)
        .select(
            *PURCHASE_KEY,
            (affinity + MARKET_WEIGHT * F.col("market_share")).alias("score"),
        )
        .unionByName(history.select(*PURCHASE_KEY), allowMissingColumns=True)
    )


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    is_new = F.every(F.isnotnull("score")).alias("is_new")
    candidates = (
        candidates.groupBy(*PURCHASE_KEY)
        .agg(F.max("score").alias("score"), is_new)
        .filter("is_new")
    )
    # Spark applies the per-buyer limit within each task before shuffling for this window.
    position = F.row_number().over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(F.desc("score"), "product_id")
    )
    ranked = candidates.select(
        CUSTOMER_UNIQUE_ID, position.alias("position"), "product_id"
    )
    return ranked.filter(F.col("position") <= count)


def count_hits(
    recommendations: DataFrame,
    history: DataFrame,
    test_df: DataFrame,
    rankings: DataFrame,
    count: int = 10,
) -> DataFrame:
    """Count returning buyers with a hit in their recommendations and in a popularity baseline.

    The baseline list is never built. It has a hit exactly when fewer than ``count`` previously
    unpurchased products rank above the buyer's most popular new purchase.
    """
    is_returning = build_membership_filter(test_df, [CUSTOMER_UNIQUE_ID])
    recommendations = recommendations.filter(is_returning)
    history = history.filter(is_returning)
    overall_ranks = rankings.filter(F.col("ranking") == OVERALL).select(
        "product_id", "rank"
    )
    purchases_by_buyer = skew_safe_join(
        test_df.join(recommendations, PURCHASE_KEY, "left"),
        overall_ranks,
        "product_id",
        "left",
    ).groupBy(CUSTOMER_UNIQUE_ID)
    outcomes = purchases_by_buyer.agg(
        (F.count("position") > 0).alias("hit"), F.min("rank").alias("best_rank")
    )
    buyers = (
        skew_safe_join(
            skew_safe_join(history, outcomes, CUSTOMER_UNIQUE_ID),
            overall_ranks,
            "product_id",
        )
        .groupBy(CUSTOMER_UNIQUE_ID, "hit", "best_rank")
        .agg(F.expr("count_if(rank < best_rank) AS owned_ahead"))
    )
    return buyers.agg(
        F.count("*").alias("test_buyers"),
        F.count_if("hit").alias("hits"),
        F.count_if(F.col("best_rank") - F.col("owned_ahead") <= count).alias(
            "baseline_hits"
        ),
    )


def publish_recommendations(
    star: Star, store: ModelStore, test_from: date
) -> DataFrame:
    """Save each buyer's top ten using purchases before ``test_from``; evaluate on the rest."""
    purchases = materialize(get_first_purchases(star), compression=COMPRESSION)
    is_train_period = F.col("first_bought") < test_from
    history = purchases.filter(is_train_period)
    rankings = materialize(rank_by_popularity(history))
    recommendations = store.save_table(recommend(history, rankings), "recommendations")
    store.publish(
        count_hits(
            recommendations, history, purchases.filter(~is_train_period), rankings
        )
    )
    return recommendations


def _expand_ranking_scopes(rows: DataFrame) -> DataFrame:
    """Explode each row into the overall ranking and its category ranking, even if that is null."""
    category_scope = F.concat_ws(":", F.lit("category"), CATEGORY)
    return rows.withColumn(
        "ranking", F.explode(F.array(F.lit(OVERALL), category_scope))
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Recommend ten new products to every buyer in an export directory."""
    store = ModelStore(spark, out_dir, "recommender")
    return publish_recommendations(
        from_exports(spark, data_dir, sift=True), store, test_from
    )
