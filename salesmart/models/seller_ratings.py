"""Seller ratings adjusted for product category effects.

A score is modelled as the overall mean plus a seller effect plus a category effect, with a ridge
penalty that shrinks effects with few observations towards zero.

Given the category effects, each seller's effect has a closed form. Substituting it leaves a linear
system with one unknown per category, regardless of seller count. It is solved by conjugate
gradient; each iteration is one Spark pass over the sellers that returns one value per category.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import CATEGORY
from salesmart.plans.star import Star, describe, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT, DIM_SELLER
from salesmart.sources.scratch import materialize

# Convergence threshold for the largest correction to any category effect, in score points.
TOLERANCE = 1e-7


def adjusted_ratings(star: Star, penalty: float = 10.0) -> DataFrame:
    """Return each seller's scored item count, raw mean, and overall mean plus seller effect."""
    sellers = materialize(_build_seller_profiles(star))
    smoothed_count = F.col("scored_items") + penalty

    # One row per English category, so the translation lookup bounds the size of this collect.
    category_stats = (
        sellers.select("*", F.inline("cells"))
        .groupBy(CATEGORY)
        .agg(
            F.sum("items").alias("items"),
            F.sum("scores").alias("scores"),
            F.sum(F.col("items") * F.col("score_total") / smoothed_count).alias(
                "seller_scores"
            ),
            F.sum(F.col("items") * F.col("scored_items") / smoothed_count).alias(
                "seller_items"
            ),
            F.sum(F.pow("items", 2) / smoothed_count).alias("own_share"),
        )
        .collect()
    )
    categories = [row[CATEGORY] for row in category_stats]
    item_counts, score_sums, seller_scores, seller_items, diagonal_adjustment = (
        np.array([row[1:] for row in category_stats], dtype=float).reshape(-1, 5).T
    )
    overall_mean = score_sums.sum() / max(item_counts.sum(), 1)

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        seller_shifts = sellers.withColumn(
            "shift", _sum_category_effects(categories, effects) / smoothed_count
        )
        cells = seller_shifts.select("shift", F.inline("cells"))
        totals = dict(
            cells.groupBy(CATEGORY).agg(F.expr("sum(items * shift)")).collect()
        )
        return (item_counts + penalty) * effects - np.array(
            [totals[name] for name in categories]
        )

    rhs = (score_sums - seller_scores) - overall_mean * (item_counts - seller_items)
    effects = _solve_conjugate_gradient(
        apply_normal_matrix, rhs, item_counts + penalty - diagonal_adjustment
    )
    residual = (
        F.col("score_total")
        - F.col("scored_items") * overall_mean
        - _sum_category_effects(categories, effects)
    )
    return sellers.select(
        "seller_id",
        "scored_items",
        (F.col("score_total") / F.col("scored_items")).alias("mean_score"),
        (residual / smoothed_count + overall_mean).alias("adjusted_score"),
    )


def _build_seller_profiles(star: Star) -> DataFrame:
    """Aggregate to one row per seller, with an array of per-category item counts and score sums."""
    items = describe(star.items("review_score"), star, DIM_PRODUCT, CATEGORY)
    seller_category_stats = (
        items.filter(F.isnotnull("review_score") & F.isnotnull(CATEGORY))
        .groupBy(DIM_SELLER.key, CATEGORY)
        .agg(F.count("*").alias("items"), F.sum("review_score").alias("scores"))
    )
    profiles = seller_category_stats.groupBy(DIM_SELLER.key).agg(
        F.sum("items").alias("scored_items"),
        F.sum("scores").alias("score_total"),
        F.collect_list(F.struct(CATEGORY, "items", "scores")).alias("cells"),
    )
    sellers = star.dimension(DIM_SELLER).select(DIM_SELLER.key, "seller_id")
    return profiles.join(sellers, DIM_SELLER.key)


def _sum_category_effects(categories: list[str], effects: np.ndarray) -> Column:
    """Sum the category effects over a seller's items."""
    effect_map = F.map_from_arrays(
        F.lit(np.array(categories, dtype=str)), F.lit(effects)
    )
    return F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell["items"] * effect_map[cell[CATEGORY]],
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a symmetric positive definite system using a Jacobi (diagonal) preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = correction = residual / diagonal
    while np.abs(correction).max(initial=0) > TOLERANCE:
        matvec_product = matvec(direction)
        residual_dot = residual @ correction
        step = residual_dot / (direction @ matvec_product)
        solution = solution + step * direction
        residual = residual - step * matvec_product
        correction = residual / diagonal
        direction = correction + direction * (residual @ correction) / residual_dot
    return solution


def adjusted_seller_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category-adjusted ratings for the sellers in an export directory."""
    return adjusted_ratings(from_exports(spark, data_dir))
