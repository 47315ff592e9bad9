"""Tests for each model's prediction coverage and performance on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from salesmart.models import (
    categories,
    comment_scores,
    complaints,
    delivery_times,
    forecast,
    low_reviews,
    recommendations,
    segments,
    seller_ratings,
)
from salesmart.models.store import ModelStore
from salesmart.plans.silver import from_exports
from tests.marketplace import write_exports
from tests.support import assert_rows_equal, query, collect_sorted_rows

DELIVERIES_SQL = """
    SELECT order_id, order_purchase_timestamp AS placed, order_delivered_customer_date AS arrived,
           if(arrived >= placed, date_diff('second', placed, arrived) / 86400, NULL) AS days
    FROM clean_orders
"""
COMMENTS_SQL = """
    SELECT review_id, if(review_score BETWEEN 1 AND 5, review_score, NULL) AS score,
           score IS NOT NULL AND export_date < '2024-06-01' AS learned
    FROM surviving_reviews WHERE review_comment_message IS NOT NULL
"""
DAILY_STATE_REVENUE_SQL = """
    WITH sales AS (
        SELECT customer_state, full_date, coalesce($total(payment_value), 0)::DOUBLE AS paid
        FROM fact_orders JOIN customer_members USING (customer_id)
        WHERE customer_state IS NOT NULL AND full_date IS NOT NULL GROUP BY ALL
    ), days AS (
        SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS day,
               max(full_date) - 28 AS history_end
        FROM sales
    ), states AS (
        SELECT customer_state AS state, min(full_date) AS first_day FROM sales GROUP BY ALL
    )
    SELECT state, day, coalesce(paid, 0) AS revenue, day > history_end AS tested
    FROM states JOIN days ON first_day <= history_end
    LEFT JOIN sales ON customer_state = state AND full_date = day
"""
PURCHASES_SQL = """
    SELECT customer_unique_id, product_id, product_category_name, min(full_date) < '2024-06-01'
    FROM described_sales
    WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL AND full_date IS NOT NULL
    GROUP BY ALL
"""

# Per model: SQL for the rows it should score, and a range check for the prediction (last column).
EXPECTED_OUTPUTS = {
    low_reviews.predict_low_review: (
        "SELECT order_id, review_score <= 2 FROM fact_orders WHERE full_date >= '2024-06-01'",
        lambda probability: 0 <= probability <= 1,
    ),
    delivery_times.predict_delivery_days: (
        f"SELECT order_id, days FROM ({DELIVERIES_SQL}) WHERE placed >= '2024-06-01'",
        lambda days: 0 <= days < math.inf,
    ),
    categories.predict_missing_category: (
        "SELECT product_id, product_category_name FROM clean_products"
        " WHERE product_category_name IS NULL OR export_date >= '2024-01-01'",
        lambda category: category in ("home", "games", "reading"),
    ),
    comment_scores.predict_missing_score: (
        f"SELECT review_id, score FROM ({COMMENTS_SQL}) WHERE NOT learned",
        lambda score: 1 <= score <= 5,
    ),
    forecast.forecast_state_revenue: (
        f"SELECT state, day, revenue FROM ({DAILY_STATE_REVENUE_SQL}) WHERE tested",
        lambda revenue: 0 <= revenue < math.inf,
    ),
    segments.segment_buyers: (
        "SELECT customer_unique_id, recency_days, orders, spent FROM buyer_rfm",
        lambda segment: segment in range(5),
    ),
}


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


def root_mean_square(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("model", EXPECTED_OUTPUTS)
def test_every_row_gets_a_prediction(spark, request, model, folder):
    data_dir, (sql, is_valid) = request.getfixturevalue(folder), EXPECTED_OUTPUTS[model]
    rows = collect_sorted_rows(model(spark, data_dir))
    assert_rows_equal([row[:-1] for row in rows], query(data_dir, sql))
    assert all(is_valid(row[-1]) for row in rows)
    assert bool(rows) == (folder == "odd_dir")


@pytest.mark.parametrize(
    "model",
    [
        low_reviews.predict_low_review,
        delivery_times.predict_delivery_days,
        comment_scores.predict_missing_score,
    ],
)
def test_predicts_with_empty_training_set(spark, odd_dir, model):
    rows = collect_sorted_rows(model(spark, odd_dir, test_from=date(2000, 1, 1)))
    assert rows and all(EXPECTED_OUTPUTS[model][1](row[-1]) for row in rows)


@pytest.mark.parametrize("model", EXPECTED_OUTPUTS)
def test_predicts_with_single_training_example(spark, tmp_path, model):
    dates_by_id = {"old": date(2023, 1, 2), "new": date(2024, 7, 1)}
    exports = {
        "raw_customers": [
            (key, key, None, "AA", day) for key, day in dates_by_id.items()
        ],
        "raw_orders": [
            (key, key, None, *[str(day)] * 5, day) for key, day in dates_by_id.items()
        ],
        "raw_order_items": [
            (key, "1", key, *[None] * 4, day) for key, day in dates_by_id.items()
        ],
        "raw_order_reviews": [
            (key, key, "5", "", None, day) for key, day in dates_by_id.items()
        ],
        "raw_products": [
            (key, "casa", *[None] * 7, day) for key, day in dates_by_id.items()
        ],
        "category_translation": [("casa", "home")],
    }
    rows = collect_sorted_rows(model(spark, write_exports(tmp_path, exports)))
    assert rows and all(EXPECTED_OUTPUTS[model][1](row[-1]) for row in rows)


def test_low_review_model_meets_auc_threshold(spark, large_dir, tmp_path):
    predictions = (
        low_reviews.predict_low_review(spark, large_dir, tmp_path).dropna().toPandas()
    )
    ranks = predictions.low_probability.rank()
    is_low = predictions.is_low
    auc = (ranks[is_low].mean() - (is_low.sum() + 1) / 2) / (~is_low).sum()
    assert auc >= 0.72
    metrics = ModelStore(spark, tmp_path, "low_review").quality()
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_delivery_time_model_beats_median_baseline(spark, large_dir, tmp_path):
    predictions = (
        delivery_times.predict_delivery_days(spark, large_dir, tmp_path)
        .dropna()
        .toPandas()
    )
    train_data = query(
        large_dir, f"FROM ({DELIVERIES_SQL}) WHERE arrived < '2024-06-01'"
    ).to_pandas()
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    baseline_mae = (predictions.actual_days - train_data.days.median()).abs().mean()
    assert mae <= 0.88 * baseline_mae
    metrics = ModelStore(spark, tmp_path, "delivery_days").quality()
    assert list(metrics.values()) == pytest.approx(
        [len(predictions), mae, baseline_mae], rel=1e-3
    )


def test_comment_score_model_beats_median_baseline(spark, large_dir, tmp_path):
    predictions = (
        comment_scores.predict_missing_score(spark, large_dir, tmp_path)
        .dropna()
        .toPandas()
    )
    train_data = query(large_dir, f"FROM ({COMMENTS_SQL}) WHERE learned").to_pandas()
    rmse = root_mean_square(predictions.known_score - predictions.predicted_score)
    baseline_rmse = root_mean_square(
        predictions.known_score - train_data.score.median()
    )
    assert rmse <= 0.75 * baseline_rmse
    metrics = ModelStore(spark, tmp_path, "missing_score").quality()
    assert list(metrics.values()) == pytest.approx(
        [len(predictions), rmse, baseline_rmse], rel=1e-3
    )


def test_category_model_meets_accuracy_threshold_and_matches_after_reload(
    spark, large_dir, tmp_path
):
    predictions_df = categories.predict_missing_category(spark, large_dir, tmp_path)
    holdout = predictions_df.dropna().toPandas()
    accuracy = (holdout.known_category == holdout.predicted_category).mean()
    assert accuracy >= 0.45
    store = ModelStore(spark, tmp_path, "missing_category")
    assert store.quality()["accuracy"] == pytest.approx(accuracy)
    rescored_df = store.model().transform(
        categories.build_product_features(from_exports(spark, large_dir))
    )
    columns = ["product_id", "predicted_category"]
    assert set(collect_sorted_rows(predictions_df.select(columns))) < set(
        collect_sorted_rows(rescored_df.select(columns))
    )


def test_forecast_beats_state_mean_baseline(spark, large_dir, tmp_path):
    predictions = forecast.forecast_state_revenue(spark, large_dir, tmp_path).toPandas()
    train_data = query(
        large_dir, f"FROM ({DAILY_STATE_REVENUE_SQL}) WHERE NOT tested"
    ).to_pandas()
    state_means = predictions.customer_state.map(
        train_data.groupby("state").revenue.mean()
    )
    rmse = root_mean_square(predictions.actual_revenue - predictions.forecast_revenue)
    baseline_rmse = root_mean_square(predictions.actual_revenue - state_means)
    assert rmse <= 0.9 * baseline_rmse
    metrics = ModelStore(spark, tmp_path, "state_revenue").quality()
    assert list(metrics.values()) == pytest.approx(
        [len(predictions), rmse, baseline_rmse]
    )


def test_revenue_outlook_extrapolates_weekly_seasonality(spark, empty_dir, tmp_path):
    def revenue(state: str, day: date) -> float:
        return {"AA": 30.0, "BB": 10.0}[state] * day.weekday()

    days = [date(2024, 1, 2) + timedelta(days=offset) for offset in range(69 + 28)]
    train_days, forecast_days = days[:69], days[69:]
    sales = [
        (f"{state} {day}", state, day)
        for state in ("AA", "BB")
        for day in train_days
        if revenue(state, day)
    ]
    exports = {
        "raw_customers": [
            (state, None, None, state, days[0]) for state in ("AA", "BB")
        ],
        "raw_orders": [
            (order_id, state, None, *[str(day)] * 5, day)
            for order_id, state, day in sales
        ],
        "raw_order_items": [
            (order_id, "1", "p", *[None] * 4, day) for order_id, _, day in sales * 2
        ],
        "raw_order_payments": [
            (order_id, *[None] * 3, str(revenue(state, day)), day)
            for order_id, state, day in sales
        ],
    }
    outlook_df = forecast.state_revenue_outlook(spark, write_exports(tmp_path, exports))
    assert_rows_equal(
        outlook_df,
        [
            (state, day, revenue(state, day))
            for state in ("AA", "BB")
            for day in forecast_days
        ],
    )
    assert forecast.state_revenue_outlook(spark, empty_dir).collect() == []


def test_segments_explain_most_of_the_variance(spark, sample_dir, tmp_path):
    buyers = segments.segment_buyers(spark, sample_dir, tmp_path).toPandas()
    features = np.log1p(buyers[list(segments.MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers.segment).transform("mean")
    assert (residuals**2).to_numpy().mean() <= 0.42
    assert set(buyers.segment) == set(range(5))
    assert ModelStore(spark, tmp_path, "buyer_segments").table("centres").count() == 15


def test_five_distinct_rfm_profiles_yield_five_segments_despite_imbalance(
    spark, tmp_path
):
    rfm_exprs = "1 AS recency_days", "1 AS orders", "double(if(id < 5, id, 0)) AS spent"
    store = ModelStore(spark, tmp_path, "segments")
    segmented_df = segments.assign_segments(
        spark.range(5000).selectExpr(*rfm_exprs), store
    )
    assert [
        segment
        for segment, _ in collect_sorted_rows(
            segmented_df["segment", "spent"].distinct()
        )
    ] == [*range(5)]


def test_seller_effects_match_ridge_regression_solution(spark, odd_dir, empty_dir):
    sql = "SELECT seller_id, product_category_name, review_score FROM described_sales"
    items = query(odd_dir, sql).to_pandas().dropna()
    seller_stats = items.groupby("seller_id").review_score.agg(["count", "mean"])
    design_matrix = pd.get_dummies(items.drop(columns="review_score")).to_numpy(float)
    global_mean = items.review_score.mean()
    regularized_gram = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        regularized_gram, design_matrix.T @ (items.review_score - global_mean)
    )
    actual = collect_sorted_rows(seller_ratings.adjusted_seller_ratings(spark, odd_dir))
    assert_rows_equal([row[:3] for row in actual], seller_stats.itertuples())
    assert [row[3] for row in actual] == pytest.approx(
        global_mean + effects[: len(seller_stats)], rel=1e-6
    )
    assert seller_ratings.adjusted_seller_ratings(spark, empty_dir).collect() == []


class Purchases:
    """Each buyer's products, split by whether they were first bought before or in the test period."""

    def __init__(self, data_dir: str):
        self.owned = defaultdict(set)
        self.later = defaultdict(set)
        self.category = {}
        for buyer, product, category, is_train in collect_sorted_rows(
            query(data_dir, PURCHASES_SQL)
        ):
            (self.owned if is_train else self.later)[buyer].add(product)
            self.category[product] = category
        self.buyers = Counter(
            product for owned in self.owned.values() for product in owned
        )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    purchases = Purchases(data_dir)
    category_totals = Counter()
    expected = []
    for product, buyer_count in purchases.buyers.items():
        category_totals[purchases.category[product]] += buyer_count
    for buyer, owned in purchases.owned.items():
        affinity = Counter(map(purchases.category.get, owned))
        scores = {
            product: affinity[purchases.category[product]]
            * (n / category_totals[purchases.category[product]])
            + recommendations.MARKET_WEIGHT * (n / purchases.buyers.total())
            for product, n in sorted(purchases.buyers.items())
            if product not in owned
        }
        top_products = sorted(scores, key=lambda product: -scores[product])[:10]
        expected += [(buyer, *entry) for entry in enumerate(top_products, start=1)]
    assert_rows_equal(recommendations.recommend_products(spark, data_dir), expected)


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path):
    purchases = Purchases(large_dir)
    recommended_by_buyer = defaultdict(set)
    recommendations_df = recommendations.recommend_products(spark, large_dir, tmp_path)
    for buyer, _, product in collect_sorted_rows(recommendations_df):
        recommended_by_buyer[buyer].add(product)
    ranking = sorted(
        purchases.buyers, key=lambda product: (-purchases.buyers[product], product)
    )
    returning_buyers = purchases.later.keys() & purchases.owned.keys()
    hits = baseline_hits = 0
    for buyer in returning_buyers:
        owned, held_out = purchases.owned[buyer], purchases.later[buyer]
        best_sellers = [
            candidate
            for candidate in ranking[: 10 + len(owned)]
            if candidate not in owned
        ][:10]
        hits += not held_out.isdisjoint(recommended_by_buyer[buyer])
        baseline_hits += not held_out.isdisjoint(best_sellers)
    assert hits >= 1.1 * baseline_hits
    metrics = ModelStore(spark, tmp_path, "recommender").quality()
    assert list(metrics.values()) == [len(returning_buyers), hits, baseline_hits]


def test_complaint_topics_are_attributed_to_sellers(spark, tmp_path):
    # Synthetic comments: each seller receives a single type of complaint, or only praise.
    reviews_by_seller = {
        "careless": ("1", "Hello, it came BROKEN: cracked, dented, crushed"),
        "slow": ("2", "hello, still waiting; delayed, overdue, lost"),
        "terse": ("1", "hello"),
        "good": ("5", "hello, lovely"),
    }
    day = date(2024, 1, 1)
    sales = [
        (f"{seller} {i}", seller) for seller in reviews_by_seller for i in range(40)
    ]
    exports = {
        "raw_orders": [(order_id, "c", *[None] * 6, day) for order_id, _ in sales],
        "raw_order_items": [
            (order_id, "1", "p", seller, *[None] * 3, day) for order_id, seller in sales
        ],
        "raw_order_reviews": [
            (order_id, order_id, *reviews_by_seller[seller], None, day)
            for order_id, seller in sales
        ],
    }
    topic_shares_df = complaints.review_comment_topics(
        spark, write_exports(tmp_path, exports)
    )
    careless, slow, terse = (
        topic_shares_df.where("scope = 'seller'").orderBy("name").collect()
    )
    assert (careless.orders, careless.share, slow.orders, slow.share) == (40, 1, 40, 1)
    assert careless.topic != slow.topic
    assert (terse.topic, terse.orders) == (None, 40)
    assert "broken" in careless.topic_words and "waiting" in slow.topic_words
    assert "hello" not in careless.topic_words + slow.topic_words


def test_rare_complaint_gets_topic_despite_large_vocabulary(spark, tmp_path):
    # The comments are synthetic.
    common_words = [f"word{i}" for i in range(6_000)]
    rows = [(f"c{i}", "common", True, common_words) for i in range(5)]
    rows += [(f"r{i}", "rare", True, ["battery", "exploded", "the"]) for i in range(4)]
    rows += [(None, "vague", True, ["the"])]
    schema = "review_id string, order_id string, bad boolean, words array<string>"
    store = ModelStore(spark, str(tmp_path), "topics")
    topics_df = complaints.assign_complaint_topics(
        spark.createDataFrame(rows, schema), store
    )
    has_topic_df = topics_df.selectExpr("order_id", "topic IS NOT NULL").distinct()
    assert_rows_equal(
        has_topic_df, [("common", True), ("rare", True), ("vague", False)]
    )


def test_complaint_shares_sum_to_one_in_every_scope(spark, odd_dir, empty_dir):
    topic_shares = complaints.review_comment_topics(spark, odd_dir).toPandas()
    assert set(topic_shares.scope) == {"overall", "seller", "category"}
    assert np.allclose(
        topic_shares.groupby(["scope", "name"], dropna=False).share.sum(), 1
    )
    assert complaints.review_comment_topics(spark, empty_dir).collect() == []
