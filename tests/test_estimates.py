"""Check that sketch estimates match exact results within their stated error bounds."""

import math
import random
from datetime import date

import pytest

from salesmart.reports import estimates
from tests.marketplace import write_exports
from tests.support import query, collect_sorted_rows

CATEGORIZED_SALES_SQL = "FROM described_sales WHERE product_category_name IS NOT NULL"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write one category with more orders, buyers, sellers and prices than a sketch tracks exactly."""
    rng = random.Random(3)
    export_date = date(2024, 1, 1)
    ids = list(map(str, range(60_000)))

    def sample_seller() -> str:
        return rng.choices(
            ["big", "near", "small", str(rng.random())], [30, 2.2, 0.9, 67]
        )[0]

    def sample_amount() -> str:
        return f"{rng.lognormvariate(3, 1):.2f}"

    exports = {
        "raw_customers": [(n, str(int(n) // 2), None, None, export_date) for n in ids],
        "raw_orders": [
            (n, n, None, f"202{n[-1]}-01-01", *[None] * 4, export_date) for n in ids
        ],
        "raw_order_items": [
            (n, "1", "p", sample_seller(), None, sample_amount(), None, export_date)
            for n in ids
        ],
        "raw_order_reviews": [
            (n, n, sample_amount(), None, None, export_date) for n in ids
        ],
        "raw_products": [("p", "casa", *[None] * 7, export_date)],
        "category_translation": [("casa", "home")],
    }
    return write_exports(tmp_path_factory.mktemp("crowded"), exports)


@pytest.fixture(params=["odd_dir", "crowded_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_in_rank(
    estimate: float, values: list[float], probability: float
) -> None:
    min_rank = math.floor((probability - 0.01) * len(values))
    max_rank = math.ceil((probability + 0.01) * len(values))
    assert estimate in sorted(values)[max(min_rank - 1, 0) : max_rank]


def test_approx_median_review_score(spark, data_dir):
    scores = query(data_dir, "FROM surviving_reviews")["review_score"].to_pylist()
    non_null_scores = [score for score in scores if score is not None]
    [(median, *counts)] = estimates.approx_median_review_score(
        spark, data_dir
    ).collect()
    assert counts == [len(non_null_scores), scores.count(None)]
    if non_null_scores:
        assert_near_in_rank(median, non_null_scores, 0.5)
    else:
        assert median is None


def test_approx_price_quantiles(spark, data_dir):
    sql = f"SELECT product_category_name, list(price) {CATEGORIZED_SALES_SQL} AND price NOT NULL GROUP BY 1"
    prices_by_category = dict(collect_sorted_rows(query(data_dir, sql)))
    approx_rows = collect_sorted_rows(estimates.approx_price_quantiles(spark, data_dir))
    assert [row[0] for row in approx_rows] == list(prices_by_category)
    for category, count, min_price, *quantiles, max_price in approx_rows:
        prices = prices_by_category[category]
        assert (count, min_price, max_price) == (len(prices), min(prices), max(prices))
        for estimate, probability in zip(
            quantiles, (0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert_near_in_rank(estimate, prices, probability)


def test_approx_distinct_orders_and_buyers(spark, data_dir):
    sql = f"""
        SELECT product_category_name, year, month, count(*), count(DISTINCT order_id),
               count(DISTINCT customer_unique_id)
        {CATEGORIZED_SALES_SQL} AND full_date IS NOT NULL GROUP BY product_category_name, ROLLUP (year, month)
    """
    approx_rows = collect_sorted_rows(
        estimates.approx_distinct_orders_buyers(spark, data_dir)
    )
    for approx_row, exact_row in zip(
        approx_rows, collect_sorted_rows(query(data_dir, sql)), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.05)


def test_approx_heavy_sellers(spark, data_dir):
    sql = """
        SELECT product_category_name, seller_id, count(*),
               (sum(count(*)) OVER (PARTITION BY product_category_name))::BIGINT
        FROM fact_rows JOIN product_members USING (product_id)
        WHERE product_category_name IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_heavy_sellers(spark, data_dir))
    }
    for category, seller, item_count, total in collect_sorted_rows(
        query(data_dir, sql)
    ):
        if (category, seller) in heavy_hitters:
            assert item_count >= 0.01 * total
            assert heavy_hitters.pop((category, seller)) == (
                pytest.approx(item_count, abs=0.005 * total),
                total,
            )
        else:
            assert item_count < 0.02 * total
    assert not heavy_hitters
