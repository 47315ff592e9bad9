"""Tests for decimal overflow and rounding of monetary amounts in reports."""

from datetime import date

import pytest

from salesmart.plans import facts
from salesmart.quality.silver_checks import payment_reconciliation
from salesmart.reports import cube, payments, products, revenue
from tests.marketplace import write_exports

DAY = date(2024, 1, 1)


def write_single_sale_exports(output_dir, amount: str) -> str:
    exports = {
        "raw_orders": [("o", "c", "delivered", "2024-01-01", *[None] * 4, DAY)],
        "raw_order_items": [("o", "1", "p", "s", None, amount, None, DAY)],
        "raw_order_payments": [
            (order_id, "1", "card", "1", amount, DAY) for order_id in ("o", "lost")
        ],
        "raw_customers": [("c", "b", "city", "AA", DAY)],
        "raw_products": [("p", "livros", *[None] * 7, DAY)],
        "category_translation": [("livros", "books")],
    }
    return write_exports(output_dir, exports)


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (revenue.monthly_revenue, "revenue"),
        (revenue.quarterly_revenue, "order_grain_revenue"),
        (revenue.revenue_growth, "cumulative_revenue"),
        (revenue.revenue_restatement, "revenue_now"),
        (products.top_categories, "total_revenue"),
        (products.product_ranking, "revenue"),
        (facts.fact_orders, "price_total"),
        (cube.sales_cube, "revenue"),
        (payments.payment_mix, "amount"),
        (payment_reconciliation, "difference"),
    ],
)
def test_reports_include_extreme_amount_without_overflow(
    spark, tmp_path, report, column
):
    assert (
        report(spark, write_single_sale_exports(tmp_path, "1e30")).first()[column]
        == 1e30
    )


def test_amount_is_rounded_only_once(spark, tmp_path):
    quarter = revenue.quarterly_revenue(
        spark, write_single_sale_exports(tmp_path, "0.0049996")
    ).first()
    assert quarter.revenue == quarter.order_grain_revenue == 0
