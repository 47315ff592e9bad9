"""Check every job that can be expressed in plain SQL against its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from salesmart.models import freight
from salesmart.plans import facts, gold, place_history, silver
from salesmart.quality import (
    cities,
    coverage,
    gate,
    identities,
    lineage,
    order_checks,
    raw_checks,
    silver_checks,
    translations,
)
from salesmart.reports import (
    baskets,
    buyers,
    cube,
    logistics,
    payments,
    places,
    products,
    revenue,
    service,
)
from tests.support import assert_matches_sql, collect_sorted_rows

JOBS = {
    "clean_customers": silver.customers,
    "clean_orders": silver.orders,
    "clean_order_items": silver.order_items,
    "clean_payments": silver.payments,
    "clean_reviews": silver.reviews,
    "clean_products": silver.products,
    "clean_sellers": silver.sellers,
    "described_sales": gold.silver_to_gold,
    "customer_place_history": place_history.customer_place_history,
    "payments_per_order": facts.payments_per_order,
    "reviews_per_order": facts.reviews_per_order,
    "fact_rows": facts.fact_rows,
    "fact_orders": facts.fact_orders,
    "required_value_check": raw_checks.required_value_check,
    "repeated_key_check": raw_checks.repeated_key_check,
    "conversion_failures": raw_checks.conversion_failures,
    "untranslated_categories": translations.untranslated_categories,
    "length_check": silver_checks.length_check,
    "orphan_check": silver_checks.orphan_check,
    "repairable_references": silver_checks.repairable_references,
    "late_order_arrivals": silver_checks.late_order_arrivals,
    "payment_reconciliation": silver_checks.payment_reconciliation,
    "order_timeline_check": order_checks.order_timeline_check,
    "repeated_item_lines": order_checks.repeated_item_lines,
    "row_count_gate": gate.row_count_gate,
    "verify_warehouse_counts": coverage.verify_warehouse_counts,
    "city_spelling_variants": cities.city_spelling_variants,
    "misspelled_cities": cities.match_misspelled_cities,
    "buyer_identity_groups": identities.buyer_identity_groups,
    "item_lineage": lineage.trace_item_lineage,
    "monthly_revenue": revenue.monthly_revenue,
    "monthly_revenue_order_grain": revenue.monthly_revenue_order_grain,
    "quarterly_revenue": revenue.quarterly_revenue,
    "revenue_growth": revenue.revenue_growth,
    "revenue_restatement": revenue.revenue_restatement,
    "daily_revenue_trend": revenue.daily_revenue_trend,
    "weekday_seasonality": revenue.weekday_seasonality,
    "top_categories": products.top_categories,
    "category_performance": products.category_performance,
    "product_ranking": products.product_ranking,
    "geo_sales": places.geo_sales,
    "sales_cube": cube.sales_cube,
    "review_by_category": service.review_by_category,
    "review_by_seller": service.review_by_seller,
    "seller_scorecard": service.seller_scorecard,
    "delivery_by_route": logistics.delivery_by_route,
    "open_order_backlog": logistics.open_order_backlog,
    "payment_mix": payments.payment_mix,
    "buyer_cohort_retention": buyers.buyer_cohort_retention,
    "buyer_rfm": buyers.buyer_rfm,
    "products_bought_together": baskets.products_bought_together,
    "frequent_category_sets": baskets.frequent_category_sets,
    "freight_tariff": freight.fit_freight_tariff,
}
# These jobs return one row per column even on empty input, a case their SQL does not cover.
EMPTY_INPUT_ROW_COUNTS = {"required_value_check": 41, "length_check": 10}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Jobs run concurrently, as each uses only one core."""

    def run_job(name: str, data_dir: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, folder): pool.submit(run_job, name, request.getfixturevalue(folder))
            for name, folder in cases
        }


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(request, results, name, folder):
    result = results[name, folder].result()
    if folder == "empty_dir" and name in EMPTY_INPUT_ROW_COUNTS:
        counts = result.select(
            [field.name for field in result.schema if field.type == pa.int64()]
        )
        assert [any(row) for row in collect_sorted_rows(counts)] == [
            False
        ] * EMPTY_INPUT_ROW_COUNTS[name]
    else:
        assert_matches_sql(result, request.getfixturevalue(folder), name)
    assert result.num_rows > 0 or folder == "empty_dir"
