"""Registry of the reports and checks that run on a stored lake, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from salesmart.datasets import CUSTOMERS, REVIEWS, RawTableReader
from salesmart.models import forecast, freight, seller_ratings
from salesmart.plans.place_history import build_location_history
from salesmart.plans.silver import Silver
from salesmart.plans.star import Star
from salesmart.quality import (
    cities,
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
    estimates,
    logistics,
    payments,
    places,
    products,
    revenue,
    service,
)

STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "monthly_revenue": revenue.by_month,
    "monthly_revenue_order_grain": revenue.by_month_per_order,
    "quarterly_revenue": revenue.by_quarter,
    "revenue_growth": revenue.growth_by_state,
    "daily_revenue_trend": revenue.daily_trend,
    "weekday_seasonality": revenue.seasonality,
    "state_revenue_outlook": forecast.outlook,
    "top_categories": products.best_categories,
    "category_performance": products.ranked_categories,
    "product_ranking": products.ranked_products,
    "geo_sales": places.sales_by_place,
    "sales_cube": cube.cube,
    "review_by_category": service.scores_by_category,
    "review_by_seller": service.scores_by_seller,
    "buyer_cohort_retention": buyers.cohort_retention,
    "buyer_rfm": buyers.rfm_scores,
    "adjusted_seller_ratings": seller_ratings.adjusted_ratings,
    "fit_freight_tariff": freight.route_tariffs,
}

# These need columns that the star schema omits, such as delivery times and payment types.
SILVER_REPORTS: dict[str, Callable[[Silver], DataFrame]] = {
    "seller_scorecard": service.scorecards,
    "delivery_by_route": logistics.route_times,
    "open_order_backlog": logistics.backlog,
    "payment_mix": payments.mix_by_month,
    "products_bought_together": baskets.product_pairs,
    "frequent_category_sets": baskets.category_sets,
    "approx_distinct_orders_buyers": estimates.orders_and_buyers,
    "approx_price_quantiles": estimates.price_quantiles,
    "approx_heavy_sellers": estimates.heavy_sellers,
    "length_check": silver_checks.lengths,
    "orphan_check": silver_checks.orphans,
    "repairable_references": silver_checks.near_misses,
    "late_order_arrivals": silver_checks.arrival_lags,
    "payment_reconciliation": silver_checks.unbalanced_orders,
    "order_timeline_check": order_checks.times_out_of_sequence,
    "repeated_item_lines": order_checks.double_counted_lines,
    "city_spelling_variants": cities.preferred_spellings,
    "match_misspelled_cities": cities.likely_typos,
}

# These need data that cleaning removes: duplicates, later record versions and unparseable values.
BRONZE_REPORTS: dict[str, Callable[[RawTableReader], DataFrame]] = {
    "required_value_check": raw_checks.missing_values,
    "repeated_key_check": raw_checks.repeated_keys,
    "conversion_failures": raw_checks.unreadable_values,
    "untranslated_categories": translations.missing_translations,
    "trace_item_lineage": lineage.item_lineage,
    "customer_place_history": lambda read_raw: build_location_history(
        read_raw(CUSTOMERS)
    ),
    "buyer_identity_groups": lambda read_raw: identities.resolve_identities(
        read_raw(CUSTOMERS)
    ),
    "approx_median_review_score": lambda read_raw: estimates.estimate_median_score(
        read_raw(REVIEWS)
    ),
}
