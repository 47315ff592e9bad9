"""Registry of the models trained on the data lake, keyed by their CLI names."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from salesmart.datasets import REVIEWS
from salesmart.models.categories import predict_categories
from salesmart.models.comment_scores import predict_review_scores
from salesmart.models.complaints import analyze_complaints
from salesmart.models.delivery_times import delivery_days
from salesmart.models.forecast import publish_state_forecasts
from salesmart.models.low_reviews import predict_low_review_risk
from salesmart.models.recommendations import publish_recommendations
from salesmart.models.segments import assign_segments
from salesmart.models.store import ModelStore
from salesmart.plans.lake import Lake
from salesmart.reports.buyers import compute_buyer_rfm

# These models train on data before a split date and are evaluated on the rest.
DATE_SPLIT_MODELS: dict[str, Callable[[Lake, ModelStore, date], DataFrame]] = {
    "low_review": lambda lake, store, test_from: predict_low_review_risk(
        lake.silver, store, test_from
    ),
    "delivery_days": lambda lake, store, test_from: delivery_days(
        lake.silver, store, test_from
    ),
    "missing_category": lambda lake, store, test_from: predict_categories(
        lake.silver, store, test_from
    ),
    "missing_score": lambda lake, store, test_from: predict_review_scores(
        _read_bronze_reviews(lake), store, test_from
    ),
    "recommender": lambda lake, store, test_from: publish_recommendations(
        lake.star(), store, test_from
    ),
}

FULL_DATA_MODELS: dict[str, Callable[[Lake, ModelStore], DataFrame]] = {
    "state_revenue": lambda lake, store: publish_state_forecasts(lake.star(), store),
    "buyer_segments": lambda lake, store: assign_segments(
        compute_buyer_rfm(lake.star()), store
    ),
    "complaint_topics": lambda lake, store: analyze_complaints(
        _read_bronze_reviews(lake), lake.silver, store
    ),
}


def _read_bronze_reviews(lake: Lake) -> DataFrame:
    """Read reviews from bronze, because silver does not distinguish original from imputed scores."""
    return lake.bronze.read(REVIEWS)
