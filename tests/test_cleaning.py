"""Unit tests for each cleaning rule, using handwritten rows."""

from datetime import date, datetime

import pytest

from salesmart import datasets
from salesmart.plans import cleaning
from salesmart.plans.silver import from_exports
from salesmart.sources.frames import create_local_df
from tests.support import assert_rows_equal

EARLY, LATE = date(2024, 1, 1), date(2024, 1, 15)


def create_reviews_df(spark, *rows: tuple):
    return create_local_df(
        spark, [(*row, None, None, EARLY) for row in rows], datasets.REVIEWS.schema
    )


def test_locations_use_full_unicode_uppercase_and_ids_are_unchanged(spark):
    raw_rows = [
        ("c", "b", "straße é ", "aa", EARLY),
        ("c", "b", "moved", "bb", LATE),
        ("C", None, None, None, LATE),
        ("", "b", "x", "y", EARLY),
        (None, "b", "x", "y", EARLY),
    ]
    assert_rows_equal(
        cleaning.clean_customers(
            create_local_df(spark, raw_rows, datasets.CUSTOMERS.schema)
        ),
        [
            ("c", "b", "STRASSE É ", "AA", EARLY),
            ("C", None, None, None, LATE),
            ("", "b", "X", "Y", EARLY),
        ],
    )


def test_duplicate_with_null_customer_id_does_not_replace_valid_order(spark):
    raw_rows = [("o", None, "2023-05-04", EARLY), ("o", "c", "pending", LATE)]
    schema = "order_id string, customer_id string, order_approved_at string, export_date date"
    assert_rows_equal(
        cleaning.clean_orders(create_local_df(spark, raw_rows, schema)),
        [("o", "c", None, LATE)],
    )


def test_items_are_deduplicated_before_type_casting(spark):
    raw_rows = [
        ("o", "1", "p", None, "2024-01-02", "12.90", "tbd", LATE),
        ("o", "1", "p", None, "2024-01-02", "12.90", "tbd", EARLY),
        ("o", "1", "p", None, "2024-01-02", "12.9", "tbd", LATE),
        ("o", "2", None, "s", None, "1", "1", EARLY),
    ]
    typed_row = ("o", "1", "p", None, datetime(2024, 1, 2), 12.9, None)
    items_df = cleaning.clean_order_items(
        create_local_df(spark, raw_rows, datasets.ORDER_ITEMS.schema)
    )
    assert_rows_equal(items_df, [(*typed_row, EARLY), (*typed_row, LATE)])


def test_shipping_limit_date_column_is_optional(spark):
    row = ("o", "1", "p", "s", None, "1", "2", EARLY)
    raw_df = create_local_df(spark, [row], datasets.ORDER_ITEMS.schema).drop(
        "shipping_limit_date"
    )
    items_df = cleaning.clean_order_items(raw_df)
    assert_rows_equal(items_df, [("o", "1", "p", "s", 1.0, 2.0, EARLY)])


@pytest.mark.parametrize(
    ("given", "filled"),
    [
        (["4.5", "5", "tbd", None], [4.5, 5.0, 4.5, 4.5]),
        (["10", "-1", "2", None], [10.0, -1.0, 2.0, 2.0]),
        (["NaN", None], [None, None]),
        ([], []),
    ],
)
def test_missing_scores_are_imputed_with_median(spark, given, filled):
    raw_df = create_reviews_df(
        spark, *((str(i), "o", score) for i, score in enumerate(given))
    )
    scores_df = cleaning.clean_reviews(raw_df).select("review_id", "review_score")
    assert_rows_equal(scores_df, [(str(i), score) for i, score in enumerate(filled)])


def test_null_review_ids_are_deduplicated_and_null_order_ids_are_dropped(spark):
    raw_df = create_reviews_df(
        spark, (None, "b", "1"), (None, "a", "5"), ("r", None, "1"), ("s", "a", None)
    )
    cleaned_df = cleaning.clean_reviews(raw_df).select(
        "review_id", "order_id", "review_score"
    )
    assert_rows_equal(cleaned_df, [(None, "a", 5.0), ("s", "a", 5.0)])


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("orders", ["order_status", "export_date"]),
        ("reviews", ["order_id", "review_score"]),
    ],
)
def test_column_pruning_does_not_affect_deduplication(spark, odd_dir, name, columns):
    silver = from_exports(spark, odd_dir)
    assert_rows_equal(
        silver.table(name, *columns), silver.table(name).toArrow().select(columns)
    )
