from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from salesmart.functions import dates, money
from salesmart.functions.columns import ratio
from salesmart.functions.parsing import NULL_MARKERS, null_if_marker, to_number, to_time
from salesmart.sources.frames import create_local_df


def assert_maps(spark, column_func, expected: dict) -> None:
    df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", column_func("text")).collect()) == expected


def aggregate(spark, agg_func, amounts):
    df = create_local_df(spark, [(amount,) for amount in amounts], "amount double")
    return df.agg(agg_func("amount")).first()[0]


def test_numbers_are_parsed_strictly(spark):
    valid_cases = {
        "12.90": 12.9,
        " -3 ": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.29e+01": 12.9,
        "1E2": 100.0,
    }
    invalid_inputs = [
        "12,90",
        "$ 10",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "1 2",
        "5\n",
        "\t5",
    ]
    assert_maps(
        spark,
        to_number,
        valid_cases | dict.fromkeys([*invalid_inputs, "٣", ".", "", None]),
    )


def test_timestamps_are_parsed_strictly_without_time_zone(spark):
    valid_cases = {
        "2023-05-04 13:02:59": datetime(2023, 5, 4, 13, 2, 59),
        " 2024-02-29 ": datetime(2024, 2, 29),
        # This time falls in a DST gap in the session time zone.
        "2023-09-24T02:30:00": datetime(2023, 9, 24, 2, 30),
    }
    invalid_inputs = [
        "2023-02-30 10:15:00",
        "2023-05-04 24:00:00",
        "2023-05-04 23:59:60",
        "2023-05-04 13:02",
        "2023-05-04 13:02:59Z",
        "2023-5-4",
        "2023",
        "0000-00-00 00:00:00",
        "04/05/2023 13:02",
        "now",
        None,
    ]
    assert_maps(spark, to_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_only_exact_null_markers_become_null(spark):
    non_markers = [" NA", "na", "NONE", "0", " "]
    assert_maps(
        spark,
        null_if_marker,
        dict.fromkeys(NULL_MARKERS) | dict(zip(non_markers, non_markers)),
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1.005], 1.01),
        ([-1.0, -0.005], -1.01),
        ([1e15, 0.01, -1e15, None], 0.01),
        ([1e30, 0.015, -1e30], 0.02),
        ([1e30, 5.0], 1e30),
        ([None], None),
    ],
)
def test_totals_are_exact_and_round_half_away_from_zero(spark, amounts, total):
    assert aggregate(spark, money.total, amounts) == total


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, None], 0.3),
        ([1e40, 5.0], 1e40),
        ([9e27, 9e27], 1.8e28),
        ([None], None),
    ],
)
def test_plain_total_does_not_overflow_on_extreme_amounts(spark, amounts, total):
    assert aggregate(spark, money.plain_total, amounts) == total


def test_week_starts_on_sunday(spark):
    date_parts = dates.calendar_columns(
        F.lit(date(2023, 12, 31)), "year", "quarter", "month", "day_of_week"
    )
    assert spark.range(1).select(*date_parts).first() == (2023, 4, 12, 1)


def test_days_between_ignores_dst_transition(spark):
    timestamps = to_time(F.lit("2023-09-23 12:00:00")), to_time(
        F.lit("2023-09-24 12:00:00")
    )
    assert spark.range(1).select(dates.days_between(*timestamps)).first()[0] == 1


def test_ratio_with_zero_denominator_is_null(spark):
    assert spark.range(1).select(ratio(F.lit(1), "id")).first()[0] is None
