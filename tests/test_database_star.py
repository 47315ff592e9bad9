"""Tests for the database-backed star schema, using embedded Derby."""

import uuid

import pytest

from salesmart.operators.keys import with_dense_keys
from salesmart.plans.silver import from_exports
from tests.support import assert_rows_equal, query, collect_sorted_rows


def test_dense_keys_are_consecutive_across_uneven_and_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=7).filter("id < 20 OR id % 30 = 0")
    keyed_rows = collect_sorted_rows(with_dense_keys(df, "key", 2**40))
    assert [key - 2**40 for key, _ in keyed_rows] == list(range(1, 24))
    assert_rows_equal([(source_id,) for _, source_id in keyed_rows], df)
