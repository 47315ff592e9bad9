"""Test helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from salesmart.definitions import expand_query
from salesmart.sources.tables import Table

Rows = DataFrame | pa.Table | Iterable[Sequence]

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}
# Trigger skew handling at a few hundred kilobytes, versus hundreds of megabytes on a cluster.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def collect_sorted_rows(rows: Rows) -> list[tuple]:
    """Collect rows as sorted tuples, ignoring small floating-point differences when sorting."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for i, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        if len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ):
            actual[i] = expected_row
    assert actual == expected


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL that can reference the exports in ``data_dir`` and the library's SQL definitions."""
    return run_sql(data_dir, expand_query(sql))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, definition: str
) -> None:
    """Assert that the schema and rows match the named SQL definition run on these exports."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = query(data_dir, f"FROM {definition}")
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual_table, expected)


def get_expected_sales(
    data_dir: str,
    dimension_dirs: Sequence[str],
    customer_definition: str = "customer_members",
) -> list[tuple]:
    """Return the expected fact rows, nulling dimension IDs found in none of ``dimension_dirs``."""
    dimensions = (
        "date_members",
        customer_definition,
        "product_members",
        "seller_members",
    )
    known_keys = [
        {
            row[0]
            for directory in dimension_dirs
            for row in collect_sorted_rows(query(directory, f"FROM {name}"))
        }
        for name in dimensions
    ]
    return [
        (
            row[0],
            *(key if key in keys else None for key, keys in zip(row[1:5], known_keys)),
            *row[5:],
        )
        for row in collect_sorted_rows(query(data_dir, "FROM fact_rows"))
    ]


def assert_surrogate_keys(df: DataFrame, key: str, above: int = 0) -> None:
    keys = [value for (value,) in collect_sorted_rows(df.select(key))]
    assert len(set(keys)) == len(keys)
    assert all(value > above for value in keys)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def crashing_before(*tables: str) -> AbstractContextManager:
    """Inject and expect a crash after one of these tables is written but before it is published."""
    return _simulate_publish_crash(tables, published=False)


def crashing_after(*tables: str) -> AbstractContextManager:
    """Inject and expect a crash immediately after one of these tables is published."""
    return _simulate_publish_crash(tables, published=True)


@contextmanager
def _simulate_publish_crash(tables: Sequence[str], published: bool) -> Iterator[None]:
    original_publish = Table.publish

    def publish_or_crash(table: Table, *args, **kwargs) -> None:
        should_crash = table.uri.endswith(tuple(f"/{name}" for name in tables))
        if published or not should_crash:
            original_publish(table, *args, **kwargs)
        if should_crash:
            raise RuntimeError("The process died")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="The process died"
    ):
        patch.setattr(Table, "publish", publish_or_crash)
        yield


@contextmanager
def settings(spark, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override the configuration of the shared Spark session."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return actual == wanted
