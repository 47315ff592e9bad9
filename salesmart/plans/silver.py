"""The silver layer: the seven cleaned tables, either computed on demand or stored."""

import hashlib
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from salesmart.concurrency import map_concurrently
from salesmart.datasets import CATEGORY, TRANSLATIONS, RawTableReader
from salesmart.functions.columns import count_nulls
from salesmart.plans import cleaning
from salesmart.plans.cleaning import RULES
from salesmart.sources.bronze import Bronze
from salesmart.sources.exports import make_export_reader
from salesmart.sources.frames import create_local_df
from salesmart.sources.storage import join_uri
from salesmart.sources.tables import Table

REFRESH_REPORT_SCHEMA = (
    "table_name string, ingestion_date date, rows_read bigint, rows_written bigint,"
    " null_cells bigint"
)


class Silver(Protocol):
    """Interface for reading cleaned tables by name."""

    def table(self, name: str, *columns: str) -> DataFrame:
        """Return the requested columns of a silver table, or all columns if none are given."""


class DerivedSilver:
    """Silver tables computed from raw tables, for queries that do not need them persisted.

    With ``sift``, requesting a table scans it for duplicates so that only those rows are shuffled.
    """

    def __init__(self, raw_reader: RawTableReader, sift: bool = False):
        self.raw = raw_reader
        self.sift = sift

    def table(self, name: str, *columns: str) -> DataFrame:
        rules = RULES[name]
        columns = columns or rules.source.schema.names
        raw_df = self.raw(rules.source)
        if rules.key:
            # Deduplication breaks ties left to right, so columns after the last needed one can be
            # pruned. The optimizer cannot infer this and would read and shuffle them all.
            source_columns = rules.source.columns
            last_index = max(
                source_columns.index(c)
                for c in (*rules.required, *columns)
                if c in source_columns
            )
            raw_df = raw_df.drop(*source_columns[last_index + 1 :])
        if rules is cleaning.PRODUCTS and CATEGORY in columns:
            cleaned_df = cleaning.clean_products(
                raw_df, self.raw(TRANSLATIONS), sift=self.sift
            )
        elif rules is cleaning.REVIEWS and "review_score" in columns:
            cleaned_df = cleaning.clean_reviews(raw_df, self.sift)
        else:
            cleaned_df = rules.apply(raw_df, self.sift)
        return cleaned_df.select(*columns)


class StoredSilver:
    """Silver tables stored under ``uri``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)

    def stored(self, name: str) -> Table:
        return Table(self.spark, join_uri(self.uri, name))

    def table(self, name: str, *columns: str) -> DataFrame:
        return (
            self.stored(name).read().select(*columns or RULES[name].source.schema.names)
        )

    def replace(self, source: Silver) -> dict[str, int]:
        """Overwrite all seven tables from ``source`` and return the row count written to each."""
        counts = map_concurrently(
            self.spark,
            lambda name: self.stored(name).replace(source.table(name)),
            RULES,
        )
        return dict(zip(RULES, counts))

    def content_id(self) -> str:
        """Return a fingerprint of the current table versions that changes when any table does."""
        folders = [self.stored(name).current().folders for name in RULES]
        return hashlib.sha256(repr(folders).encode()).hexdigest()[:16]


class FilteredSilver:
    """Stored silver tables with the same row filter applied to each."""

    def __init__(
        self, silver: StoredSilver, row_filter: Callable[[DataFrame], DataFrame]
    ):
        self._silver = silver
        self._narrow = row_filter

    def table(self, name: str, *columns: str) -> DataFrame:
        filtered_df = self._narrow(self._silver.stored(name).read())
        return filtered_df.select(*columns or RULES[name].source.schema.names)


def from_exports(
    spark: SparkSession, data_dir: str, sift: bool = False
) -> DerivedSilver:
    """Derive the silver tables from a directory of Parquet exports."""
    return DerivedSilver(make_export_reader(spark, data_dir), sift)


def refresh(bronze: Bronze, silver: StoredSilver) -> DataFrame:
    """Clean the latest snapshot of each bronze table and overwrite its silver table.

    All bronze tables are resolved first, so a missing one fails the job before any write.
    Returns one row per table with the ingestion date, rows read and written, and output null count.
    """
    sources = [*(rules.source for rules in RULES.values()), TRANSLATIONS]
    latest_partitions = {dataset: bronze.days(dataset)[-1:] for dataset in sources}
    snapshot = DerivedSilver(
        lambda dataset: bronze.read(dataset, latest_partitions[dataset]), sift=True
    )

    def refresh_table(rules: cleaning.CleaningRules) -> tuple:
        cleaned_df = snapshot.table(rules.name)
        table = silver.stored(rules.name)
        staged = table.stage(cleaned_df, null_cells=count_nulls(cleaned_df.columns))
        table.publish(staged)
        ingestion_date = max(latest_partitions[rules.source], default=None)
        rows_read = snapshot.raw(rules.source).count()
        return (
            rules.name,
            ingestion_date,
            rows_read,
            staged.row_count,
            staged.metrics["null_cells"],
        )

    table_metrics = map_concurrently(silver.spark, refresh_table, RULES.values())
    return create_local_df(silver.spark, table_metrics, REFRESH_REPORT_SCHEMA)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated customers from ``data_dir`` with uppercase locations."""
    return from_exports(spark, data_dir).table("customers")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated orders from ``data_dir`` with five parsed timestamps."""
    return from_exports(spark, data_dir).table("orders")


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, distinct order items from ``data_dir`` with numeric monetary columns."""
    return from_exports(spark, data_dir).table("order_items")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, distinct payments from ``data_dir`` with numeric payment values."""
    return from_exports(spark, data_dir).table("payments")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated reviews from ``data_dir`` with null scores set to the median."""
    return from_exports(spark, data_dir).table("reviews")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated products from ``data_dir`` with English category names."""
    return from_exports(spark, data_dir).table("products")


def sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated sellers from ``data_dir`` with uppercase locations."""
    return from_exports(spark, data_dir).table("sellers")
