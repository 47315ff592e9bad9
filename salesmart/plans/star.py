"""The reporting interface to the star schema, whether stored in a warehouse or derived on demand.

A report joins facts to dimensions on ``customer_key``, ``product_key`` and ``seller_key`` and
treats the keys as opaque. The same report therefore runs on gold tables and on raw exports.
"""

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_safe_join
from salesmart.plans import facts, silver
from salesmart.plans.dimensions import get_valid_members
from salesmart.plans.star_schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    GoldTable,
)
from salesmart.plans.warehouse import Warehouse


class Star(Protocol):
    """Interface for reading facts and dimensions.

    ``extra_columns`` may include ``payment_value``, ``review_score`` and customer attributes.
    """

    def items(self, *extra_columns: str) -> DataFrame:
        """Return one row per unit sold.

        Includes order ID, ``full_date``, three dimension keys, price, freight and extra columns.
        """

    def orders(self, *extra_columns: str) -> DataFrame:
        """Return one row per order that has items.

        Includes order ID, ``full_date``, customer key, item totals and extra columns.
        """

    def dimension(self, dimension: GoldTable) -> DataFrame:
        """Return the members of a dimension with all columns."""


class DerivedStar:
    """A star schema derived from silver tables, using natural keys in place of surrogate keys."""

    _KEYS = {d.natural_key: d.key for d in (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER)}

    def __init__(self, tables: silver.Silver):
        self._silver = tables

    def items(self, *extra_columns: str) -> DataFrame:
        return facts.build_item_facts(self._silver, *extra_columns).withColumnsRenamed(
            self._KEYS
        )

    def orders(self, *extra_columns: str) -> DataFrame:
        return facts.build_order_facts(self._silver, *extra_columns).withColumnsRenamed(
            self._KEYS
        )

    def dimension(self, dimension: GoldTable) -> DataFrame:
        key = F.col(dimension.natural_key).alias(dimension.key)
        return get_valid_members(self._silver, dimension).select(
            key, *dimension.content
        )


class StoredStar:
    """A star schema read from a warehouse, optionally limited to ``months`` (``["2024-01"]``)."""

    def __init__(self, warehouse: Warehouse, months: Collection[str] | None = None):
        self._warehouse = warehouse
        self._fact = warehouse.fact(months)

    def items(self, *extra_columns: str) -> DataFrame:
        return self._described(self._fact, extra_columns)

    def orders(self, *extra_columns: str) -> DataFrame:
        measures = [name for name in extra_columns if name in facts.ORDER_MEASURES]
        group_columns = ("order_id", DIM_DATE.key, DIM_CUSTOMER.key, *measures)
        return self._described(
            facts.aggregate_items_by_order(self._fact, DIM_SELLER.key, *group_columns),
            extra_columns,
        )

    def dimension(self, dimension: GoldTable) -> DataFrame:
        return self._warehouse.read(dimension)

    def _described(self, df: DataFrame, extra_columns: tuple[str, ...]) -> DataFrame:
        df = describe(df, self, DIM_DATE, "full_date", how="left")
        customer_columns = [
            name for name in extra_columns if name in DIM_CUSTOMER.attributes
        ]
        return (
            describe(df, self, DIM_CUSTOMER, *customer_columns, how="left")
            if customer_columns
            else df
        )


def describe(
    df: DataFrame, star: Star, dimension: GoldTable, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join dimension columns onto ``df``. The default inner join drops unmatched rows."""
    dimension_df = star.dimension(dimension).select(dimension.key, *columns)
    return skew_safe_join(df, dimension_df, dimension.key, how)


def from_exports(spark: SparkSession, data_dir: str, sift: bool = False) -> DerivedStar:
    """Derive the star schema from a directory of Parquet exports without persisting it."""
    return DerivedStar(silver.from_exports(spark, data_dir, sift))
