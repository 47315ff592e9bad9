"""Derive dimension members from the silver tables, before surrogate keys are assigned."""

from pyspark.sql import DataFrame

from salesmart.datasets import PURCHASED_AT
from salesmart.functions.dates import calendar_columns, as_date
from salesmart.operators.constraints import filter_within_length_limits
from salesmart.operators.joins import skew_safe_join
from salesmart.plans.silver import Silver
from salesmart.plans.star_schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    GoldTable,
)

SILVER_SOURCE = {
    DIM_CUSTOMER: "customers",
    DIM_PRODUCT: "products",
    DIM_SELLER: "sellers",
}


def get_candidate_members(silver: Silver, dimension: GoldTable) -> DataFrame:
    """Return one row per natural key, including rows that exceed the warehouse's length limits.

    The date dimension contains only dates with at least one order.
    """
    if dimension is not DIM_DATE:
        return silver.table(SILVER_SOURCE[dimension], *dimension.content)
    orders = silver.table("orders", PURCHASED_AT)
    order_dates = (
        orders.select(as_date(PURCHASED_AT).alias("full_date")).distinct().dropna()
    )
    return order_dates.select(
        "full_date", *calendar_columns("full_date", *DIM_DATE.attributes)
    )


def get_valid_members(silver: Silver, dimension: GoldTable) -> DataFrame:
    """Return the candidate members that satisfy the dimension's length limits."""
    return filter_within_length_limits(
        get_candidate_members(silver, dimension), dimension.fields
    )


def with_attributes(
    df: DataFrame, silver: Silver, dimension: GoldTable, *attributes: str
) -> DataFrame:
    """Left join dimension attributes on the natural key. Unmatched rows get null attributes."""
    lookup = get_valid_members(silver, dimension).select(
        dimension.natural_key, *attributes
    )
    return skew_safe_join(df, lookup, dimension.natural_key, "left")
