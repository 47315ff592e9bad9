"""The five gold tables: their columns, types and constraints."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from salesmart.datasets import CATEGORY
from salesmart.operators.constraints import Field

# Maximum lengths of IDs, names and state codes in the warehouse, in code points.
MAX_ID_LENGTH = 64
MAX_NAME_LENGTH = 128
MAX_STATE_LENGTH = 2


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition. The surrogate key comes first, then a dimension's natural key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def natural_key(self) -> str:
        return self.fields[1].name

    @property
    def content(self) -> list[str]:
        """All column names except the surrogate key."""
        return [field.name for field in self.fields[1:]]

    @property
    def attributes(self) -> list[str]:
        """A dimension's attribute columns, excluding the surrogate and natural keys."""
        return [field.name for field in self.fields[2:]]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _surrogate_key_field(name: str) -> Field:
    return Field(name, LongType(), required=True, unique=True)


def _natural_key_field(name: str) -> Field:
    return Field(
        name, StringType(), required=True, unique=True, max_length=MAX_ID_LENGTH
    )


DIM_DATE = GoldTable(
    "dim_date",
    (
        _surrogate_key_field("date_key"),
        Field("full_date", DateType(), required=True, unique=True),
        Field("year", ShortType(), required=True),
        Field("month", ShortType(), required=True),
        Field("quarter", ShortType(), required=True),
        Field("day_of_week", ShortType(), required=True),
    ),
)
DIM_CUSTOMER = GoldTable(
    "dim_customer",
    (
        _surrogate_key_field("customer_key"),
        _natural_key_field("customer_id"),
        Field("customer_unique_id", StringType(), max_length=MAX_ID_LENGTH),
        Field("customer_city", StringType(), max_length=MAX_NAME_LENGTH),
        Field("customer_state", StringType(), max_length=MAX_STATE_LENGTH),
    ),
)
DIM_PRODUCT = GoldTable(
    "dim_product",
    (
        _surrogate_key_field("product_key"),
        _natural_key_field("product_id"),
        Field(CATEGORY, StringType(), max_length=MAX_NAME_LENGTH),
        Field("product_weight_g", DoubleType()),
    ),
)
DIM_SELLER = GoldTable(
    "dim_seller",
    (
        _surrogate_key_field("seller_key"),
        _natural_key_field("seller_id"),
        Field("seller_city", StringType(), max_length=MAX_NAME_LENGTH),
        Field("seller_state", StringType(), max_length=MAX_STATE_LENGTH),
    ),
)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER)

MEASURES = ("price", "freight_value", "payment_value", "review_score")
FACT_SALES = GoldTable(
    "fact_sales",
    (
        _surrogate_key_field("order_item_sk"),
        *(
            Field(dimension.key, LongType(), points_to=dimension.name)
            for dimension in DIMENSIONS
        ),
        Field("order_id", StringType(), max_length=MAX_ID_LENGTH),
        *(Field(name, DoubleType()) for name in MEASURES),
    ),
)
GOLD_TABLES = (*DIMENSIONS, FACT_SALES)
