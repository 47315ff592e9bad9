"""The datasets that the marketplace exports, with their declared schemas.

Every field arrives as text, exactly as it was written. Types are given during cleaning, so a
value that cannot be read never stops an ingestion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StringType, StructField, StructType

EXPORT_DATE = "export_date"


@dataclass(frozen=True)
class Dataset:
    """A source table definition: its string columns and whether rows have an export date."""

    name: str
    columns: tuple[str, ...]
    dated: bool = True

    @property
    def schema(self) -> StructType:
        fields = [StructField(name, StringType()) for name in self.columns]
        if self.dated:
            fields.append(StructField(EXPORT_DATE, DateType()))
        return StructType(fields)


# Reads a dataset's raw rows, e.g. from an export directory, one bronze day or all of bronze.
RawTableReader = Callable[[Dataset], DataFrame]

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

CUSTOMER_UNIQUE_ID = "customer_unique_id"
COMMENT = "review_comment_message"
CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"

CUSTOMERS = Dataset(
    "raw_customers",
    ("customer_id", "customer_unique_id", "customer_city", "customer_state"),
)
ORDERS = Dataset(
    "raw_orders", ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS)
)
ORDER_ITEMS = Dataset(
    "raw_order_items",
    (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
)
PAYMENTS = Dataset(
    "raw_order_payments",
    (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
)
REVIEWS = Dataset(
    "raw_order_reviews",
    (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_message",
        "review_creation_date",
    ),
)
# "lenght" is how the source system spells these two columns.
PRODUCTS = Dataset(
    "raw_products",
    (
        "product_id",
        CATEGORY,
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
)
SELLERS = Dataset("raw_sellers", ("seller_id", "seller_city", "seller_state"))
TRANSLATIONS = Dataset(
    "category_translation", (CATEGORY, ENGLISH_CATEGORY), dated=False
)

DATED_DATASETS = (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS, PRODUCTS, SELLERS)
DATASETS = (*DATED_DATASETS, TRANSLATIONS)
