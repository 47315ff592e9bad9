"""Row-level lineage for order items: each row's load outcome and the exports its sale came from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import EXPORT_DATE, ORDER_ITEMS, RawTableReader
from salesmart.operators.constraints import filter_within_length_limits
from salesmart.operators.joins import skew_safe_join
from salesmart.plans import cleaning
from salesmart.plans.dimensions import SILVER_SOURCE
from salesmart.plans.silver import DerivedSilver, Silver
from salesmart.plans.star_schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    MAX_ID_LENGTH,
    GoldTable,
)
from salesmart.sources.exports import make_export_reader
from salesmart.sources.tables import save

_LINEAGE_DATE_COLUMNS = (
    "order_day",
    "customer_day",
    "product_day",
    "seller_day",
    "payment_day",
    "review_day",
)


def item_lineage(read_raw: RawTableReader) -> DataFrame:
    """Return each distinct raw item with its occurrence count, export date range and ``outcome``.

    The outcome is the first match among ``missing_key``, ``unknown_order``, ``long_order_id`` and
    ``loaded``. Each loaded row is one sale. It includes the export dates of the order, customer,
    product and seller versions retained by cleaning (null for a member missing from its dimension)
    and the latest export dates of the order's cleaned payments and reviews.
    """
    silver = DerivedSilver(read_raw)
    items = (
        read_raw(ORDER_ITEMS)
        .groupBy(*ORDER_ITEMS.columns)
        .agg(
            F.count("*").alias("deliveries"),
            F.min(EXPORT_DATE).alias("first_day"),
            F.max(EXPORT_DATE).alias("last_day"),
        )
    )
    lineage = skew_safe_join(items, _build_order_lineage(silver), "order_id", "left")
    lineage = _with_dimension_export_date(lineage, silver, DIM_PRODUCT, "product_day")
    lineage = _with_dimension_export_date(lineage, silver, DIM_SELLER, "seller_day")
    outcome = (
        F.when(~F.expr(cleaning.ORDER_ITEMS.has_ids), "missing_key")
        .when(F.isnull("customer_id"), "unknown_order")
        .when(F.length("order_id") > MAX_ID_LENGTH, "long_order_id")
        .otherwise("loaded")
    )
    date_columns = (
        F.when(F.col("outcome") == "loaded", F.col(name)).alias(name)
        for name in _LINEAGE_DATE_COLUMNS
    )
    return lineage.withColumn("outcome", outcome).select(
        *items.columns, "outcome", *date_columns
    )


def trace_item_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lineage of all exported item rows, overwriting any previous output."""
    return save(
        item_lineage(make_export_reader(spark, data_dir)), out_dir, "item_lineage"
    )


def _build_order_lineage(silver: Silver) -> DataFrame:
    """Return each cleaned order with its four export dates. ``customer_id`` is never null."""
    orders = silver.table("orders", "order_id", "customer_id", EXPORT_DATE)
    orders = orders.withColumnRenamed(EXPORT_DATE, "order_day")
    for table, date_column in (("payments", "payment_day"), ("reviews", "review_day")):
        df = silver.table(table, "order_id", EXPORT_DATE)
        latest = df.groupBy("order_id").agg(F.max(EXPORT_DATE).alias(date_column))
        orders = orders.join(latest, "order_id", "left")
    return _with_dimension_export_date(orders, silver, DIM_CUSTOMER, "customer_day")


def _with_dimension_export_date(
    df: DataFrame, silver: Silver, dimension: GoldTable, date_column: str
) -> DataFrame:
    cleaned = silver.table(SILVER_SOURCE[dimension], *dimension.content, EXPORT_DATE)
    members = filter_within_length_limits(cleaned, dimension.fields)
    export_dates = members.select(
        dimension.natural_key, F.col(EXPORT_DATE).alias(date_column)
    )
    return skew_safe_join(df, export_dates, dimension.natural_key, "left")
