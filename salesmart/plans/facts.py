"""Build the sales fact at item grain and order grain, using natural keys.

Payments and reviews are aggregated to one row per order and joined to the orders first. Those three
inputs are co-partitioned and cannot be skewed. The items, by far the largest table, then go
through a single join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import ORDERS, PURCHASED_AT
from salesmart.functions import money
from salesmart.functions.dates import as_date
from salesmart.operators.joins import skew_safe_join
from salesmart.plans.dimensions import with_attributes
from salesmart.plans.silver import Silver, from_exports
from salesmart.plans.star_schema import DIM_CUSTOMER, MAX_ID_LENGTH, MEASURES
from salesmart.sources.tables import save

ORDER_MEASURES = ("payment_value", "review_score")
ITEM_COLUMNS = ("order_id", "product_id", "seller_id", "price", "freight_value")
FACT_COLUMNS = (
    "order_id",
    "full_date",
    "customer_id",
    "product_id",
    "seller_id",
    *MEASURES,
)


def aggregate_payments(silver: Silver) -> DataFrame:
    """Return the exact total for each order with payments; it is null if no value was parseable."""
    payments = silver.table("payments", "order_id", "payment_value")
    payment_total = money.plain_total("payment_value")
    return payments.groupBy("order_id").agg(payment_total.alias("payment_value"))


def aggregate_review_scores(silver: Silver) -> DataFrame:
    """Return the mean review score for each reviewed order."""
    reviews = silver.table("reviews", "order_id", "review_score")
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def build_order_measures(silver: Silver) -> DataFrame:
    """Return the payment total and mean review score for each order with a payment or review."""
    return aggregate_payments(silver).join(
        aggregate_review_scores(silver), "order_id", "full"
    )


def prepare_orders(orders: DataFrame) -> DataFrame:
    """Keep cleaned orders within the id length limit and add the purchase date as ``full_date``."""
    valid_orders = orders.filter(F.length("order_id") <= MAX_ID_LENGTH)
    return valid_orders.withColumn("full_date", as_date(PURCHASED_AT))


def build_order_headers(silver: Silver, *extra_columns: str) -> DataFrame:
    """Return ``order_id``, ``customer_id``, ``full_date`` and ``extra_columns`` for each order.

    An extra column can be a column of the orders table, ``payment_value``, ``review_score`` or a
    customer dimension attribute. Only the tables needed for the requested columns are read.
    """
    order_columns = [
        name
        for name in ORDERS.columns
        if name in ("customer_id", PURCHASED_AT, *extra_columns)
    ]
    headers = prepare_orders(silver.table("orders", "order_id", *order_columns))
    if "payment_value" in extra_columns:
        headers = headers.join(aggregate_payments(silver), "order_id", "left")
    if "review_score" in extra_columns:
        headers = headers.join(aggregate_review_scores(silver), "order_id", "left")
    headers = _with_customer_attributes(headers, silver, extra_columns)
    return headers.select("order_id", "customer_id", "full_date", *extra_columns)


def build_item_facts(silver: Silver, *extra_columns: str) -> DataFrame:
    """Return one row per item of a known order, with the :func:`build_order_headers` columns."""
    items = silver.table("order_items", *ITEM_COLUMNS)
    return skew_safe_join(
        items, build_order_headers(silver, *extra_columns), "order_id"
    )


def build_order_facts(silver: Silver, *extra_columns: str) -> DataFrame:
    """Return the :func:`build_order_headers` columns and item totals for each order with items."""
    item_totals = aggregate_items_by_order(
        silver.table("order_items", *ITEM_COLUMNS), "seller_id", "order_id"
    )
    order_columns = [
        name for name in extra_columns if name not in DIM_CUSTOMER.attributes
    ]
    # Join customers last so that all joins on the order id reuse the same partitioning.
    return _with_customer_attributes(
        build_order_headers(silver, *order_columns).join(item_totals, "order_id"),
        silver,
        extra_columns,
    )


def aggregate_items_by_order(
    items: DataFrame, seller_column: str, *order_columns: str
) -> DataFrame:
    """Aggregate item rows to order grain."""
    return items.groupBy(*order_columns).agg(
        F.count("*").alias("item_count"),
        F.count_distinct(seller_column).alias("seller_count"),
        money.total("price").alias("price_total"),
        money.total("freight_value").alias("freight_total"),
    )


def _with_customer_attributes(
    orders: DataFrame, silver: Silver, extra_columns: tuple[str, ...]
) -> DataFrame:
    attributes = [name for name in extra_columns if name in DIM_CUSTOMER.attributes]
    return (
        with_attributes(orders, silver, DIM_CUSTOMER, *attributes)
        if attributes
        else orders
    )


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total payment value for each order."""
    return aggregate_payments(from_exports(spark, data_dir))


def reviews_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score for each order, including median-imputed scores."""
    return aggregate_review_scores(from_exports(spark, data_dir))


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit sold, repeating the order's payment total and mean score on each."""
    return build_item_facts(from_exports(spark, data_dir), *ORDER_MEASURES).select(
        *FACT_COLUMNS
    )


def fact_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fact table at order grain, so payments and scores count once per order."""
    orders = build_order_facts(from_exports(spark, data_dir), *ORDER_MEASURES)
    total_columns = ("item_count", "seller_count", "price_total", "freight_total")
    order_facts = orders.select(
        "order_id", "customer_id", "full_date", *total_columns, *ORDER_MEASURES
    )
    return save(order_facts, out_dir, "fact_orders")
