"""Running totals that are updated incrementally, including for late-arriving exports.

Facts are deduplicated in the streaming state. Each micro-batch's sums are then merged into a small
table and committed atomically with the batch ID, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import CATEGORY, ORDER_ITEMS, ORDERS, PURCHASED_AT
from salesmart.functions import money
from salesmart.functions.columns import coalesce_zero
from salesmart.functions.dates import as_date
from salesmart.functions.parsing import to_time
from salesmart.functions.text import as_label
from salesmart.plans import cleaning
from salesmart.sources.tables import Table
from salesmart.streaming.landing import unseen_items
from salesmart.streaming.runner import (
    FileStreamSource,
    merge_batch_totals,
    run_foreach_batch,
    deduplicate_stream,
)


def track_category_sales(
    inbox: FileStreamSource, products: DataFrame, totals_table: Table, checkpoint: str
) -> None:
    """Update items sold, revenue and freight per category. Read with ``category_sales``.

    ``products`` is the product dimension. Items of unknown products count under a null category.
    """
    categories_df = products.select("product_id", CATEGORY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        product_sales_df = batch_df.groupBy("product_id").agg(
            F.count("*").alias("items_sold"),
            money.exact_sum("price").alias("revenue"),
            money.exact_sum("freight_value").alias("freight"),
        )
        increments_df = product_sales_df.join(categories_df, "product_id", "left").drop(
            "product_id"
        )
        merge_batch_totals(totals_table, increments_df, CATEGORY, batch_id)

    run_foreach_batch(
        unseen_items(inbox.stream(totals_table.spark, ORDER_ITEMS)),
        process_batch,
        checkpoint,
    )


def category_sales(totals_table: Table) -> DataFrame:
    """Return totals rounded to cents. They are stored unrounded so batching cannot affect them."""
    rounded_columns = {
        name: coalesce_zero(money.round_to_cents(name))
        for name in ("revenue", "freight")
    }
    return totals_table.read().withColumns(rounded_columns)


def track_daily_orders(
    inbox: FileStreamSource, counts_table: Table, checkpoint: str
) -> None:
    """Update the distinct ``orders`` and ``canceled_orders`` counts per purchase date.

    Every version of an order is processed, so a cancellation in a later export is attributed to
    the purchase date.
    """
    is_canceled = as_label("order_status") == "canceled"
    events = F.when(is_canceled, F.lit(["placed", "canceled"])).otherwise(
        F.lit(["placed"])
    )
    order_events_df = (
        cleaning.ORDERS.identified(inbox.stream(counts_table.spark, ORDERS))
        .withColumn("full_date", as_date(to_time(PURCHASED_AT)))
        .select("order_id", "full_date", F.explode(events).alias("event"))
        .filter(F.isnotnull("full_date"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.select(
            "full_date",
            (F.col("event") == "placed").cast("long").alias("orders"),
            (F.col("event") == "canceled").cast("long").alias("canceled_orders"),
        )
        merge_batch_totals(counts_table, increments_df, "full_date", batch_id)

    run_foreach_batch(deduplicate_stream(order_events_df), process_batch, checkpoint)
