"""Build sales facts by joining item and order streams, regardless of which side arrives first."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import EXPORT_DATE, ORDER_ITEMS, ORDERS, PURCHASED_AT
from salesmart.operators.joins import skew_safe_join
from salesmart.operators.key_filter import build_membership_filter
from salesmart.plans.cleaning import clean_orders
from salesmart.plans.facts import (
    FACT_COLUMNS,
    ITEM_COLUMNS,
    ORDER_MEASURES,
    prepare_orders,
)
from salesmart.sources.scratch import materialize
from salesmart.sources.storage import COMPRESSION, join_uri
from salesmart.sources.tables import Table
from salesmart.streaming.landing import unseen_items
from salesmart.streaming.runner import (
    FileStreamSource,
    append_once,
    run_foreach_materialized_batch,
    is_batch_committed,
)


class SalesStream:
    """Joins the item and order streams into the ``sales`` table under ``uri``.

    An order can arrive arbitrarily long after its items. A stream-stream join would keep every
    item in state indefinitely and put all items of a large order in one partition. Instead, only
    orders and unmatched items are persisted, in tables, and each micro-batch runs a batch join
    whose skewed partitions Spark can split. Known orders and measures are scanned once per batch
    and prefiltered to approximately the batch's order ids before any shuffle.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.checkpoint = join_uri(uri, "checkpoint")
        self.sales = Table(spark, join_uri(uri, "sales"))
        self.known_orders = Table(spark, join_uri(uri, "known_orders"))
        self.waiting_items = Table(spark, join_uri(uri, "waiting_items"))

    def run(
        self,
        item_source: FileStreamSource,
        order_source: FileStreamSource,
        measures: DataFrame,
    ) -> None:
        """Process new files from both sources. Order exports must arrive complete and in order.

        ``measures`` provides ``payment_value`` and ``review_score`` per ``order_id``. It is
        materialized once, on first use.
        """
        order_struct = F.struct(
            "order_id", "customer_id", "order_status", PURCHASED_AT, EXPORT_DATE
        )
        order_stream = order_source.stream(self.spark, ORDERS).select(
            order_struct.alias("version")
        )
        item_stream = unseen_items(item_source.stream(self.spark, ORDER_ITEMS))
        item_stream = item_stream.select(F.struct(*ITEM_COLUMNS).alias("item"))
        combined_stream = item_stream.unionByName(
            order_stream, allowMissingColumns=True
        )
        get_measures = cache(partial(materialize, measures, compression=COMPRESSION))
        run_foreach_materialized_batch(
            combined_stream, partial(self._match, get_measures), self.checkpoint
        )

    def _match(
        self, get_measures: Callable[[], DataFrame], batch_df: DataFrame, batch_id: int
    ) -> None:
        """Join new and pending items to their orders and buffer the unmatched items.

        ``waiting_items`` is committed last, so a replay still has the inputs of any unfinished step.
        """
        if is_batch_committed(self.waiting_items, batch_id):
            return

        order_versions = batch_df.select("version.*")
        items = batch_df.filter(F.isnotnull("item")).select("item.*")
        items = items.unionByName(self.waiting_items.read_or_empty(items.schema))
        order_ids = (
            items.select("order_id").union(order_versions.select("order_id")).distinct()
        )
        order_ids = materialize(order_ids, compression=COMPRESSION)
        order_id_filter = build_membership_filter(order_ids, ["order_id"])

        orders = prepare_orders(clean_orders(order_versions))
        order_headers = orders.join(
            get_measures().filter(order_id_filter), "order_id", "left"
        )
        order_headers = order_headers.select(
            "order_id", "customer_id", "full_date", *ORDER_MEASURES
        )
        existing_orders = self.known_orders.read_or_empty(order_headers.schema).filter(
            order_id_filter
        )
        order_lookup = materialize(
            existing_orders.join(order_ids, "order_id", "semi"), compression=COMPRESSION
        )
        if not is_batch_committed(self.known_orders, batch_id):
            staged_orders = self.known_orders.stage(
                order_headers.join(order_lookup, "order_id", "left_anti")
            )
            self.known_orders.publish(
                staged_orders, staged_orders.base.folders, batch_id=batch_id
            )
            order_lookup = order_lookup.unionByName(
                self.known_orders.preview(staged_orders)
            )

        append_once(
            self.sales,
            skew_safe_join(items, order_lookup, "order_id").select(*FACT_COLUMNS),
            batch_id,
        )
        unmatched_candidates = items.filter(
            build_membership_filter(
                order_ids.join(order_lookup, "order_id", "anti"), ["order_id"]
            )
        )
        self.waiting_items.replace(
            skew_safe_join(unmatched_candidates, order_lookup, "order_id", "anti"),
            batch_id=batch_id,
        )
