"""Alerts for orders that are not paid by their deadline."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from salesmart.datasets import EXPORT_DATE, ORDERS, PAYMENTS
from salesmart.plans import cleaning
from salesmart.sources.storage import join_uri
from salesmart.sources.tables import Table
from salesmart.streaming.runner import (
    FileStreamSource,
    run_foreach_materialized_batch,
    is_batch_committed,
)

ALERT_SCHEMA = (
    StructType()
    .add("order_id", StringType())
    .add("first_seen", DateType())
    .add("deadline", DateType())
)
_WATERMARK_KEYS = ("ordered", "paid")
_INITIAL_WATERMARK = date.min.isoformat()


class UnpaidOrderMonitor:
    """Writes one alert per unpaid order to the ``alerts`` table under ``uri``.

    Event time is the export date. An order's deadline is ``grace_days`` after it first appears, and
    it is unpaid if no payment for it was exported by then. A deadline expires once the watermarks
    of both streams have passed it, so a lagging payments stream causes no false alerts.

    The streaming state holds two dates per order, partially aggregated before the shuffle. Orders
    without an on-time payment stay pending in a table until the watermark passes their deadline.
    """

    def __init__(self, spark: SparkSession, uri: str, grace_days: int = 14):
        self.spark = spark
        self.grace_days = grace_days
        self.checkpoint = join_uri(uri, "checkpoint")
        self.alerts = Table(spark, join_uri(uri, "alerts"), ALERT_SCHEMA)
        self.waiting = Table(spark, join_uri(uri, "waiting_orders"), ALERT_SCHEMA)

    def run(self, orders: FileStreamSource, payments: FileStreamSource) -> None:
        """Process new files from both sources. Each source must receive its exports in order."""
        self.alerts.create(clock=_INITIAL_WATERMARK)
        self.waiting.create(ordered=_INITIAL_WATERMARK, paid=_INITIAL_WATERMARK)
        # Rows without valid IDs are kept under a null order ID so they still advance the watermark.
        valid_order_id = F.when(
            F.expr(cleaning.ORDERS.has_ids), F.col("order_id")
        ).alias("order_id")
        export_date = F.col(EXPORT_DATE)
        orders_df = orders.stream(self.spark, ORDERS).select(
            valid_order_id, export_date.alias("ordered")
        )
        payments_df = payments.stream(self.spark, PAYMENTS).select(
            "order_id", export_date.alias("paid")
        )
        events_df = orders_df.unionByName(payments_df, allowMissingColumns=True)
        order_dates_df = events_df.groupBy("order_id").agg(
            F.min("ordered").alias("first_seen"),
            F.min("paid").alias("first_paid"),
            *(F.max(name).alias(name) for name in _WATERMARK_KEYS),
        )
        run_foreach_materialized_batch(
            order_dates_df, self._take_batch, self.checkpoint
        )

    def settle(self) -> None:
        """Treat both streams as complete up to the latest export in either and emit due alerts.

        Call this when one stream is known to have been idle.
        """
        self._advance(max(self._reached().values()))

    def _take_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.waiting, batch_id):
            max_dates = updates_df.agg(
                *(F.max(name).alias(name) for name in _WATERMARK_KEYS)
            ).first()
            watermarks = {
                name: max(previous, str(max_dates[name] or _INITIAL_WATERMARK))
                for name, previous in self._reached().items()
            }
            self.waiting.replace(
                self._still_waiting(updates_df), batch_id=batch_id, **watermarks
            )
        self._advance(min(self._reached().values()))

    def _still_waiting(self, updates_df: DataFrame) -> DataFrame:
        """Return the pending orders without an on-time payment after applying ``updates_df``."""
        deadlines_df = updates_df.withColumn(
            "deadline", F.date_add("first_seen", self.grace_days)
        )
        unpaid_df = deadlines_df.filter(
            "order_id IS NOT NULL AND (first_paid IS NULL OR first_paid > deadline)"
        )
        unchanged_df = self.waiting.read().join(updates_df, "order_id", "left_anti")
        return unchanged_df.unionByName(unpaid_df.select(*ALERT_SCHEMA.names)).filter(
            self._undecided()
        )

    def _reached(self) -> dict[str, str]:
        """Return each stream's watermark (its latest export date) as an ISO string."""
        metadata = self.waiting.current().notes
        return {name: metadata[name] for name in _WATERMARK_KEYS}

    def _advance(self, watermark: str) -> None:
        """Atomically commit the new watermark and the alerts for newly expired deadlines."""
        if watermark > self.alerts.current().notes["clock"]:
            is_overdue = F.col("deadline") < F.lit(watermark).cast("date")
            self.alerts.append(
                self.waiting.read().filter(self._undecided() & is_overdue),
                clock=watermark,
            )

    def _undecided(self) -> Column:
        return F.col("deadline") >= F.lit(self.alerts.current().notes["clock"]).cast(
            "date"
        )
