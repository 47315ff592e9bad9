"""Registry of streaming jobs for a persisted lake, keyed by CLI job name."""

from pyspark.sql import DataFrame

from salesmart.datasets import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, Dataset
from salesmart.plans.facts import build_order_measures
from salesmart.plans.lake import Lake
from salesmart.plans.star_schema import DIM_CUSTOMER, DIM_PRODUCT
from salesmart.sources.bronze import Bronze
from salesmart.sources.storage import join_uri
from salesmart.sources.tables import Table
from salesmart.streaming import landing, totals
from salesmart.streaming.customers import add_customers
from salesmart.streaming.runner import FileStreamSource
from salesmart.streaming.sales import SalesStream
from salesmart.streaming.unpaid import UnpaidOrderMonitor


class Streams:
    """Streaming jobs that each process new source files and return their output table.

    Source files arrive in ``<inbox_uri>/<dataset>``. Each job stores its checkpoint and tables
    under ``<uri>/<job>``; only ``customers`` writes to the lake.
    """

    JOBS = (
        "bronze_items",
        "silver_items",
        "customers",
        "sales",
        "daily_orders",
        "category_sales",
        "unpaid_orders",
    )

    def __init__(self, lake: Lake, inbox_uri: str, uri: str):
        self.lake = lake
        self.inbox_uri = inbox_uri
        self.uri = uri

    def bronze_items(self) -> DataFrame:
        bronze = Bronze(self.lake.spark, join_uri(self.uri, "bronze_items"))
        checkpoint = self._checkpoint("bronze_items")
        landing.stream_to_bronze(
            self._inbox(ORDER_ITEMS), ORDER_ITEMS, bronze, checkpoint
        )
        return bronze.read(ORDER_ITEMS)

    def silver_items(self) -> DataFrame:
        items_table = self._table("silver_items")
        landing.clean_items(
            self._inbox(ORDER_ITEMS), items_table, self._checkpoint("silver_items")
        )
        return items_table.read()

    def customers(self) -> DataFrame:
        add_customers(
            self._inbox(CUSTOMERS), self.lake.warehouse, self._checkpoint("customers")
        )
        return self.lake.warehouse.read(DIM_CUSTOMER)

    def sales(self) -> DataFrame:
        stream = SalesStream(self.lake.spark, join_uri(self.uri, "sales"))
        stream.run(
            self._inbox(ORDER_ITEMS),
            self._inbox(ORDERS),
            build_order_measures(self.lake.silver),
        )
        return stream.sales.read()

    def daily_orders(self) -> DataFrame:
        counts_table = self._table("daily_orders")
        totals.track_daily_orders(
            self._inbox(ORDERS), counts_table, self._checkpoint("daily_orders")
        )
        return counts_table.read()

    def category_sales(self) -> DataFrame:
        totals_table = self._table("category_sales")
        checkpoint = self._checkpoint("category_sales")
        products = self.lake.warehouse.read(DIM_PRODUCT)
        totals.track_category_sales(
            self._inbox(ORDER_ITEMS), products, totals_table, checkpoint
        )
        return totals.category_sales(totals_table)

    def unpaid_orders(self) -> DataFrame:
        monitor = UnpaidOrderMonitor(
            self.lake.spark, join_uri(self.uri, "unpaid_orders")
        )
        monitor.run(self._inbox(ORDERS), self._inbox(PAYMENTS))
        return monitor.alerts.read()

    def _inbox(self, dataset: Dataset) -> FileStreamSource:
        return FileStreamSource(join_uri(self.inbox_uri, dataset.name))

    def _table(self, job_name: str) -> Table:
        return Table(self.lake.spark, join_uri(self.uri, job_name, "table"))

    def _checkpoint(self, job_name: str) -> str:
        return join_uri(self.uri, job_name, "checkpoint")
