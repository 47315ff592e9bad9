"""Streaming recovery tests: each stream ingests several batches, fails in one and is restarted."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from salesmart.datasets import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, Dataset
from salesmart.plans import gold
from salesmart.plans.facts import build_order_measures
from salesmart.plans.star_schema import DIM_CUSTOMER, DIM_PRODUCT
from salesmart.sources.tables import Table
from salesmart.streaming import landing, totals
from salesmart.streaming.customers import add_customers
from salesmart.streaming.runner import FileStreamSource
from salesmart.streaming.sales import SalesStream
from salesmart.streaming.unpaid import UnpaidOrderMonitor
from tests.marketplace import EXPORT_DAYS, build_edge_case_exports, write_export
from tests.support import (
    assert_matches_sql,
    assert_surrogate_keys,
    assert_rows_equal,
    crashing_after,
    crashing_before,
    collect_sorted_rows,
)

EXPORTS = build_edge_case_exports()
IN_ORDER = (EXPORT_DAYS[:2], EXPORT_DAYS[2:4], EXPORT_DAYS[4:])
UNEVEN_DELIVERIES = (EXPORT_DAYS[:1], EXPORT_DAYS[1:5], EXPORT_DAYS[5:])
OUT_OF_ORDER = (EXPORT_DAYS[4:], EXPORT_DAYS[:2], EXPORT_DAYS[2:4])


class ExportProducer:
    """Writes a dataset's exports to a stream source directory, one file per export day."""

    def __init__(
        self, base_dir: Path, dataset: Dataset, deliveries: Sequence[Sequence[date]]
    ):
        self.folder = base_dir / dataset.name
        self.folder.mkdir()
        self.inbox = FileStreamSource(str(self.folder))
        self.name = dataset.name
        self.deliveries = iter(deliveries)

    def send_next(self) -> None:
        for day in next(self.deliveries):
            rows = [row for row in EXPORTS[self.name] if row[-1] == day]
            write_export(self.folder / f"{day}.parquet", self.name, rows)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "result")


def run_with_a_crash(
    run: Callable[[], None], crash_context, *producers: ExportProducer
) -> None:
    """Run the stream after each of three deliveries. The second run fails; the third replays it."""
    for delivery_index in range(3):
        for producer in producers:
            producer.send_next()
        with crash_context if delivery_index == 1 else nullcontext():
            run()


@pytest.mark.parametrize("crashing", [crashing_before, crashing_after])
def test_items_are_deduplicated_across_restarts(
    odd_dir, tmp_path, table, checkpoint, crashing
):
    items = ExportProducer(tmp_path, ORDER_ITEMS, OUT_OF_ORDER)
    run = partial(landing.clean_items, items.inbox, table, checkpoint)
    run_with_a_crash(run, crashing("result"), items)
    assert_matches_sql(table.read(), odd_dir, "unseen_items")


def test_category_totals_are_idempotent_on_replay(
    odd_dir, odd_warehouse, tmp_path, table
):
    items = ExportProducer(tmp_path, ORDER_ITEMS, OUT_OF_ORDER)
    products_df = odd_warehouse.read(DIM_PRODUCT)
    run = partial(totals.track_category_sales, items.inbox, products_df, table)
    run_with_a_crash(
        partial(run, tmp_path / "checkpoint"), crashing_after("result"), items
    )
    assert_matches_sql(totals.category_sales(table), odd_dir, "category_sales")
    with pytest.raises(Exception, match="ahead of the stream's checkpoint"):
        run(tmp_path / "another checkpoint")


def test_late_orders_update_past_daily_totals(odd_dir, tmp_path, table, checkpoint):
    orders = ExportProducer(tmp_path, ORDERS, OUT_OF_ORDER)
    run = partial(totals.track_daily_orders, orders.inbox, table, checkpoint)
    run_with_a_crash(run, crashing_after("result"), orders)
    assert_matches_sql(table.read(), odd_dir, "daily_orders")


def test_customer_stream_preserves_existing_rows_and_keys(
    spark, odd_dir, tmp_path, checkpoint
):
    warehouse = gold.open_seeded_warehouse(spark, odd_dir, str(tmp_path))
    existing_rows = collect_sorted_rows(warehouse.read(DIM_CUSTOMER))
    max_key = warehouse.last_key(DIM_CUSTOMER)
    customers = ExportProducer(tmp_path, CUSTOMERS, IN_ORDER)
    run = partial(add_customers, customers.inbox, warehouse, checkpoint)
    run_with_a_crash(run, crashing_after("gold/dim_customer"), customers)
    dim_df = warehouse.read(DIM_CUSTOMER).selectExpr(
        "*", f"customer_key > {max_key} AS is_new"
    )
    assert_matches_sql(dim_df.drop("customer_key"), odd_dir, "upserted_customers")
    assert_rows_equal(dim_df.filter("NOT is_new").drop("is_new"), existing_rows)
    assert_surrogate_keys(dim_df, "customer_key")


@pytest.mark.parametrize("last_written", ["known_orders", "sales", "waiting_items"])
def test_items_are_buffered_until_orders_arrive(
    spark, odd_dir, odd_silver, tmp_path, last_written
):
    items = ExportProducer(tmp_path, ORDER_ITEMS, IN_ORDER)
    orders = ExportProducer(tmp_path, ORDERS, UNEVEN_DELIVERIES)
    stream = SalesStream(spark, str(tmp_path / "stream"))
    run = partial(
        stream.run, items.inbox, orders.inbox, build_order_measures(odd_silver)
    )
    run_with_a_crash(run, crashing_after(last_written), items, orders)
    assert_matches_sql(stream.sales.read(), odd_dir, "fact_rows")


@pytest.mark.parametrize("last_written", ["waiting_orders", "alerts"])
def test_each_unpaid_order_raises_one_alert(spark, odd_dir, tmp_path, last_written):
    orders = ExportProducer(tmp_path, ORDERS, IN_ORDER)
    payments = ExportProducer(tmp_path, PAYMENTS, UNEVEN_DELIVERIES)
    monitor = UnpaidOrderMonitor(spark, str(tmp_path / "watch"))
    run = partial(monitor.run, orders.inbox, payments.inbox)
    run_with_a_crash(run, crashing_after(last_written), orders, payments)
    assert_matches_sql(monitor.alerts.read(), odd_dir, "unpaid_orders")


def test_no_alert_is_raised_while_payment_stream_lags(spark, tmp_path):
    orders = ExportProducer(tmp_path, ORDERS, [EXPORT_DAYS])
    payments = ExportProducer(tmp_path, PAYMENTS, [EXPORT_DAYS[:1]])
    orders.send_next()
    payments.send_next()
    monitor = UnpaidOrderMonitor(spark, str(tmp_path / "watch"))
    monitor.run(orders.inbox, payments.inbox)
    assert monitor.alerts.read().isEmpty()
    monitor.settle()
    assert not monitor.alerts.read().isEmpty()
