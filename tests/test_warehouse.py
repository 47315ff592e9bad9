"""Tests that star schema loads write the expected rows and preserve existing data."""

import shutil

import pytest
from pyspark.sql import functions as F

from salesmart.operators.constraints import ConstraintViolation
from salesmart.plans import gold
from salesmart.plans.silver import from_exports
from salesmart.plans.star import DerivedStar, StoredStar
from salesmart.plans.star_schema import (
    DIM_CUSTOMER,
    DIM_SELLER,
    DIMENSIONS,
    FACT_SALES,
    GOLD_TABLES,
    MEASURES,
)
from salesmart.plans.warehouse import Warehouse
from salesmart.quality.continuity import check_key_continuity
from salesmart.quality.coverage import compute_table_coverage
from salesmart.reports.catalog import STAR_REPORTS
from salesmart.sources.frames import create_local_df
from tests.marketplace import (
    EXPORT_DAYS,
    snapshot_as_of,
    build_edge_case_exports,
    write_exports,
)
from tests.support import (
    assert_matches_sql,
    assert_surrogate_keys,
    assert_rows_equal,
    crashing_before,
    query,
    collect_sorted_rows,
)

MAX_STORED_KEY = 2**33
REPORTS_WITHOUT_SQL = ("adjusted_seller_ratings", "state_revenue_outlook")
SELLER_SCHEMA = "seller_id string, seller_city string, seller_state string"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "gold")


@pytest.fixture(scope="module")
def early_dir(tmp_path_factory) -> str:
    snapshot = snapshot_as_of(build_edge_case_exports(), EXPORT_DAYS[2])
    return write_exports(tmp_path_factory.mktemp("early"), snapshot)


@pytest.fixture(scope="module")
def early_load(spark, early_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("early_gold"))
    warehouse.load(from_exports(spark, early_dir))
    return warehouse


@pytest.fixture
def loaded(early_load, warehouse) -> Warehouse:
    """Return an isolated warehouse preloaded with an early snapshot."""
    shutil.copytree(early_load.uri, warehouse.uri)
    return warehouse


@pytest.mark.parametrize(
    ("load", "definition"),
    [
        (gold.dim_date, "date_members"),
        (gold.dim_customer, "customer_members"),
        (gold.dim_product, "product_members"),
        (gold.dim_seller, "seller_members"),
    ],
)
def test_dimension_load_is_idempotent(spark, odd_dir, tmp_path, load, definition):
    dim_df = load(spark, odd_dir, str(tmp_path))
    key_column = dim_df.columns[0]
    assert_surrogate_keys(dim_df, key_column)
    assert_matches_sql(dim_df.drop(key_column), odd_dir, definition)
    assert_rows_equal(load(spark, odd_dir, str(tmp_path)), dim_df)


def test_upsert_inserts_only_new_customers(spark, odd_dir, tmp_path):
    dim_df = gold.upsert_dim_customer(spark, odd_dir, str(tmp_path))
    assert_matches_sql(dim_df.drop("customer_key"), odd_dir, "upserted_customers")
    assert_rows_equal(
        dim_df.filter("NOT is_new").drop("is_new"),
        query(odd_dir, "FROM stored_customers"),
    )
    assert_surrogate_keys(dim_df.filter("is_new"), "customer_key", above=MAX_STORED_KEY)
    rerun_df = gold.upsert_dim_customer(spark, odd_dir, str(tmp_path))
    assert_rows_equal(rerun_df, dim_df.withColumn("is_new", F.lit(False)))


def test_merge_updates_attributes_and_preserves_keys(spark, odd_dir, tmp_path):
    dim_df = gold.merge_customer_changes(spark, odd_dir, str(tmp_path))
    assert_matches_sql(dim_df.drop("customer_key"), odd_dir, "merged_customers")
    existing_df = dim_df.filter("action != 'inserted'").select(
        "customer_key", "customer_id"
    )
    assert_rows_equal(
        existing_df,
        query(odd_dir, "SELECT customer_key, customer_id FROM stored_customers"),
    )
    assert_surrogate_keys(
        dim_df.filter("action = 'inserted'"), "customer_key", above=MAX_STORED_KEY
    )
    rerun_df = gold.merge_customer_changes(spark, odd_dir, str(tmp_path))
    assert_rows_equal(rerun_df, dim_df.withColumn("action", F.lit("unchanged")))


def test_insert_skips_existing_members_and_quarantines_overlength_rows_once(
    spark, warehouse
):
    overlength_row = ("b", "X", "ABC")
    warehouse.insert_members(
        DIM_SELLER,
        create_local_df(spark, [("a", "OLD", "AA"), overlength_row], SELLER_SCHEMA),
    )
    incoming_df = create_local_df(
        spark, [("a", "NEW", "AA"), overlength_row, ("c", None, None)], SELLER_SCHEMA
    )
    assert (
        warehouse.insert_members(
            DIM_SELLER, incoming_df.select(*reversed(incoming_df.columns))
        )
        == 1
    )
    dim_df = warehouse.read(DIM_SELLER).drop("seller_key")
    assert_rows_equal(dim_df, [("a", "OLD", "AA"), ("c", None, None)])
    assert_rows_equal(
        warehouse.quarantine(DIM_SELLER).read(), [(*overlength_row, "seller_state")]
    )


def test_orders_with_overlength_ids_are_quarantined(odd_warehouse):
    quarantined_df = odd_warehouse.quarantine(FACT_SALES).read()
    assert_rows_equal(
        quarantined_df.select("order_id", "too_long"), [("x" * 65, "order_id")]
    )


@pytest.mark.parametrize(
    ("ids", "rule"), [(["b", "b"], "unique"), (["b", None], "required")]
)
def test_constraint_violation_aborts_insert(spark, warehouse, ids, rule):
    warehouse.create()
    incoming_df = create_local_df(
        spark, [(seller_id, None, None) for seller_id in ids], SELLER_SCHEMA
    )
    with pytest.raises(ConstraintViolation, match=f"{rule} on seller_id"):
        warehouse.insert_members(DIM_SELLER, incoming_df)
    assert warehouse.read(DIM_SELLER).count() == 0


def test_adopting_invalid_dimension_keeps_all_rows_and_warns(spark, warehouse, caplog):
    legacy_rows = [(7, "a", "X", "ABC"), (9, "b", None, None)]
    warehouse.adopt(DIM_SELLER, create_local_df(spark, legacy_rows, DIM_SELLER.schema))
    assert_rows_equal(warehouse.read(DIM_SELLER), legacy_rows)
    assert "dim_seller breaks max_length on seller_state" in caplog.text
    with pytest.raises(ValueError, match="already has members"):
        warehouse.adopt(DIM_SELLER, warehouse.read(DIM_SELLER))


def test_create_adds_missing_tables_and_preserves_existing_ones(spark, odd_dir):
    warehouse = gold.open_seeded_warehouse(spark, odd_dir)
    warehouse.create()
    warehouse.create()
    assert_rows_equal(
        warehouse.read(DIM_CUSTOMER), query(odd_dir, "FROM stored_customers")
    )
    columns = {row[:2]: row[2:] for row in warehouse.describe().collect()}
    assert len(columns) == 29
    assert columns["dim_customer", "customer_id"] == (2, True, 64, 32)
    assert columns["dim_seller", "seller_state"] == (4, False, 2, 0)
    assert columns["dim_date", "day_of_week"] == (6, True, None, 0)
    assert columns["fact_sales", "date_key"] == (2, False, None, 0)


def test_later_snapshot_overwrites_fact_and_preserves_dimension_rows(
    loaded, odd_silver, odd_dir
):
    before = loaded.snapshot()
    loaded.load(odd_silver)
    rows_written = loaded.load(odd_silver)
    assert [rows_written[dimension.name] for dimension in DIMENSIONS] == [0, 0, 0, 0]
    assert_matches_sql(gold.described_sales(loaded), odd_dir, "described_sales")
    assert_surrogate_keys(loaded.read(FACT_SALES), FACT_SALES.key)
    for dimension in DIMENSIONS:
        assert set(collect_sorted_rows(before[dimension])) < set(
            collect_sorted_rows(loaded.read(dimension))
        )
    assert loaded.audit().collect() == []


def test_append_load_is_idempotent_and_preserves_history(
    loaded, odd_silver, early_dir, odd_dir
):
    with crashing_before("load_log"):
        loaded.load(odd_silver, "second", append=True)
    loaded.load(odd_silver, "second", append=True)
    fact_df = loaded.fact_by_load()
    columns = ["order_id", *MEASURES]
    first_df = fact_df.filter("load_number = 1")
    second_df = fact_df.filter("load_number = 2")
    assert_rows_equal(
        first_df.select(columns), query(early_dir, "FROM fact_rows").select(columns)
    )
    assert_rows_equal(
        second_df.select(columns), query(odd_dir, "FROM fact_rows").select(columns)
    )
    assert_surrogate_keys(
        second_df, FACT_SALES.key, above=first_df.agg(F.max(FACT_SALES.key)).first()[0]
    )
    assert fact_df.count() == first_df.count() + second_df.count()


def test_failed_load_leaves_previous_fact_readable(loaded, odd_silver, early_load):
    with crashing_before("fact_sales"):
        loaded.load(odd_silver)
    assert_rows_equal(loaded.read(FACT_SALES), early_load.read(FACT_SALES))


def test_load_retried_after_two_failures_matches_uninterrupted_load(
    warehouse, odd_silver, odd_warehouse
):
    warehouse.create()
    snapshots = []
    for failing_tables in (("dim_product", "dim_seller"), ("load_log",)):
        with crashing_before(*failing_tables):
            warehouse.load(odd_silver, "only")
        snapshots.append(warehouse.snapshot())
    Warehouse(warehouse.spark, warehouse.uri).load(odd_silver, "only")

    row_counts = {
        table.name: odd_warehouse.read(table).count() for table in GOLD_TABLES
    }
    first_attempt_tables = ("dim_date", "dim_customer")
    assert_rows_equal(
        check_key_continuity([*snapshots, warehouse.snapshot()]),
        [
            (name, n if name in first_attempt_tables else 0, n, n, 0)
            for name, n in row_counts.items()
        ],
    )
    assert_rows_equal(
        gold.described_sales(warehouse), gold.described_sales(odd_warehouse)
    )
    assert_rows_equal(
        warehouse.load_log.read(), [("only", *entry) for entry in row_counts.items()]
    )


def test_continuity_check_detects_changed_keys(odd_warehouse):
    before = odd_warehouse.snapshot()
    rekeyed_df = before[DIM_SELLER].withColumn("seller_key", F.col("seller_key") + 1)
    changed_df = check_key_continuity(
        [before, before | {DIM_SELLER: rekeyed_df}]
    ).filter("changed_keys > 0")
    assert_rows_equal(
        changed_df.select("table_name", "changed_keys"),
        [("dim_seller", rekeyed_df.count())],
    )


def test_audit_detects_orphaned_foreign_keys(loaded):
    linked_count = loaded.read(FACT_SALES).filter("seller_key IS NOT NULL").count()
    loaded.table(DIM_SELLER).replace(loaded.read(DIM_SELLER).limit(0))
    assert_rows_equal(
        loaded.audit(), [("fact_sales", "foreign_key", "seller_key", linked_count)]
    )


def test_stored_star_coverage_matches_sql(odd_warehouse, odd_dir):
    assert_matches_sql(
        compute_table_coverage(StoredStar(odd_warehouse)),
        odd_dir,
        "verify_warehouse_counts",
    )


@pytest.mark.parametrize("name", STAR_REPORTS)
def test_stored_star_report_matches_reference(odd_warehouse, odd_silver, odd_dir, name):
    report_df = STAR_REPORTS[name](StoredStar(odd_warehouse))
    if name in REPORTS_WITHOUT_SQL:
        assert_rows_equal(report_df, STAR_REPORTS[name](DerivedStar(odd_silver)))
    else:
        assert_matches_sql(report_df, odd_dir, name.removeprefix("fit_"))


def test_report_month_filter_prunes_partitions(odd_warehouse, odd_dir):
    report_df = STAR_REPORTS["monthly_revenue"](StoredStar(odd_warehouse, ["2024-01"]))
    assert_rows_equal(
        report_df,
        query(odd_dir, "FROM monthly_revenue WHERE (year, month) = (2024, 1)"),
    )
    assert all(
        "=2024-01/" in file for file in report_df.inputFiles() if "fact_sales" in file
    )
