"""Tests for the end-to-end CSV-to-gold job, its stages, and the bronze-to-silver quality gate."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from fractions import Fraction

import pytest

from salesmart.config import Config
from salesmart.datasets import DATASETS, SELLERS
from salesmart.plans import job
from salesmart.plans.cleaning import RULES
from salesmart.plans.gold import described_sales
from salesmart.plans.ingest import (
    CsvSource,
    get_audit_table,
    ingest,
    profile_bronze_partition,
)
from salesmart.plans.silver import StoredSilver, refresh
from salesmart.quality import gate
from salesmart.sources.exports import make_export_reader
from salesmart.sources.frames import create_local_df
from tests.marketplace import (
    simulate_csv_round_trip,
    build_edge_case_exports,
    write_csv_files,
    write_exports,
)
from tests.support import assert_matches_sql, assert_rows_equal, query

RUN_DATE = date(2024, 9, 3)
INGESTED = simulate_csv_round_trip(build_edge_case_exports())


def make_job_config(base_dir, sources=()) -> job.JobConfig:
    layer_uris = [(base_dir / layer).as_uri() for layer in ("bronze", "silver", "gold")]
    return job.JobConfig(sources, RUN_DATE, *layer_uris)


@pytest.fixture(scope="module")
def ingested_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("ingested"), INGESTED)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> job.JobConfig:
    """Return the config of a job run twice for one date on a lake with an older sellers snapshot."""
    base_dir = tmp_path_factory.mktemp("job")
    files = write_csv_files(base_dir / "csv", build_edge_case_exports())
    config = make_job_config(
        base_dir, [CsvSource(dataset, files[dataset.name]) for dataset in DATASETS]
    )
    stale_df = create_local_df(
        spark, [("gone", "X", "AA", date(2020, 1, 1))], SELLERS.schema
    )
    config.lake(spark).bronze.write_day(SELLERS, stale_df, date(2020, 1, 1))
    job.run(spark, config)
    job.run(spark, config)
    return config


def test_job_builds_star_schema_from_csv_files(spark, finished, ingested_dir):
    assert_matches_sql(
        described_sales(finished.lake(spark).warehouse), ingested_dir, "described_sales"
    )


def test_ingestion_is_idempotent_and_preserves_records(spark, finished):
    bronze = finished.lake(spark).bronze
    for dataset in DATASETS:
        assert_rows_equal(
            bronze.latest(dataset).drop("ingestion_date"), INGESTED[dataset.name]
        )
    audit_df = (
        get_audit_table(bronze).read().filter("bytes_written > 0").drop("bytes_written")
    )
    assert_rows_equal(
        audit_df,
        [
            (dataset.name, RUN_DATE, len(INGESTED[dataset.name]), 0)
            for dataset in DATASETS
        ],
    )


def test_bronze_only_source_keeps_all_columns_and_malformed_records(spark, tmp_path):
    (tmp_path / "returns.csv").write_text(
        "order_id,reason\no1,too small\no2,late,and broken\n"
    )
    source = {"uri": str(tmp_path / "returns.csv"), "bronze_only": True}
    layer_paths = {
        layer: str(tmp_path / layer) for layer in ("bronze", "silver", "gold")
    }
    config = Config({"lake": layer_paths, "sources": {"raw_returns": source}}).job(
        RUN_DATE
    )
    job.run(spark, config, ["bronze"])
    bronze_df = spark.read.parquet(f"{layer_paths['bronze']}/raw_returns")
    expected = [("o1", "too small", None), ("o2", "late", "o2,late,and broken")]
    assert_rows_equal(
        bronze_df.select("order_id", "reason", "_malformed_record"), expected
    )
    assert get_audit_table(config.lake(spark).bronze).read().first().malformed_rows == 1


def test_profile_counts_rows_nulls_and_code_points(spark, finished):
    expected = []
    for dataset in DATASETS:
        for column, values in zip(dataset.columns, zip(*INGESTED[dataset.name])):
            stats = len(values), values.count(None), len("".join(filter(None, values)))
            expected.append((dataset.name, column, RUN_DATE, *stats))
    assert_rows_equal(
        profile_bronze_partition(finished.lake(spark).bronze, DATASETS, RUN_DATE),
        expected,
    )


def test_table_summary_covers_all_layers(spark, finished, ingested_dir):
    table_stats = {
        row[:2]: row[2:] for row in job.summarize_tables(finished.lake(spark)).collect()
    }
    assert len(table_stats) == 20
    assert table_stats["bronze", "raw_order_items"] == (
        len(INGESTED["raw_order_items"]),
        None,
    )
    reference_views = {
        ("silver", "order_items"): "clean_order_items",
        ("gold", "fact_sales"): "fact_rows",
    }
    for table, view in reference_views.items():
        totals = query(
            ingested_dir, f"SELECT count(*), $total(price)::DOUBLE FROM {view}"
        )
        assert_rows_equal([table_stats[table]], totals)


def test_refresh_reports_stats_for_latest_snapshot(
    spark, finished, ingested_dir, tmp_path
):
    expected = []
    for name, rules in RULES.items():
        cleaned = query(ingested_dir, f"FROM clean_{name}")
        null_count = sum(column.null_count for column in cleaned.columns)
        expected.append(
            (name, RUN_DATE, len(INGESTED[rules.source.name]), len(cleaned), null_count)
        )
    assert_rows_equal(
        refresh(finished.lake(spark).bronze, StoredSilver(spark, tmp_path)), expected
    )


@pytest.mark.parametrize(
    ("failures", "attempts"),
    [
        (1, ["setup", "bronze", "bronze", "silver", "gold"]),
        (2, ["setup", "bronze", "bronze"]),
    ],
)
def test_failed_stage_is_retried_once(spark, tmp_path, monkeypatch, failures, attempts):
    started_stages = []

    def fake_stage(name: str) -> dict:
        started_stages.append(name)
        if name == "bronze" and started_stages.count(name) <= failures:
            raise OSError("The disk is away")
        return {}

    for name in job.STAGES:
        monkeypatch.setitem(job.STAGES, name, lambda *_, name=name: fake_stage(name))
    with pytest.raises(OSError) if failures > 1 else nullcontext():
        job.run(spark, make_job_config(tmp_path))
    assert started_stages == attempts


def test_quality_gate_failure_stops_job_before_gold(spark, finished, tmp_path):
    config = replace(
        make_job_config(tmp_path),
        bronze_uri=finished.bronze_uri,
        allowed_loss=0.05,
        retries=0,
    )
    with pytest.raises(gate.QualityGateError, match="raw_customers kept"):
        job.run(spark, config, ["silver", "gold"])
    assert not (tmp_path / "gold").exists()
    row_counts = job.run(spark, replace(config, allowed_loss=0.9), ["silver"])["silver"]
    assert row_counts == {
        name: finished.lake(spark).silver.table(name).count() for name in RULES
    }


def test_quality_gate_publishes_at_loss_threshold_and_blocks_above_it(spark, tmp_path):
    valid_rows = [(f"id {i}", "X", "AA", RUN_DATE) for i in range(19)]
    null_key_row = (None, "X", "AA", RUN_DATE)
    customers = [
        (key, "buyer", *rest)
        for key, *rest in (*valid_rows, valid_rows[0], valid_rows[0], null_key_row)
    ]
    exports = {"raw_sellers": [*valid_rows, null_key_row], "raw_customers": customers}
    read_export = make_export_reader(
        spark, write_exports(tmp_path / "exports", exports)
    )
    silver = StoredSilver(spark, tmp_path / "silver")

    report_df = gate.refresh_with_quality_gate(read_export, silver, Fraction(1, 20))
    assert report_df.count() == len(RULES)
    assert_rows_equal(
        report_df.filter("rows_in > 0 OR passed"),
        [("raw_sellers", 20, 1, 0, 19, True), ("raw_customers", 22, 1, 2, 19, False)],
    )
    assert [name for name in RULES if silver.stored(name).exists()] == ["sellers"]
    quarantined_df = (
        gate.quarantine(silver, "customers")
        .read()
        .select("customer_id", "copies", "reason")
    )
    assert_rows_equal(
        quarantined_df, [("id 0", 2, "duplicate"), (None, 1, "missing_key")]
    )


def test_enforce_schema_rejects_missing_columns_and_type_mismatches(spark):
    df = create_local_df(
        spark, [], "seller_id int, seller_city string, export_date date"
    )
    with pytest.raises(
        gate.SchemaMismatchError, match="seller_id .* is int; seller_state .* missing"
    ):
        gate.enforce_schema(df, SELLERS)
