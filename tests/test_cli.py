"""End-to-end CLI tests, from the configuration file to persisted output."""

import json
from pathlib import Path

import pytest

from salesmart.cli import main
from salesmart.config import Config, ConfigError
from salesmart.datasets import DATED_DATASETS
from salesmart.models.catalog import FULL_DATA_MODELS, DATE_SPLIT_MODELS
from salesmart.models.store import ModelStore
from salesmart.streaming.catalog import Streams
from tests.marketplace import (
    EXPORT_DAYS,
    simulate_csv_round_trip,
    build_edge_case_exports,
    write_csv_files,
    write_export,
    write_exports,
)
from tests.support import assert_matches_sql, assert_rows_equal, query

INGESTED = simulate_csv_round_trip(build_edge_case_exports())
STREAM_OUTPUT_TABLES = {
    "bronze_items": "raw_order_items",
    "silver_items": "unseen_items",
    "customers": "customer_members",
    "sales": "fact_rows",
    "daily_orders": "daily_orders",
    "category_sales": "category_sales",
    "unpaid_orders": "unpaid_orders",
}


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Create a directory with CSV sources, an inbox, a config file and the lake from one run."""
    home = tmp_path_factory.mktemp("home")
    csv_paths = write_csv_files(home / "csv", build_edge_case_exports())
    write_exports(home / "expected", INGESTED)
    for name in (dataset.name for dataset in DATED_DATASETS):
        (home / "inbox" / name).mkdir(parents=True)
        write_export(home / "inbox" / name / "all.parquet", name, INGESTED[name])
    lake_dirs = ("bronze", "silver", "gold", "models", "inbox", "streams")
    config_lines = [
        "[lake]",
        *(f"{name} = '{home / name}'" for name in lake_dirs),
        "[sources]",
        *(f"{name} = '{path}'" for name, path in csv_paths.items()),
        "[database]",
        "url = 'jdbc:derby:memory:command_line;create=true'",
    ]
    (home / "warehouse.toml").write_text("\n".join(config_lines))
    main([str(home / "warehouse.toml"), "run", "--run-date", "2024-09-03"])
    return home


@pytest.fixture
def result_of(spark, home, tmp_path):
    def run_cli(*args: str):
        main([str(home / "warehouse.toml"), *args, "--out", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_cli


@pytest.mark.parametrize(
    "name",
    ["monthly_revenue", "payment_mix", "conversion_failures", "customer_place_history"],
)
def test_reports_run_on_each_layer(result_of, home, name):
    assert_matches_sql(result_of("report", name), home / "expected", name)


def test_dashboard_sql_runs_on_gold_tables(result_of, home):
    sql = """
        SELECT d.year, d.month, count(DISTINCT f.order_id), round(sum(f.payment_value), 6)
        FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY 1, 2
    """
    reference_sql = """
        SELECT year, month, count(DISTINCT order_id), round(sum(payment_value), 6)
        FROM described_sales WHERE year IS NOT NULL GROUP BY 1, 2
    """
    assert_rows_equal(result_of("sql", sql), query(home / "expected", reference_sql))


@pytest.mark.parametrize("name", Streams.JOBS)
def test_stream_ingests_inbox_files(result_of, home, name):
    result_df = result_of("stream", name).drop("ingestion_date", "customer_key")
    assert_matches_sql(result_df, home / "expected", STREAM_OUTPUT_TABLES[name])


@pytest.mark.parametrize("name", DATE_SPLIT_MODELS | FULL_DATA_MODELS)
def test_model_is_trained_and_saved(spark, result_of, home, name):
    result_df = result_of("train", name, "--test-from", "2024-01-15")
    metrics = ModelStore(spark, str(home / "models"), name).quality()
    assert None not in metrics.values() and not result_df.isEmpty()
    if "test_rows" in metrics:
        assert metrics["test_rows"] == result_df.dropna().count() > 0


def test_audit_and_export_succeed_on_valid_warehouse(home, capsys):
    main([str(home / "warehouse.toml"), "audit"])
    assert "fact_sales" in capsys.readouterr().out
    main([str(home / "warehouse.toml"), "export", "--full"])
    main([str(home / "warehouse.toml"), "export"])


def test_sync_loads_database_from_silver(home, capsys):
    main([str(home / "warehouse.toml"), "sync"])
    expected_count = len(query(home / "expected", "FROM fact_rows"))
    assert json.loads(capsys.readouterr().out)["fact_sales"] == expected_count


def test_land_ingests_undeclared_dataset_by_name_and_path(result_of, tmp_path):
    (tmp_path / "returns.csv").write_text("order_id,reason\no1,broken\n")
    audit_df = result_of("land", "raw_returns", str(tmp_path / "returns.csv"))
    assert_rows_equal(audit_df.select("table_name", "rows_read"), [("raw_returns", 1)])
    with pytest.raises(SystemExit, match="declared schema"):
        result_of("land", "raw_orders", str(tmp_path / "returns.csv"))


def test_incremental_load_can_follow_snapshot_load(result_of, home, capsys):
    main([str(home / "warehouse.toml"), "increment"])
    assert json.loads(capsys.readouterr().out) == {"loaded_days": ["2024-09-03"]}
    assert_matches_sql(result_of("report", "geo_sales"), home / "expected", "geo_sales")
    main([str(home / "warehouse.toml"), "repair"])
    assert json.loads(capsys.readouterr().out) == {"repaired_days": []}
    main([str(home / "warehouse.toml"), "compact"])
    assert json.loads(capsys.readouterr().out) == {"compacted_months": []}
    main([str(home / "warehouse.toml"), "unused"])
    assert "/gold/fact_sales/data/" in capsys.readouterr().out


def test_example_config_is_complete(monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv("SALESMART_DB_PASSWORD", "not-a-secret")
    config = Config.read(Path(__file__).parents[1] / "warehouse.example.toml")
    assert len(config.job(EXPORT_DAYS[0]).sources) == 8
    credentials = {"user": "loader", "password": "not-a-secret"}
    assert config.database().properties == {
        **credentials,
        "driver": "org.postgresql.Driver",
    }
    assert "not-a-secret" not in repr(config.database())


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"lake": {}}, "lake.bronze is missing"),
        ({"load": {"retrys": 2}}, "retrys"),
        ({"sources": {"raw_returns": "returns.csv"}}, "Unknown dataset"),
    ],
)
def test_config_error_identifies_invalid_setting(change, complaint):
    settings = {"lake": dict.fromkeys(("bronze", "silver", "gold"), "somewhere")}
    with pytest.raises(ConfigError, match=complaint):
        Config(settings | change).job(EXPORT_DAYS[0])
