"""Tests for query plan properties that matter at scale but do not show in results on small data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from salesmart.datasets import SELLERS
from salesmart.models.recommendations import rank_by_popularity, recommend
from salesmart.operators.constraints import find_violations
from salesmart.operators.dedup import first_version
from salesmart.operators.joins import skew_safe_join
from salesmart.plans import facts, silver, star
from salesmart.plans.star_schema import DIMENSIONS, FACT_SALES
from salesmart.reports import revenue
from salesmart.reports.catalog import SILVER_REPORTS, STAR_REPORTS
from salesmart.sources.scratch import materialize
from salesmart.streaming.runner import (
    FileStreamSource,
    run_foreach_materialized_batch,
    deduplicate_stream,
)
from salesmart.streaming.sales import SalesStream
from tests.marketplace import EXPORT_DAYS, build_edge_case_exports, write_export
from tests.support import (
    NO_BROADCAST_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    FULL_PATHS_CONF,
    get_final_plan,
    get_physical_plan,
    settings,
)


def test_skew_join_applies_between_deduplication_and_aggregation(spark):
    skewed_df = spark.range(0, 150_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key",
        "md5(string(id)) AS text",
        "current_date() AS day",
    )
    lookup_df = first_version(skewed_df.select("key", "day"), "key", "day")
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined_df = skew_safe_join(skewed_df.drop("day"), lookup_df, "key", "left")
        plan = get_final_plan(joined_df.groupBy("key").agg(F.max("text"), F.max("day")))
    assert "skew=true" in plan


def test_stream_deduplicates_and_uses_aqe_for_micro_batch_joins(spark, tmp_path):
    duplicates_df = spark.range(0, 30_000, 1, 4).select(F.lit("hot").alias("seller_id"))
    duplicates_df.write.parquet(str(tmp_path / "inbox"))
    deduplicated_df = deduplicate_stream(
        FileStreamSource(str(tmp_path / "inbox")).stream(spark, SELLERS)
    )
    batches = []
    run_foreach_materialized_batch(
        deduplicated_df,
        lambda batch_df, _: batches.append(batch_df),
        tmp_path / "checkpoint",
    )
    [batch_df] = batches
    assert batch_df.count() == 1
    assert "AdaptiveSparkPlan" in get_physical_plan(
        batch_df.join(duplicates_df, "seller_id")
    )


def test_skew_join_applies_when_all_buyers_share_a_ranking(spark):
    history_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "md5(string(id)) AS customer_unique_id",
        "string(id % 50) AS product_id",
        "string(id % 50) AS product_category_name",
    )
    rankings_df = materialize(rank_by_popularity(history_df))
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        plan = get_final_plan(
            recommend(history_df, rankings_df, 1).groupBy("product_id").count()
        )
    assert re.search(r"Join\(skew=true\) \[_route\S+ ranking", plan)


def test_sales_micro_batch_scans_history_once_without_shuffle(
    spark, tmp_path, monkeypatch
):
    stream = SalesStream(spark, tmp_path)
    source_names = ("raw_order_items", "raw_orders")
    history_df = spark.range(100_000).selectExpr(
        "md5(string(id)) AS order_id", "1D AS payment_value"
    )
    extra_columns = (
        "'c' AS customer_id",
        "current_date AS full_date",
        "5D AS review_score",
    )
    history_df = history_df.selectExpr("*", *extra_columns)
    stream.known_orders.replace(history_df)
    history_df.write.parquet(str(tmp_path / "measures"))
    measures_df = spark.read.parquet(str(tmp_path / "measures")).drop(
        "customer_id", "full_date"
    )
    for name in source_names:
        (tmp_path / name).mkdir()
        for day in EXPORT_DAYS[:2]:
            rows = [row for row in build_edge_case_exports()[name] if row[-1] == day]
            write_export(tmp_path / name / f"{day}.parquet", name, rows)

    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(
        spark, FULL_PATHS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    ):
        stream.run(
            *(
                FileStreamSource(tmp_path / name, files_per_batch=1)
                for name in source_names
            ),
            measures_df,
        )
    history_scans = [
        plan for plan in plans if "/known_orders/" in plan and "LeftSemi" in plan
    ]
    history_dir = stream.known_orders.folders()[0]
    assert len(history_scans) == sum(history_dir in plan for plan in plans) == 2
    assert not any("hashpartitioning" in plan for plan in history_scans)
    assert sum("/measures" in plan for plan in plans) == 1


def test_fact_table_constraints_are_checked_in_one_scan(spark, odd_warehouse):
    parent_tables = {
        dimension.name: odd_warehouse.read(dimension) for dimension in DIMENSIONS
    }
    with settings(spark, NO_BROADCAST_CONF | FULL_PATHS_CONF):
        plan = get_physical_plan(
            find_violations(odd_warehouse.fact(), FACT_SALES.fields, parent_tables)
        )
    assert len(re.findall("FileScan.*/fact_sales/", plan)) == 1
    assert plan.count("Exchange") == 2


def test_sql_month_filter_prunes_to_one_partition(spark, odd_warehouse):
    odd_warehouse.create_views()
    month_df = spark.sql("SELECT * FROM fact_sales WHERE purchase_month = '2024-01'")
    assert (
        sorted(month_df.inputFiles())
        == sorted(odd_warehouse.fact(["2024-01"]).inputFiles())
        != []
    )


def test_deduplication_uses_partial_aggregation_before_single_shuffle(spark, odd_dir):
    for cleaned_df in (
        silver.orders(spark, odd_dir),
        silver.order_items(spark, odd_dir),
    ):
        _, pre_shuffle_plan = get_physical_plan(cleaned_df).split("Exchange")
        assert "partial_min" in pre_shuffle_plan


def test_report_reads_only_required_tables_and_columns(spark, odd_dir):
    with settings(spark, FULL_PATHS_CONF):
        plan = get_physical_plan(revenue.monthly_revenue(spark, odd_dir))
    tables = sorted(re.findall(r"/(raw_\w+)\.parquet", plan))
    assert tables == ["raw_order_items", "raw_order_payments", "raw_orders"]
    assert "order_delivered_customer_date" not in plan
    assert "IsNotNull(order_id), IsNotNull(customer_id)" in plan


def test_fact_plan_has_no_forced_broadcast_or_single_partition(spark, odd_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(facts.fact_rows(spark, odd_dir))
    assert "Broadcast" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("name", STAR_REPORTS | SILVER_REPORTS)
def test_reports_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    spark, odd_silver, name
):
    with settings(spark, NO_BROADCAST_CONF):
        source = star.DerivedStar(odd_silver) if name in STAR_REPORTS else odd_silver
        plan = get_physical_plan((STAR_REPORTS | SILVER_REPORTS)[name](source))
    assert not re.search("Cartesian|Broadcast|Python|InPandas", plan)
