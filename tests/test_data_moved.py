"""Tests for shuffle and write volume with automatic broadcast joins disabled."""

from collections import defaultdict, namedtuple

import pytest
from pyspark.sql import DataFrame

from salesmart.datasets import DATASETS, ORDER_ITEMS, ORDERS
from salesmart.models import recommendations
from salesmart.operators import key_filter
from salesmart.operators.joins import skew_safe_join
from salesmart.plans import job, silver
from salesmart.sources.tables import Table
from tests.marketplace import EXPORT_DAYS
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, settings

FIRST, SECOND, THIRD = EXPORT_DAYS[:3]
ORDER_COUNT = 600
SHUFFLE_ROW_LIMIT = ORDER_COUNT // 10

Shuffle = namedtuple("Shuffle", "columns rows size")


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def staged(monkeypatch) -> dict[str, list[DataFrame]]:
    """Capture the DataFrames staged during the test, keyed by table name."""
    staged_dfs = defaultdict(list)
    original_stage = Table.stage

    def record_and_stage(table, df, *args, **metrics):
        staged_dfs[table.uri.rpartition("/")[2]].append(df)
        return original_stage(table, df, *args, **metrics)

    monkeypatch.setattr(Table, "stage", record_and_stage)
    return staged_dfs


def collect_shuffle_metrics(df: DataFrame) -> list[Shuffle]:
    """Run the query and return the columns, row count and bytes written for each shuffle."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            write_metrics = (
                node.metrics().apply(f"shuffle{unit}Written")
                for unit in ("Records", "Bytes")
            )
            shuffles.append(
                Shuffle(
                    list(node.schema().fieldNames()),
                    *(m.value() for m in write_metrics),
                )
            )
    return shuffles


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Return the total row count of the shuffles that include this column."""
    return sum(
        shuffle.rows
        for shuffle in collect_shuffle_metrics(df)
        if column in shuffle.columns
    )


def max_shuffled_rows(df: DataFrame) -> int:
    return max((shuffle.rows for shuffle in collect_shuffle_metrics(df)), default=0)


@pytest.mark.parametrize("words, most", [(key_filter.MAX_WORDS, 1_000), (2, 10_000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    df = spark.range(10_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    keys_df = df.filter("id < 500")
    membership_filter = key_filter.build_membership_filter(keys_df, ["key"])
    for condition in (
        membership_filter,
        key_filter.build_duplicate_filter(df.union(keys_df), ["key"]),
    ):
        filtered_df = df.filter(condition)
        assert_rows_equal(filtered_df.filter("id < 500"), keys_df)
        assert 10_000 - df.filter(~condition).count() == filtered_df.count() <= most
    assert df.filter(
        key_filter.build_membership_filter(keys_df.limit(0), ["key"])
    ).isEmpty()


def test_candidates_are_shuffled_once_and_long_history_path_gives_same_results(
    spark, monkeypatch
):
    history_df = spark.range(500).selectExpr(
        "string(id % 200) AS customer_unique_id",
        "string(id % 61) AS product_id",
        "string(id % 61 % 3) AS product_category_name",
    )
    rankings = recommendations.rank_by_popularity(history_df)
    recommendations_df = recommendations.recommend(history_df, rankings)
    assert (
        sum(
            shuffle.rows >= 2_000
            for shuffle in collect_shuffle_metrics(recommendations_df)
        )
        == 1
    )
    assert recommendations_df.count() == 2_000
    monkeypatch.setattr(recommendations, "LONG_HISTORY", 2)
    assert_rows_equal(
        recommendations.recommend(history_df, rankings), recommendations_df
    )


def test_skew_safe_join_has_low_shuffle_overhead(spark):
    df = spark.range(0, 20_000, 1, 2).selectExpr("xxhash64(id) AS key")
    lookup_df = spark.range(15_000, 35_000, 1, 2).selectExpr("xxhash64(id) AS key")
    joined_dfs = skew_safe_join(df, lookup_df, "key"), df.join(lookup_df, "key")
    skew_safe_bytes, baseline_bytes = (
        sum(shuffle.size for shuffle in collect_shuffle_metrics(joined_df))
        for joined_df in joined_dfs
    )
    assert skew_safe_bytes < 1.2 * baseline_bytes
