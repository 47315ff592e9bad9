"""Compare operators with brute-force implementations on random data with skewed keys and nulls."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from salesmart.operators import dedup, ordering
from salesmart.operators.components import connected_components
from salesmart.operators.constraints import (
    ConstraintViolation,
    Field,
    enforce_constraints,
    find_violations,
)
from salesmart.operators.cooccurrence import find_frequent_pairs
from salesmart.operators.joins import skew_safe_join
from salesmart.operators.keys import generate_surrogate_keys
from salesmart.operators.series import fill_gaps
from salesmart.sources.frames import create_local_df
from tests.support import (
    assert_surrogate_keys,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
)

VERSIONS_SCHEMA = "id string, a string, b string, day date"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


@pytest.fixture
def versions(chance) -> list[tuple]:
    # The emoji sorts last by code point; in UTF-16 it would sort before the fullwidth letter.
    texts = [None, "", "Z", "a", "é", "ｚ", "😀"]
    ids = [None, "", *["hot"] * 20, *map(str, range(40))]
    days = [date(2024, 1, 1), date(2024, 1, 15)]
    return [
        (chance.choice(ids), *chance.choices(texts, k=2), chance.choice(days))
        for _ in range(400)
    ]


@pytest.mark.parametrize(
    ("pick", "sign"), [(dedup.first_version, 1), (dedup.latest_version, -1)]
)
def test_deduplication_orders_by_date_and_breaks_ties_by_text(
    spark, versions, pick, sign
):
    def sort_key(row: tuple) -> tuple:
        return sign * row[3].toordinal(), [(text is None, text) for text in row[1:3]]

    expected_by_id = {
        row[0]: row for row in sorted(versions, key=sort_key, reverse=True)
    }
    df = create_local_df(spark, versions, VERSIONS_SCHEMA).repartition(5)
    assert_rows_equal(pick(df, "id", "day"), expected_by_id.values())


def test_deduplicate_rows_keeps_earliest_date(spark, versions):
    earliest_rows = {
        row[:3]: row for row in sorted(versions, key=lambda row: row[3], reverse=True)
    }
    df = create_local_df(spark, versions, VERSIONS_SCHEMA)
    deduplicated_df = dedup.deduplicate_rows(df, "day")
    assert_rows_equal(deduplicated_df, earliest_rows.values())
    removed_counts = Counter(versions) - Counter(earliest_rows.values())
    assert_rows_equal(
        dedup.find_removed_rows(df, deduplicated_df),
        [(*row, n) for row, n in removed_counts.items()],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_safe_join_matches_standard_join(spark, versions, how):
    df = create_local_df(spark, versions, VERSIONS_SCHEMA)
    lookup_df = create_local_df(
        spark, [("hot", 1), ("", 2), (None, 3), ("unused", 4)], "id string, n int"
    )
    assert_rows_equal(
        skew_safe_join(df, lookup_df, "id", how), df.join(lookup_df, "id", how)
    )


def test_surrogate_keys_are_unique_and_above_previous_max(spark):
    assert_surrogate_keys(
        spark.range(0, 500, 1, 7).select(generate_surrogate_keys(2**40).alias("key")),
        "key",
        2**40,
    )


def test_running_totals_continue_across_range_partitions(spark, chance):
    rows = [
        (chance.choice(["hot", "hot", "cold", None]), position, position % 7 - 2)
        for position in range(500)
    ]
    group_totals, expected = Counter(), []
    for group, position, amount in rows:
        group_totals[group] += amount
        expected.append((group, position, amount, group_totals[group]))
    df = create_local_df(
        spark, chance.sample(rows, len(rows)), "g string, at int, amount int"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = ordering.with_running_totals(
            df, ["at"], {"amount": "amount"}, ["g"]
        )
    assert_rows_equal(totals_df, [(*row, group_totals[row[0]]) for row in expected])


def test_exact_quantiles_use_nearest_rank(spark, chance):
    groups = {
        size: sorted(chance.choices(range(30), k=size))
        for size in (1, 2, 9, 10, 11, 200)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    probabilities = [Fraction(1, 2), Fraction(9, 10)]
    df = create_local_df(spark, rows, "g int, v int")
    quantiles_df = ordering.exact_quantiles(df, "v", probabilities, ["g"])
    assert dict(quantiles_df.collect()) == {
        size: [
            values[math.ceil(probability * size) - 1] for probability in probabilities
        ]
        for size, values in groups.items()
    }


@pytest.mark.parametrize("count", [0, 1, 4, 5, ordering.SMALL_HISTOGRAM_THRESHOLD + 2])
def test_exact_median_returns_lower_median(spark, count):
    assert ordering.exact_median(spark.range(count), "id") == (
        (count - 1) // 2 if count else None
    )


def test_fill_gaps_covers_global_date_range_for_every_group(spark):
    months = [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]
    observed = {("a", months[0]): 1, ("a", months[3]): 2, ("b", months[2]): 3}
    totals_df = create_local_df(
        spark, [(*key, n) for key, n in observed.items()], "g string, m date, n int"
    )
    expected = [
        (group, month, observed.get((group, month), 0))
        for group in "ab"
        for month in months
    ]
    assert_rows_equal(fill_gaps(totals_df, "m", "month", ["g"]), expected)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark, chance):
    chain = [f"chain {i}" for i in chance.sample(range(300), 300)]
    star = ["hub", *(f"spoke {i}" for i in range(200))]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", node) for node in star),
        ("", "x"),
        ("x", ""),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a string, b string")
    )
    nodes_by_component = defaultdict(set)
    for node, component_id in collect_sorted_rows(components_df):
        nodes_by_component[component_id].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {"", "x"},
        set(star),
        set(chain),
    ]


@pytest.mark.parametrize("block_size", [3, 256])
def test_frequent_pairs_match_brute_force_enumeration(spark, chance, block_size):
    sizes = [70, 40, 40, *chance.choices(range(1, 6), k=120)]
    baskets = [sorted(chance.sample(range(80), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_local_df(spark, basket_items, "basket int, member int"), block_size
    )
    assert_rows_equal(
        pairs_df,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    large_basket_df = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("member")
    )
    small_basket_df = create_local_df(
        spark, [(1, 5), (1, 7)], "basket int, member long"
    )
    assert_rows_equal(
        find_frequent_pairs(large_basket_df.union(small_basket_df)), [(5, 7, 2, 2, 2)]
    )


def test_constraint_violations_are_reported_with_row_counts(spark):
    fields = [
        Field("key", LongType(), required=True, unique=True),
        Field("state", StringType(), max_length=2),
        Field("parent", LongType(), points_to="parents"),
    ]
    rows = [
        (1, "😀😀", 1),
        (1, "ABC", 9),
        (None, None, 9),
        (None, "AB", None),
        (2, "AB ", 9),
    ]
    df = create_local_df(spark, rows, "key long, state string, parent long")
    parent_tables = {"parents": create_local_df(spark, [(1,)], "parent long")}
    assert collect_sorted_rows(find_violations(df, fields, parent_tables)) == [
        ("foreign_key", "parent", 3),
        ("max_length", "state", 2),
        ("required", "key", 2),
        ("unique", "key", 2),
    ]
    with pytest.raises(
        ConstraintViolation, match="things breaks foreign_key on parent"
    ):
        enforce_constraints("things", df, fields, parent_tables)
    enforce_constraints("things", df.filter("parent = 1"), fields, parent_tables)
