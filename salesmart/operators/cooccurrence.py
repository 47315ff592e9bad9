"""Exact co-occurrence counts for pairs in two or more baskets, without enumerating all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_safe_join
from salesmart.sources.scratch import materialize

# Upper bound on the average number of members per block when a basket is split for the self-join.
BLOCK_SIZE = 256


def find_frequent_pairs(
    basket_members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the member pairs ``a < b`` that co-occur in two or more baskets.

    Expects distinct ``(basket, member)`` rows. Returns ``a``, ``b`` and the number of baskets
    containing both members (``together``) and each member (``with_a``, ``with_b``).

    Enumerating all pairs is quadratic in the size of the largest basket. Instead, each member is
    excluded from its largest basket (prefix filtering, from set-similarity joins). A pair that
    shares two baskets still co-occurs in the smaller one, so no pair is lost, while a very large
    basket yields candidates only among members of an even larger one. Each pair's count can miss
    at most one basket, the smaller of its members' largest baskets, and a single lookup corrects
    for that. The remaining members of a large basket are split into blocks to distribute its
    candidate pairs across tasks.
    """
    basket_sizes = basket_members.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = skew_safe_join(basket_members, basket_sizes, "basket")
    member_stats = with_sizes.groupBy("member").agg(
        F.max(F.struct("size", "basket")).alias("largest"),
        F.count("*").alias("baskets"),
    )
    member_stats = materialize(member_stats.filter("baskets > 1"))
    prefix_filtered = skew_safe_join(
        with_sizes.filter("size > 1"), member_stats, "member"
    ).filter("basket != largest.basket")

    pair_counts = _count_pairs_by_block(
        materialize(prefix_filtered.select("basket", "member")), block_size
    )
    for side in "ab":
        pair_counts = skew_safe_join(
            pair_counts,
            member_stats.toDF(side, f"largest_{side}", f"with_{side}"),
            side,
        )
    a_is_smaller = F.col("largest_a") <= F.col("largest_b")
    candidates = pair_counts.withColumns(
        {
            "basket": F.least("largest_a", "largest_b")["basket"],
            "member": F.when(a_is_smaller, F.col("b")).otherwise(F.col("a")),
        }
    )
    verified = skew_safe_join(
        candidates,
        basket_members.withColumn("missed", F.lit(1)),
        ["basket", "member"],
        "left",
    )
    support_count = (F.col("met") + F.coalesce("missed", F.lit(0))).alias("together")
    return verified.select("a", "b", support_count, "with_a", "with_b").filter(
        "together > 1"
    )


def _count_pairs_by_block(basket_members: DataFrame, block_size: int) -> DataFrame:
    """Count co-occurrences of members ``a < b``, with one join key per basket and block pair."""
    member_counts = basket_members.groupBy("basket").count().filter("count > 1")
    block_counts = member_counts.select(
        "basket", F.ceil(F.col("count") / block_size).alias("blocks")
    )
    replicated = skew_safe_join(basket_members, block_counts, "basket").select(
        "basket",
        "member",
        F.pmod(F.xxhash64("member"), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    join_keys = ["basket", "block_a", "block_b"]
    left = replicated.toDF("basket", "a", "block_a", "block_b")
    right = replicated.toDF("basket", "b", "block_b", "block_a")
    # The join multiplies rows, so AQE must not coalesce its partitions based on their input size.
    num_partitions = int(
        basket_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = (
        left.repartition(num_partitions, *join_keys)
        .join(right, join_keys)
        .filter("a < b")
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("met"))
