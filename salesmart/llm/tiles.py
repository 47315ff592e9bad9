"""Split pairwise comparisons within groups into tasks of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_safe_join


def partition_groups(members: DataFrame, group: str, target_weight: int) -> DataFrame:
    """Hash-partition each group into parts with a total ``weight`` of about ``target_weight``.

    Members are hashed by ``node`` id, and ``settled`` members go into separate parts. Adds each
    member's ``part`` and the group's part counts, ``open_parts`` (unsettled) and ``all_parts``.
    Unsettled parts are numbered first.
    """

    def count_parts(is_settled: bool):
        weight = F.when(F.col("settled") == is_settled, F.col("weight")).otherwise(0)
        return F.ceil(F.sum(weight) / target_weight)

    part_counts = members.groupBy(group).agg(
        count_parts(False).alias("open_parts"),
        (count_parts(False) + count_parts(True)).alias("all_parts"),
    )
    node_hash = F.xxhash64("node")
    open_parts = F.col("open_parts")
    part = F.when(
        F.col("settled"),
        open_parts + F.pmod(node_hash, F.col("all_parts") - open_parts),
    )
    return skew_safe_join(members, part_counts, group).withColumn(
        "part", part.otherwise(F.pmod(node_hash, open_parts))
    )


def into_tiles(members: DataFrame, group: str, target_weight: int) -> DataFrame:
    """Replicate each member to every tile, a ``(low, high)`` pair of parts, that includes its part.

    Each pair in a group is covered by exactly one tile, unless both members are ``settled``, in
    which case the result is already known. A group within ``target_weight`` forms a single tile,
    and the work for a large, almost entirely settled group is linear in its size.
    """
    num_paired_parts = F.when(F.col("settled"), F.col("open_parts")).otherwise(
        F.col("all_parts")
    )
    partitioned = partition_groups(members, group, target_weight).filter(
        "open_parts > 0"
    )
    paired = partitioned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_paired_parts - 1))
    )
    tile_columns = F.least("part", "other").alias("low"), F.greatest(
        "part", "other"
    ).alias("high")
    return paired.select(*members.columns, "part", *tile_columns)
