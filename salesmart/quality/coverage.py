"""Post-load checks of foreign key coverage between the fact table and its dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import coalesce_zero
from salesmart.operators.joins import union_all
from salesmart.plans.star import Star, from_exports
from salesmart.plans.star_schema import DIM_DATE, DIMENSIONS, FACT_SALES


def compute_table_coverage(star: Star) -> DataFrame:
    """Count rows per gold table, plus orphaned fact rows and unused members per dimension.

    The fact is scanned once: its four foreign keys are unpivoted and counted with the member keys.
    """
    join_keys = [
        "full_date" if dimension is DIM_DATE else dimension.key
        for dimension in DIMENSIONS
    ]
    key_values = [F.col(key).cast("string") for key in join_keys]
    fact_keys = star.items().select(
        F.posexplode(F.array(*key_values)).alias("dimension", "link"),
        F.lit(False).alias("is_member"),
    )
    member_keys = [
        star.dimension(dimension)
        .select(F.lit(index), key_values[index], F.lit(True))
        .toDF(*fact_keys.columns)
        for index, dimension in enumerate(DIMENSIONS)
    ]
    key_stats = (
        union_all([fact_keys, *member_keys])
        .groupBy("dimension", "link")
        .agg(
            F.bool_or("is_member").alias("known"),
            F.count_if(~F.col("is_member")).alias("facts"),
        )
    )

    has_member = F.col("known")
    fact_count = F.col("facts")
    null_long = F.lit(None).cast("long")
    report_rows = []
    for index, dimension in enumerate(DIMENSIONS):
        matches_dimension = F.col("dimension") == index
        orphan_count = coalesce_zero(
            F.sum(F.when(matches_dimension & ~has_member, fact_count))
        )
        unused_count = F.count_if(matches_dimension & (fact_count == 0))
        report_rows.append(
            F.struct(
                F.lit(dimension.name),
                F.count_if(matches_dimension & has_member),
                orphan_count,
                unused_count,
            )
        )
    total_fact_rows = coalesce_zero(F.sum(F.when(F.col("dimension") == 0, fact_count)))
    report_rows.append(
        F.struct(F.lit(FACT_SALES.name), total_fact_rows, null_long, null_long)
    )
    report = key_stats.agg(F.array(*report_rows).alias("lines")).select(
        F.inline("lines")
    )
    return report.toDF(
        "table_name", "row_count", "unlinked_fact_rows", "unused_members"
    )


def verify_warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and orphaned foreign keys for the gold tables built from the exports."""
    return compute_table_coverage(from_exports(spark, data_dir))
