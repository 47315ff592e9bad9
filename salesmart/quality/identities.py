"""Identity resolution for buyers who have multiple IDs as a result of account merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import CUSTOMER_UNIQUE_ID, CUSTOMERS
from salesmart.operators.components import connected_components
from salesmart.operators.joins import skew_safe_join
from salesmart.sources.exports import read_export
from salesmart.sources.scratch import materialize


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Return each buyer ID with the minimum ID and size of its identity group.

    IDs that ever shared a customer record belong to the same person, transitively. Each ID is
    linked only to the record's minimum ID, so one edge per ID connects the record. IDs that were
    never merged, the vast majority, are excluded from the graph.
    """
    records = raw_customers.select("customer_id", CUSTOMER_UNIQUE_ID)
    records = records.filter(
        F.isnotnull("customer_id") & F.isnotnull(CUSTOMER_UNIQUE_ID)
    )
    min_id = F.min(CUSTOMER_UNIQUE_ID).alias("smallest")
    id_ranges = records.groupBy("customer_id").agg(
        min_id, F.max(CUSTOMER_UNIQUE_ID).alias("largest")
    )
    merged = skew_safe_join(
        records, id_ranges.filter("smallest != largest"), "customer_id"
    )
    edges = merged.select("smallest", CUSTOMER_UNIQUE_ID).toDF("a", "b")

    components = materialize(connected_components(edges)).withColumnRenamed(
        "node", CUSTOMER_UNIQUE_ID
    )
    groups = components.groupBy("component").agg(min_id, F.count("*").alias("ids"))
    buyers = records.select(CUSTOMER_UNIQUE_ID).distinct()
    return buyers.join(
        skew_safe_join(components, groups, "component"), CUSTOMER_UNIQUE_ID, "left"
    ).select(
        CUSTOMER_UNIQUE_ID,
        F.coalesce("smallest", CUSTOMER_UNIQUE_ID).alias("group_id"),
        F.coalesce("ids", F.lit(1)).alias("group_size"),
    )


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the merged accounts in the exports, so that no buyer is counted twice."""
    return resolve_identities(read_export(spark, data_dir, CUSTOMERS))
