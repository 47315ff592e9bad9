"""Data quality checks on the silver tables: warehouse constraints and cross-table consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import EXPORT_DATE, PURCHASED_AT
from salesmart.functions import money
from salesmart.functions.columns import coalesce_zero
from salesmart.functions.dates import as_date, month_start
from salesmart.functions.text import as_label
from salesmart.operators.joins import skew_safe_join, union_all
from salesmart.plans.dimensions import SILVER_SOURCE
from salesmart.plans.silver import Silver, from_exports
from salesmart.plans.star_schema import MAX_ID_LENGTH

# Primary and foreign key columns by table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
}
FOREIGN_KEYS = {
    "orders": ("customer_id",),
    "order_items": ("order_id", "product_id", "seller_id"),
    "payments": ("order_id",),
    "reviews": ("order_id",),
}


def lengths(silver: Silver) -> DataFrame:
    """Return the non-null count, maximum length and violation count per length-limited column."""
    max_lengths = {
        table: {
            field.name: field.max_length
            for field in dimension.fields
            if field.max_length
        }
        for dimension, table in SILVER_SOURCE.items()
    } | {"orders": {"order_id": MAX_ID_LENGTH}}

    def profile_lengths(table: str) -> DataFrame:
        metrics = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(limit).alias("max_allowed"),
                F.count(name).alias("checked"),
                F.max(F.length(name)).alias("longest"),
                F.count_if(F.length(name) > limit).alias("violations"),
            )
            for name, limit in max_lengths[table].items()
        ]
        stats = silver.table(table, *max_lengths[table]).agg(
            F.array(*metrics).alias("columns")
        )
        return stats.select(F.lit(table).alias("table_name"), F.inline("columns"))

    return union_all(map(profile_lengths, max_lengths))


def orphans(silver: Silver) -> DataFrame:
    """Return the foreign key values missing from their parent table, with row counts.

    The keys of all tables are unioned and counted in one aggregation. Each table is scanned once
    and there is no join, so a hot key such as a best-selling product shuffles one row per task.
    """

    def unpivot_keys(table: str) -> DataFrame:
        key_columns = [
            *FOREIGN_KEYS.get(table, ()),
            *([PRIMARY_KEYS[table]] if table in PRIMARY_KEYS else []),
        ]
        keys = silver.table(table, *key_columns).unpivot(
            [], key_columns, "column_name", "missing_id"
        )
        is_primary_key = F.col("column_name").eqNullSafe(PRIMARY_KEYS.get(table))
        return keys.withColumns({"table_name": F.lit(table), "owned": is_primary_key})

    reference_counts = [
        F.count_if(F.col("table_name") == table).alias(table) for table in FOREIGN_KEYS
    ]
    return (
        union_all(map(unpivot_keys, PRIMARY_KEYS | FOREIGN_KEYS))
        .groupBy("column_name", "missing_id")
        .agg(F.bool_or("owned").alias("known"), *reference_counts)
        .filter("missing_id IS NOT NULL AND NOT known")
        .unpivot(
            ["column_name", "missing_id"], list(FOREIGN_KEYS), "table_name", "row_count"
        )
        .filter("row_count > 0")
        .select("table_name", "column_name", "missing_id", "row_count")
    )


def near_misses(silver: Silver) -> DataFrame:
    """Return the :func:`orphans` matching exactly one primary key, ignoring case and padding."""
    primary_keys = union_all(
        silver.table(table, name).unpivot([], name, "column_name", "known_id")
        for table, name in PRIMARY_KEYS.items()
    )
    unambiguous_keys = (
        primary_keys.groupBy("column_name", as_label("known_id").alias("label"))
        .agg(F.min("known_id").alias("suggested_id"), F.count("*").alias("ids"))
        .filter("ids = 1")
    )
    orphan_keys = orphans(silver).withColumn("label", as_label("missing_id"))
    return skew_safe_join(
        orphan_keys, unambiguous_keys, ["column_name", "label"]
    ).select("table_name", "column_name", "missing_id", "row_count", "suggested_id")


def arrival_lags(silver: Silver, late_after_days: int = 45) -> DataFrame:
    """Return the arrival lag of new orders and the count of affected months per export date."""
    lag_days = F.datediff(EXPORT_DATE, as_date(PURCHASED_AT))
    return (
        silver.table("orders", PURCHASED_AT, EXPORT_DATE)
        .groupBy(EXPORT_DATE)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.isnull(PURCHASED_AT)).alias("undated_orders"),
            F.count_if(lag_days > late_after_days).alias("late_orders"),
            F.max(lag_days).alias("max_lag_days"),
            F.count_distinct(month_start(PURCHASED_AT)).alias("months_touched"),
        )
    )


def unbalanced_orders(silver: Silver) -> DataFrame:
    """Return orders whose payments differ from price plus freight, or that lack items or payments.

    Items and payments are unioned, so a single aggregation replaces a full outer join.
    """
    items = silver.table("order_items", "order_id", "price", "freight_value")
    payments = silver.table("payments", "order_id", "payment_value")
    ledger = items.withColumn("is_item", F.lit(True)).unionByName(
        payments.withColumn("is_item", F.lit(False)), allowMissingColumns=True
    )
    billed = money.add(
        *(coalesce_zero(money.exact_sum(name)) for name in ("price", "freight_value"))
    )
    balances = ledger.groupBy("order_id").agg(
        money.round_to_cents(billed).alias("billed"),
        money.total_or_zero("payment_value").alias("paid"),
        F.bool_or("is_item").alias("has_items"),
        F.bool_and("is_item").alias("only_items"),
    )
    difference = money.add("paid", -F.col("billed"))
    mismatch_type = (
        F.when(~F.col("has_items"), "no_items")
        .when(F.col("only_items"), "no_payment")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return (
        balances.withColumns({"difference": difference, "finding": mismatch_type})
        .filter(F.isnotnull("finding"))
        .select("order_id", "billed", "paid", "difference", "finding")
    )


def length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the cleaned exports against the warehouse's length limits before loading them."""
    return lengths(from_exports(spark, data_dir))


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned foreign keys in the cleaned exports."""
    return orphans(from_exports(spark, data_dir))


def repairable_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for foreign keys that fail to match only due to case or surrounding spaces."""
    return near_misses(from_exports(spark, data_dir))


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure order arrival lag, which determines the lookback window each load needs."""
    return arrival_lags(from_exports(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exported orders whose payments do not match the billed amount."""
    return unbalanced_orders(from_exports(spark, data_dir))
