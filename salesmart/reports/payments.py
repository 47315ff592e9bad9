"""Payment mix report by month and payment type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.datasets import PURCHASED_AT
from salesmart.functions import money
from salesmart.functions.columns import ratio
from salesmart.functions.dates import month_start
from salesmart.functions.parsing import to_number
from salesmart.functions.text import as_label
from salesmart.operators.joins import skew_safe_join
from salesmart.plans.silver import Silver, from_exports


def mix_by_month(silver: Silver) -> DataFrame:
    """Return volume, share of amount and mean installments per purchase month and payment type."""
    columns = ("order_id", "payment_type", "payment_installments", "payment_value")
    payments = silver.table("payments", *columns).select(
        "order_id",
        as_label("payment_type").alias("payment_type"),
        to_number("payment_installments").alias("installments"),
        "payment_value",
    )
    orders = silver.table("orders", "order_id", PURCHASED_AT).filter(
        F.isnotnull(PURCHASED_AT)
    )
    order_months = orders.select(
        "order_id", month_start(PURCHASED_AT).alias("month_start")
    )
    totals = (
        skew_safe_join(payments, order_months, "order_id")
        .groupBy("month_start", "payment_type")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            money.total_or_zero("payment_value").alias("amount"),
            F.avg(F.expr("if(installments >= 1, installments, NULL)")).alias(
                "mean_installments"
            ),
        )
    )
    share = ratio(
        "amount", money.exact_sum("amount", over=Window.partitionBy("month_start"))
    )
    return totals.select(
        "month_start",
        "payment_type",
        "payments",
        "orders",
        "amount",
        share.alias("amount_share"),
        "mean_installments",
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly breakdown by payment type for an export folder."""
    return mix_by_month(from_exports(spark, data_dir))
