"""Buyer reports: cohort retention and RFM (recency, frequency, monetary) scoring."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.datasets import CUSTOMER_UNIQUE_ID
from salesmart.functions import money
from salesmart.functions.columns import ratio
from salesmart.functions.dates import month_start, calendar_months_between
from salesmart.operators.ordering import exact_quantiles
from salesmart.plans.star import Star, from_exports
from salesmart.sources.scratch import materialize

QUINTILES = [Fraction(k, 5) for k in range(1, 5)]


def cohort_retention(star: Star) -> DataFrame:
    """Return active buyers and retention rate by cohort month and months since first order."""
    # The set holds distinct months, so it stays small regardless of a buyer's order count.
    active_months = F.collect_set(month_start("full_date")).alias("months")
    cohort_periods = (
        _get_buyer_orders(star)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(active_months)
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
    )
    # Every buyer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        cohort_periods.agg(F.count("*").alias("active_buyers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", ratio("active_buyers", "cohort_size"))
    )


def compute_buyer_rfm(star: Star) -> DataFrame:
    """Return each buyer's recency (as of the latest order overall), order count and spend."""
    by_buyer = _get_buyer_orders(star, "payment_value").groupBy(CUSTOMER_UNIQUE_ID)
    totals = materialize(
        by_buyer.agg(
            F.max("full_date").alias("last_order"),
            F.count("*").alias("orders"),
            money.total_or_zero("payment_value").alias("spent"),
        )
    )
    recency = F.datediff(totals.agg(F.max("last_order")).scalar(), "last_order")
    return totals.select(
        CUSTOMER_UNIQUE_ID, recency.alias("recency_days"), "orders", "spent"
    )


def rfm_scores(star: Star) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of buyers who rank strictly lower.

    A buyer outranks k/5 of all buyers if and only if their metric exceeds the k-th quintile, so
    only twelve thresholds are needed and no ranks are joined back to the buyers.
    """
    buyers = compute_buyer_rfm(star)
    metrics = {
        "recency_score": F.negative("recency_days"),
        "frequency_score": F.col("orders"),
        "money_score": F.col("spent"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    thresholds = dict(
        exact_quantiles(unpivoted, "merit", QUINTILES, ["score"]).collect()
    )

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            F.lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def _get_buyer_orders(star: Star, *extra_columns: str) -> DataFrame:
    return star.orders(CUSTOMER_UNIQUE_ID, *extra_columns).filter(
        F.isnotnull("full_date") & F.isnotnull(CUSTOMER_UNIQUE_ID)
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention of each monthly cohort of new buyers in an export folder."""
    return cohort_retention(from_exports(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RFM scores of every buyer in an export folder."""
    return rfm_scores(from_exports(spark, data_dir))
