"""Predict delivery time in days from features available at purchase time."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from salesmart.functions.columns import safe_log1p
from salesmart.functions.dates import as_date, days_between
from salesmart.models.store import TEST_FROM, ModelStore, fit
from salesmart.plans.dimensions import with_attributes
from salesmart.plans.silver import Silver, from_exports
from salesmart.plans.star_schema import DIM_CUSTOMER, DIM_SELLER
from salesmart.sources.scratch import materialize

FEATURES = [
    "log_promised",
    "no_promise",
    "same_state",
    "no_items",
    "log_items",
    "log_freight",
]


def build_order_features(silver: Silver) -> DataFrame:
    """Build features for each order with a purchase time, plus ``actual_days`` if delivered."""
    items = silver.table("order_items", "order_id", "seller_id", "freight_value")
    items = with_attributes(items, silver, DIM_SELLER, "seller_state")
    item_summary = items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.max("freight_value").alias("freight"),
        F.min("seller_state").alias("first_state"),
        F.max("seller_state").alias("last_state"),
    )
    orders = silver.table(
        "orders",
        "order_id",
        "customer_id",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
    )
    orders = orders.filter(F.isnotnull(PURCHASED_AT)).join(
        item_summary, "order_id", "left"
    )
    actual_days = days_between(PURCHASED_AT, DELIVERED_AT)
    log_promised = safe_log1p(days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT))
    same_state = F.expr(
        "(first_state = customer_state AND last_state = customer_state) IS TRUE"
    )
    return with_attributes(orders, silver, DIM_CUSTOMER, "customer_state").select(
        "order_id",
        as_date(PURCHASED_AT).alias("placed"),
        as_date(DELIVERED_AT).alias("arrived"),
        F.when(actual_days >= 0, actual_days).alias("actual_days"),
        log_promised.alias("log_promised"),
        (log_promised == 0).alias("no_promise"),
        same_state.alias("same_state"),
        F.isnull("items").alias("no_items"),
        safe_log1p("items").alias("log_items"),
        safe_log1p("freight").alias("log_freight"),
    )


def delivery_days(silver: Silver, store: ModelStore, test_from: date) -> DataFrame:
    """Train on orders delivered before ``test_from`` and predict those placed on or after it.

    The target is log-transformed so the regression estimates the typical delivery time
    rather than the mean, which outliers such as lost parcels would inflate.
    """
    orders = materialize(build_order_features(silver)).withColumn(
        "label", F.log1p("actual_days")
    )
    train_df = orders.filter((F.col("arrived") < test_from) & F.isnotnull("label"))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(regParam=1e-4, solver="normal"),
    ]
    model = fit(Pipeline(stages=stages), train_df)
    test_df = orders.filter(F.col("placed") >= test_from)
    fallback = F.col("log_promised")
    test_df = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", fallback)
    )
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_days"
    )
    predictions = test_df.select("order_id", "actual_days", predicted_days)

    median = train_df.agg(F.percentile_approx("actual_days", 0.5)).scalar()
    metrics = predictions.withColumn("median", median).selectExpr(
        "count(actual_days) AS test_rows",
        "avg(abs(actual_days - predicted_days)) AS mean_absolute_error",
        "avg(abs(actual_days - median)) AS baseline_error",
    )
    store.publish(metrics, model)
    return predictions


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Predict delivery days for the exported orders placed on or after ``test_from``."""
    store = ModelStore(spark, out_dir, "delivery_days")
    return delivery_days(from_exports(spark, data_dir), store, test_from)
