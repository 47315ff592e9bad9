"""Predict which orders will get a low review score so customer service can intervene early."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.datasets import (
    DELIVERED_AT,
    CATEGORY,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from salesmart.functions.columns import safe_log1p, ratio
from salesmart.functions.dates import days_between
from salesmart.functions.text import as_label
from salesmart.models.store import TEST_FROM, ModelStore, fit
from salesmart.plans.dimensions import with_attributes
from salesmart.plans.facts import build_order_headers
from salesmart.plans.silver import Silver, from_exports
from salesmart.plans.star_schema import DIM_PRODUCT
from salesmart.reports.service import LOW_SCORE_THRESHOLD, is_late_delivery
from salesmart.sources.scratch import materialize

FEATURES = ["status", "delivery", "log_days", "log_items", "seller_id", CATEGORY]


def build_order_features(silver: Silver) -> DataFrame:
    """Build delivery features per dated order, plus its highest-priced item's seller and category.

    Only the label ``is_low`` is derived from the order's reviews.
    """
    items = silver.table("order_items", "order_id", "product_id", "seller_id", "price")
    item_summary = items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        F.max(F.struct("price", "product_id", "seller_id")).alias("dearest"),
    )
    headers = build_order_headers(
        silver,
        "order_status",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
        "review_score",
    )
    delivery_status = (
        F.when(F.isnull(DELIVERED_AT), "never")
        .when(is_late_delivery(), "late")
        .otherwise("in time")
    )
    dated_orders = headers.filter(F.isnotnull("full_date"))
    orders = dated_orders.join(item_summary, "order_id").select(
        "order_id",
        "full_date",
        (F.col("review_score") <= LOW_SCORE_THRESHOLD).alias("is_low"),
        as_label("order_status").alias("status"),
        delivery_status.alias("delivery"),
        safe_log1p(days_between(PURCHASED_AT, DELIVERED_AT)).alias("log_days"),
        F.log("items").alias("log_items"),
        "dearest.product_id",
        "dearest.seller_id",
    )
    return with_attributes(orders, silver, DIM_PRODUCT, CATEGORY)


def predict_low_review_risk(
    silver: Silver, store: ModelStore, test_from: date
) -> DataFrame:
    """Train on labelled orders before ``test_from`` and predict probabilities from that date on.

    The model is a logistic regression on hashed features, so its size does not grow with the
    number of sellers. If the training set is empty, every probability defaults to 0.5.
    """
    orders = materialize(build_order_features(silver)).withColumn(
        "label", F.col("is_low").cast("double")
    )
    is_train_period = F.col("full_date") < test_from
    stages = [
        FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=2**16),
        LogisticRegression(
            regParam=0.0005, standardization=False, maxIter=30, family="binomial"
        ),
    ]
    model = fit(
        Pipeline(stages=stages), orders.filter(is_train_period & F.isnotnull("label"))
    )
    test_df = orders.filter(~is_train_period)
    if model:
        # A newly fitted classifier references the session via its training summary, and Spark 4.1
        # cannot serialize a session that has observed a write. Reloading drops the summary.
        test_df = store.stored_copy(model).transform(test_df)
    probability = vector_to_array("probability")[1] if model else F.lit(0.5)
    predictions = test_df.select(
        "order_id", "is_low", probability.alias("low_probability")
    )
    store.publish(compute_roc_auc(predictions), model)
    return predictions


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve, with low-score orders as the positive class.

    Probabilities are rounded to four decimals, so the window processes at most 10,001 rows.
    """
    bins = predictions.groupBy(F.round("low_probability", 4).alias("level")).agg(
        F.count_if("is_low").alias("low"), F.count_if(~F.col("is_low")).alias("other")
    )
    negatives_below = F.sum("other").over(Window.orderBy("level")) - F.col("other") / 2
    return bins.withColumn("wins", F.col("low") * negatives_below).agg(
        (F.sum("low") + F.sum("other")).alias("test_rows"),
        ratio(ratio(F.sum("wins"), F.sum("low")), F.sum("other")).alias(
            "area_under_roc"
        ),
    )


def predict_low_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Predict the low-review probability of exported orders placed on or after ``test_from``."""
    store = ModelStore(spark, out_dir, "low_review")
    return predict_low_review_risk(from_exports(spark, data_dir), store, test_from)
