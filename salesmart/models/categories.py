"""Predict missing product categories so that those products' sales appear in category reports."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import CATEGORY, EXPORT_DATE, PRODUCTS
from salesmart.functions.parsing import to_number
from salesmart.models.store import ModelStore, fit
from salesmart.plans.silver import Silver, from_exports
from salesmart.sources.scratch import materialize

MEASUREMENTS = [
    name for name in PRODUCTS.columns if name not in ("product_id", CATEGORY)
]


def build_product_features(silver: Silver) -> DataFrame:
    """Log-transform weight, dimensions and listing counts; null if unparseable or non-positive."""
    log_features = {
        name: F.log(to_number(F.col(name).cast("string"))) for name in MEASUREMENTS
    }
    return silver.table("products").withColumns(log_features)


def predict_categories(silver: Silver, store: ModelStore, test_from: date) -> DataFrame:
    """Train on categorized products exported before ``test_from`` and predict for all others.

    Measurements within a category are roughly log-normal, so their logarithms fit the assumptions
    of Gaussian naive Bayes, which trains in one pass.
    """
    products = materialize(build_product_features(silver))
    is_training = F.isnotnull(CATEGORY) & (F.col(EXPORT_DATE) < test_from)
    train_df = products.filter(is_training)
    inference_df = products.filter(~is_training)
    model = fit(_build_classifier(train_df), train_df)

    inference_df = inference_df.withColumnRenamed(CATEGORY, "known_category")
    if model:
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category"
        )
        model.stages.append(label_decoder.setLabels(model.stages[0].labels))
        inference_df = model.transform(inference_df)
    else:
        inference_df = inference_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    predictions = inference_df.select(
        "product_id", "known_category", "predicted_category"
    )
    metrics = predictions.selectExpr(
        "count(known_category) AS test_rows",
        "avg(int(known_category = predicted_category)) AS accuracy",
    )
    store.publish(metrics, model)
    return predictions


def _build_classifier(train_df: DataFrame) -> Pipeline:
    """Build a naive Bayes pipeline that imputes nulls with the training mean, or 0 if undefined."""
    means = train_df.agg(*(F.avg(name).alias(name) for name in MEASUREMENTS)).first()
    impute_exprs = (
        f"coalesce({name}, {means[name] or 0.0}D) AS {name}_filled"
        for name in MEASUREMENTS
    )
    imputed_columns = [f"{name}_filled" for name in MEASUREMENTS]
    stages = [
        StringIndexer(inputCol=CATEGORY, outputCol="label"),
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=imputed_columns, outputCol="features"),
        NaiveBayes(modelType="gaussian"),
    ]
    return Pipeline(stages=stages)


def predict_missing_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict categories for the uncategorized and test-period products in an export directory."""
    store = ModelStore(spark, out_dir, "missing_category")
    return predict_categories(from_exports(spark, data_dir), store, test_from)
