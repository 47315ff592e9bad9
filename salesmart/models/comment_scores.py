"""Predict review scores from comment text, as an improvement on median imputation."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import COMMENT, EXPORT_DATE, REVIEWS
from salesmart.models.store import TEST_FROM, ModelStore, fit
from salesmart.plans import cleaning
from salesmart.sources.exports import read_export
from salesmart.sources.scratch import materialize

LOWEST, HIGHEST = 1.0, 5.0
# Match words in any script, and individual symbols such as emoji.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++|\p{So}"


def predict_review_scores(
    raw_reviews: DataFrame, store: ModelStore, test_from: date
) -> DataFrame:
    """Train on comments with valid scores exported before ``test_from`` and predict the rest.

    Uses ridge regression on the hashed tokens of the full comment, so no vocabulary is needed.
    A comment with only unseen tokens gets approximately the mean score.
    """
    score = F.col("review_score")
    known_score = F.when(score.between(LOWEST, HIGHEST), score).alias("known_score")
    commented_reviews = cleaning.REVIEWS.apply(raw_reviews).filter(F.isnotnull(COMMENT))
    reviews = materialize(
        commented_reviews.select("review_id", COMMENT, EXPORT_DATE, known_score)
    )
    is_train = F.isnotnull("known_score") & (F.col(EXPORT_DATE) < test_from)
    train_df = reviews.filter(is_train)
    scoring_df = reviews.filter(~is_train)

    stages = [
        RegexTokenizer(
            inputCol=COMMENT, outputCol="words", pattern=TOKEN_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=2**16, binary=True
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LinearRegression(labelCol="known_score", regParam=0.01, maxIter=20, tol=1e-4),
    ]
    model = fit(Pipeline(stages=stages), train_df)
    midpoint = F.lit((LOWEST + HIGHEST) / 2)
    scoring_df = (
        model.transform(scoring_df)
        if model
        else scoring_df.withColumn("prediction", midpoint)
    )
    clipped_score = F.least(F.greatest("prediction", F.lit(LOWEST)), F.lit(HIGHEST))
    predictions = scoring_df.select(
        "review_id", "known_score", clipped_score.alias("predicted_score")
    )

    median = train_df.agg(F.percentile_approx("known_score", 0.5)).scalar()
    metrics = predictions.withColumn("median", median).selectExpr(
        "count(known_score) AS test_rows",
        "sqrt(avg(pow(known_score - predicted_score, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(known_score - median, 2))) AS baseline_error",
    )
    store.publish(metrics, model)
    return predictions


def predict_missing_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Predict scores for the unscored and held-out commented reviews in an export directory."""
    store = ModelStore(spark, out_dir, "missing_score")
    return predict_review_scores(
        read_export(spark, data_dir, REVIEWS), store, test_from
    )
