"""Storage for trained models and their evaluation metrics."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from salesmart.concurrency import run_concurrently
from salesmart.sources.scratch import resolve_output_dir
from salesmart.sources.storage import Storage, join_uri
from salesmart.sources.tables import Table, save

log = logging.getLogger(__name__)

# Default train/test split: train on data before this date and test on the rest.
TEST_FROM = date(2024, 6, 1)


def fit(pipeline: Pipeline, train_df: DataFrame) -> PipelineModel | None:
    """Fit the pipeline, or return None if the training set is empty."""
    return None if train_df.isEmpty() else pipeline.fit(train_df)


class ModelStore:
    """Publishes a model together with its metrics under ``name`` in a job's output directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None, name: str):
        self.spark = spark
        self.name = name
        self.uri = resolve_output_dir(spark, out_dir, name)
        self._quality = Table(spark, join_uri(self.uri, "quality"))

    def publish(self, quality: DataFrame, model: PipelineModel | None = None) -> None:
        """Publish the model with ``quality``, one row of holdout metrics, and log the metrics."""
        staged_metrics, model_dir = run_concurrently(
            self.spark,
            lambda: self._quality.stage(quality),
            lambda: model and self._write(model),
        )
        self._quality.publish(staged_metrics, model=model_dir)
        if log.isEnabledFor(logging.INFO):
            log.info("Quality of %s: %s", self.name, self.quality())

    def stored_copy(self, model: PipelineModel) -> PipelineModel:
        """Save and reload the model without publishing it."""
        return PipelineModel.load(join_uri(self.uri, self._write(model)))

    def save_table(self, df: DataFrame, name: str) -> DataFrame:
        return save(df, self.uri, name)

    def table(self, name: str) -> DataFrame:
        return Table(self.spark, join_uri(self.uri, name)).read()

    def quality(self) -> dict[str, float | None]:
        return self._quality.read().first().asDict()

    def model(self) -> PipelineModel | None:
        """Load the currently published model for inference, or return None if there is none."""
        model_dir = self._quality.current().notes.get("model")
        return PipelineModel.load(join_uri(self.uri, model_dir)) if model_dir else None

    def _write(self, model: PipelineModel) -> str:
        model_dir = f"models/{model.uid}"
        if not Storage(self.spark, self.uri).exists(join_uri(self.uri, model_dir)):
            model.save(join_uri(self.uri, model_dir))
        return model_dir
