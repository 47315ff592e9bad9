"""Read Parquet exports from a directory with one ``<table>.parquet`` file or folder per table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.datasets import Dataset, RawTableReader
from salesmart.sources.storage import join_uri


def export_uri(data_dir: str, table_name: str) -> str:
    return join_uri(data_dir, f"{table_name}.parquet")


def read_export(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """A dataset in its declared schema: extra columns are ignored and absent ones are null."""
    return spark.read.schema(dataset.schema).parquet(export_uri(data_dir, dataset.name))


def make_export_reader(spark: SparkSession, data_dir: str) -> RawTableReader:
    return partial(read_export, spark, data_dir)


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(export_uri(data_dir, table_name))
