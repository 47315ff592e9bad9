"""Streaming ingestion of exports into bronze and silver tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import EXPORT_DATE, ORDER_ITEMS, Dataset
from salesmart.operators.dedup import aggregate_duplicates
from salesmart.plans import cleaning
from salesmart.sources.bronze import INGESTION_DATE, Bronze, stamped
from salesmart.sources.tables import Table
from salesmart.streaming.runner import (
    FileStreamSource,
    append_once,
    run_available_now,
    run_foreach_batch,
    deduplicate_stream,
)


def stream_to_bronze(
    inbox: FileStreamSource, dataset: Dataset, bronze: Bronze, checkpoint: str
) -> None:
    """Append new rows to bronze unchanged, partitioned by their export date.

    Spark's file sink keeps a commit log in the table directory to guarantee exactly-once writes.
    """
    stream_df = stamped(inbox.stream(bronze.spark, dataset), F.col(EXPORT_DATE))
    writer = stream_df.writeStream.format("parquet").partitionBy(INGESTION_DATE)
    run_available_now(
        bronze.spark, writer.option("path", bronze.table_uri(dataset)), checkpoint
    )


def summarize_bronze_items(bronze: Bronze) -> DataFrame:
    """Count total item rows, distinct rows and distinct orders per ingestion date."""
    group_columns = [INGESTION_DATE, *ORDER_ITEMS.columns]
    row_counts = aggregate_duplicates(
        bronze.read(ORDER_ITEMS), group_columns, F.count("*").alias("count")
    )
    return row_counts.groupBy(INGESTION_DATE).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("order_id").alias("orders"),
    )


def unseen_items(raw_items: DataFrame) -> DataFrame:
    """Clean and deduplicate a stream of order items.

    State is keyed by the whole row, so large orders or sellers do not cause partition skew.
    """
    rules = cleaning.ORDER_ITEMS
    return rules.typed(
        deduplicate_stream(rules.identified(raw_items).drop(EXPORT_DATE))
    )


def clean_items(inbox: FileStreamSource, items: Table, checkpoint: str) -> None:
    """Append new items to a silver table, dropping duplicates however late they arrive."""
    new_items = unseen_items(inbox.stream(items.spark, ORDER_ITEMS))
    run_foreach_batch(new_items, partial(append_once, items), checkpoint)
