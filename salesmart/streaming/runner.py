"""Shared streaming utilities: the file source, deduplication and idempotent writes.

Exports arrive every few days, so jobs process the available files and stop rather than idle.
A job restarted with the same checkpoint resumes where it left off.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.datasets import Dataset
from salesmart.functions import money
from salesmart.operators.dedup import aggregate_duplicates
from salesmart.sources.scratch import materialize
from salesmart.sources.storage import COMPRESSION
from salesmart.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], None]

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Duplicates can arrive arbitrarily late, so state never expires and must be stored on disk.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads Parquet export files from a directory, oldest first.

    By default a batch includes all new files, so exports are never split. Jobs that select the
    first version per key rely on this; set ``files_per_batch`` for them only if exports stay intact.
    """

    uri: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        reader = spark.readStream.schema(dataset.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(str(self.uri))


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. All rows in a batch share its timestamp, which is stable
    across replays, so a row is new exactly when its minimum and maximum timestamps are equal.

    No watermark is set because it would evict old state and drop late data.
    """
    timestamped_df = rows.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        aggregate_duplicates(timestamped_df, rows.columns, is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process all available data, then stop.

    Uses RocksDB for state unless the session already configures a state store provider.
    """
    conf_overrides = (
        {} if spark.conf.get(_STATE_PROVIDER, None) else _ROCKSDB_STATE_CONF
    )
    conf_overrides = {
        name: value
        for name, value in conf_overrides.items()
        if not spark.conf.get(name, None)
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        writer = writer.option("checkpointLocation", str(checkpoint)).trigger(
            availableNow=True
        )
        writer.start().awaitTermination()
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)


def run_foreach_batch(rows: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
    """Call ``handler`` with each micro-batch's new or updated rows and its batch id."""
    run_available_now(
        rows.sparkSession,
        rows.writeStream.outputMode("update").foreachBatch(handler),
        checkpoint,
    )


def run_foreach_materialized_batch(
    rows: DataFrame, handler: BatchHandler, checkpoint: str
) -> None:
    """Like :func:`run_foreach_batch`, for handlers that join a batch or read it more than once.

    Spark disables adaptive query execution for stateful streams, so skewed partitions are not
    split. Each batch is therefore materialized and read back in the caller's session.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        handler(materialize(batch_df, rows.sparkSession, COMPRESSION), batch_id)

    run_foreach_batch(rows, materialize_and_process, checkpoint)


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed, as Spark may replay it after a failure."""
    last_batch_id = table.current().notes.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise ValueError(
            f"{table.uri} is ahead of the stream's checkpoint; they belong together"
        )
    return last_batch_id == batch_id


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch to the table idempotently, skipping the write if already committed."""
    if is_batch_committed(table, batch_id):
        _consume_batch(rows)
    else:
        table.append(rows, batch_id=batch_id)


def merge_batch_totals(
    totals_table: Table, batch_df: DataFrame, key: str, batch_id: int
) -> None:
    """Add a batch's amounts to the running totals per ``key``, unless already committed."""
    if is_batch_committed(totals_table, batch_id):
        _consume_batch(batch_df)
    else:
        combined_df = batch_df.unionByName(totals_table.read_or_empty(batch_df.schema))
        sum_exprs = [
            (money.exact_sum if dtype == "double" else F.sum)(name).alias(name)
            for name, dtype in combined_df.drop(key).dtypes
        ]
        totals_table.replace(
            combined_df.groupBy(key).agg(*sum_exprs), batch_id=batch_id
        )


def _consume_batch(batch_df: DataFrame) -> None:
    """Write to the noop sink, since Spark only commits state for fully consumed batches."""
    batch_df.write.format("noop").mode("append").save()
