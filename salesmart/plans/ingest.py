"""Ingest CSV datasets into the bronze layer and record audit metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.concurrency import map_concurrently
from salesmart.datasets import EXPORT_DATE, Dataset
from salesmart.functions.columns import coalesce_zero
from salesmart.operators.joins import union_all
from salesmart.sources.bronze import INGESTION_DATE, STAMP, Bronze
from salesmart.sources.csv_files import MALFORMED_RECORD_COLUMN, read_csv
from salesmart.sources.frames import create_local_df
from salesmart.sources.storage import Storage, join_uri
from salesmart.sources.tables import Table

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "table_name string, ingestion_date date, rows_read bigint, bytes_written bigint,"
    " malformed_rows bigint"
)


@dataclass(frozen=True)
class CsvSource:
    """The CSV location of a dataset. Set ``multiline`` if fields may contain line breaks."""

    dataset: Dataset
    uri: str
    multiline: bool = True


def get_audit_table(bronze: Bronze) -> Table:
    """Return the ingestion audit table, which has one row per table and ingestion date."""
    return Table(bronze.spark, join_uri(bronze.uri, "ingest_audit"))


def ingest(sources: Sequence[CsvSource], bronze: Bronze, run_date: date) -> DataFrame:
    """Write all records of each source to its ``run_date`` partition and return the audit rows.

    A source whose file is missing is skipped with a warning, so one late file does not block the
    others. Rerunning for the same date overwrites that partition and its audit rows.
    A missing export date defaults to ``run_date``.

    Columns outside the declared schema are kept. A record with too many or too few fields is
    written with its raw text in ``_malformed_record``, and is counted in the audit.
    """
    spark = bronze.spark

    def ingest_source(source: CsvSource) -> tuple | None:
        dataset = source.dataset
        if not Storage(spark, source.uri).exists(source.uri):
            log.warning(
                "Skipping %s: nothing was delivered at %s", dataset.name, source.uri
            )
            return None
        records = read_csv(
            spark, source.uri, dataset, source.multiline, (INGESTION_DATE, STAMP)
        )
        if dataset.dated:
            records = records.withColumn(
                EXPORT_DATE, F.coalesce(EXPORT_DATE, F.lit(run_date))
            )
        observation = Observation()
        records = records.observe(
            observation, F.count(MALFORMED_RECORD_COLUMN).alias("malformed")
        )
        row_count = bronze.write_day(dataset, records, run_date)
        size_bytes = bronze.size(dataset, run_date)
        log.info("Ingested %s: %d rows, %d bytes", dataset.name, row_count, size_bytes)
        if malformed_count := observation.get["malformed"]:
            log.warning(
                "%d records of %s do not match its header",
                malformed_count,
                dataset.name,
            )
        return dataset.name, run_date, row_count, size_bytes, malformed_count

    audit_df = create_local_df(
        spark,
        filter(None, map_concurrently(spark, ingest_source, sources)),
        AUDIT_SCHEMA,
    )
    get_audit_table(bronze).upsert(audit_df, ["table_name", INGESTION_DATE])
    return audit_df


def profile_bronze_partition(
    bronze: Bronze, datasets: Sequence[Dataset], ingestion_date: date
) -> DataFrame:
    """Count rows, nulls and code points per string column of a partition, in one scan per table.

    Reconcile these metrics with the source system's to detect lost records or corrupted text.
    """

    def profile_dataset(dataset: Dataset) -> DataFrame:
        column_metrics = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(ingestion_date).alias(INGESTION_DATE),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(name)).alias("null_count"),
                coalesce_zero(F.sum(F.length(name))).alias("char_count"),
            )
            for name in dataset.columns
        ]
        metrics_df = bronze.read(dataset, [ingestion_date]).agg(
            F.array(*column_metrics).alias("columns")
        )
        return metrics_df.select(
            F.lit(dataset.name).alias("table_name"), F.inline("columns")
        )

    return union_all(map(profile_dataset, datasets))
