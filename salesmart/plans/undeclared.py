"""CSV datasets without a declared schema, whose headers may change from file to file."""

import zlib
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import EXPORT_DATE, Dataset
from salesmart.plans.ingest import AUDIT_SCHEMA, get_audit_table
from salesmart.sources.bronze import INGESTION_DATE, STAMP, Bronze
from salesmart.sources.csv_text import (
    parse_aligned_records,
    parse_header,
    deduplicate_column_names,
)
from salesmart.sources.frames import create_local_df
from salesmart.sources.scratch import materialize
from salesmart.sources.storage import join_uri
from salesmart.sources.tables import Table

FILE_NAME_COLUMN = "_file_name"

_FILES = Dataset("files", ("file_name", "content"))


class InferredDataset:
    """The bronze table ``name``, with one string column per distinct name across all CSV headers.

    Columns are matched by exact name, regardless of position. Duplicates within a header become
    ``name.1``, ``name.2`` and so on. To avoid ambiguity in Spark, a name gets a checksum suffix if
    it is empty, collides with a metadata column or differs from another only in case.
    """

    def __init__(self, bronze: Bronze, name: str):
        self.spark = bronze.spark
        self.bronze = bronze
        self.name = name
        self.quarantine = Table(self.spark, join_uri(bronze.uri, "quarantine", name))
        self._table = Dataset(name, (), dated=False)

    def ingest(self, uri: str, run_date: date) -> DataFrame:
        """Ingest ``uri`` via :func:`read_delivered_files` and return one audit row per date.

        Only the partitions for those dates are overwritten, each in full. Values are kept verbatim,
        but empty fields, null markers and missing trailing fields become null. A record with more
        fields than its header cannot be aligned and is quarantined.
        """
        files = read_delivered_files(self.spark, uri, run_date)
        header = deduplicate_column_names(parse_header("content"))
        # Safe to collect: the result is bounded by the number of distinct columns and dates.
        column_names, days = (
            files.select(EXPORT_DATE, F.explode_outer(header).alias("name"))
            .agg(
                *(
                    F.sort_array(F.collect_set(column))
                    for column in ("name", EXPORT_DATE)
                )
            )
            .first()
        )
        records = parse_aligned_records(files, "content", header, column_names)
        records = materialize(
            records.withColumn("record", F.expr("if(overfull, record, NULL)"))
        )
        record_counts = records.groupBy(EXPORT_DATE, "overfull").count().collect()
        accepted_counts = {
            day: count
            for day, has_extra_fields, count in record_counts
            if not has_extra_fields
        }
        rejected_counts = {
            day: count
            for day, has_extra_fields, count in record_counts
            if has_extra_fields
        }

        positional_columns = (f"_{i}" for i in range(len(column_names)))
        accepted_df = records.filter("NOT overfull").select(
            *positional_columns, "file_name", EXPORT_DATE
        )
        accepted_df = accepted_df.toDF(
            *_sanitize_column_names(column_names, self.columns()),
            FILE_NAME_COLUMN,
            INGESTION_DATE,
        )
        self.bronze.write_days(self._table, accepted_df, INGESTION_DATE)
        for empty_day in set(days) - set(accepted_counts):
            self.bronze.write_day(self._table, accepted_df.limit(0), empty_day)

        def build_audit_row(day: date) -> tuple:
            rows_read = accepted_counts.get(day, 0) + rejected_counts.get(day, 0)
            return (
                self.name,
                day,
                rows_read,
                self.bronze.size(self._table, day),
                rejected_counts.get(day, 0),
            )

        audit_df = create_local_df(self.spark, map(build_audit_row, days), AUDIT_SCHEMA)
        rejected_df = records.filter("overfull").withColumnRenamed(
            EXPORT_DATE, INGESTION_DATE
        )
        rejected_df = rejected_df.select("file_name", "record", INGESTION_DATE)
        self.quarantine.upsert(rejected_df, [INGESTION_DATE], replacing=audit_df)
        get_audit_table(self.bronze).upsert(audit_df, ["table_name", INGESTION_DATE])
        return audit_df

    def columns(self) -> list[str]:
        """Return the source column names across all stored partitions."""
        return [
            name
            for name in self.bronze.stored_columns(self._table)
            if name != FILE_NAME_COLUMN
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read ``_file_name``, source columns and ``ingestion_date`` for ``days`` (default all)."""
        dataset = Dataset(self.name, (FILE_NAME_COLUMN, *self.columns()), dated=False)
        return self.bronze.read(dataset, days)

    def value_counts(self) -> DataFrame:
        """Count occurrences of each value, including null, per file, column and ingestion date."""
        df = self.read()
        column_names = df.columns[1:-1]
        positional_columns = [f"_{i}" for i in range(len(column_names))]
        values_by_column = F.map_from_arrays(
            F.lit(column_names), F.array(*positional_columns)
        ).cast("map<string, string>")
        return (
            df.toDF("file_name", *positional_columns, INGESTION_DATE)
            .select(
                "*", F.explode(values_by_column).alias("column_name", "field_value")
            )
            .groupBy("file_name", "column_name", "field_value", INGESTION_DATE)
            .agg(F.count("*").alias("row_count"))
        )


def read_delivered_files(spark: SparkSession, uri: str, run_date: date) -> DataFrame:
    """Return ``(file_name, content, export_date)`` for files delivered on or before ``run_date``.

    ``uri`` is either a CSV file or directory, treated as delivered on ``run_date``, or a
    ``.parquet`` table that already has these columns. Each file must fit into a task's memory.
    """
    if uri.rstrip("/").endswith(".parquet"):
        return (
            spark.read.schema(_FILES.schema)
            .parquet(uri)
            .filter(F.col(EXPORT_DATE) <= run_date)
        )
    # The file name is URI-encoded. Escape plus signs so url_decode does not turn them into spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    files = spark.read.text(uri, wholetext=True, recursiveFileLookup=True)
    return files.select(file_name, "value", F.lit(run_date)).toDF(*_FILES.schema.names)


def _sanitize_column_names(
    names: Sequence[str], existing_columns: Collection[str]
) -> list[str]:
    """Return collision-free Parquet column names, preserving those in ``existing_columns``."""
    reserved_names = {
        "",
        FILE_NAME_COLUMN,
        STAMP,
        INGESTION_DATE,
        *map(str.lower, existing_columns),
    }
    columns = []
    for name in names:
        suffixed_name = f"{name}_{zlib.crc32(name.encode()):08x}"
        needs_suffix = name not in existing_columns and (
            name.lower() in reserved_names or suffixed_name in existing_columns
        )
        columns.append(suffixed_name if needs_suffix else name)
        reserved_names.add(columns[-1].lower())
    return columns
