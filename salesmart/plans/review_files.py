"""Ingest and audit incoming review CSV files, which may have schema drift or malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.concurrency import run_concurrently
from salesmart.datasets import EXPORT_DATE, REVIEWS, Dataset
from salesmart.functions.columns import coalesce_zero
from salesmart.sources.bronze import INGESTION_DATE, Bronze
from salesmart.sources.csv_text import parse_header, split_records, with_line_feeds
from salesmart.sources.exports import read_export
from salesmart.sources.scratch import materialize, resolve_output_dir
from salesmart.sources.storage import join_uri
from salesmart.sources.tables import Table

REVIEW_FILES = Dataset("review_files", ("file_name", "content"))
REVIEW_RECORDS = Dataset("review_file_records", ("file_name", *REVIEWS.columns))
REQUIRED_COLUMNS = ("review_id", "order_id", "review_score")


def quarantine(bronze: Bronze) -> Table:
    """Return the quarantine table, which stores each rejected record's raw text and file name."""
    return Table(bronze.spark, join_uri(bronze.uri, "quarantine", REVIEW_RECORDS.name))


def ingest_review_files(files: DataFrame, bronze: Bronze) -> None:
    """Write the records in ``files`` to bronze, partitioned by each file's delivery date.

    A record with more fields than its header cannot be aligned and is quarantined. Partitions are
    fully overwritten, so ``files`` must contain every file for the dates it covers.
    """
    records = split_records(files, "content", REVIEWS.columns)
    records = materialize(
        records.withColumn("record", F.when(F.col("overfull"), F.col("record")))
    )
    accepted_df = records.filter("NOT overfull").select(*REVIEW_RECORDS.schema.names)
    rejected_df = records.filter("overfull").select("file_name", "record", EXPORT_DATE)
    run_concurrently(
        bronze.spark,
        lambda: bronze.write_days(REVIEW_RECORDS, accepted_df, EXPORT_DATE),
        lambda: quarantine(bronze).upsert(rejected_df, ["file_name"], replacing=files),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's size, accepted and rejected record counts, and schema drift."""
    header = F.col("header")
    expected_columns = F.lit(list(REVIEWS.columns))
    counts = (
        split_records(files.select("file_name", "content"), "content", [])
        .groupBy("file_name")
        .agg(F.count("*").alias("records"), F.count_if("overfull").alias("rejected"))
    )
    headers = files.select(
        "file_name",
        F.octet_length("content").cast("long").alias("byte_count"),
        F.transform(parse_header("content"), with_line_feeds).alias("header"),
    )
    return headers.join(counts, "file_name", "left").select(
        "file_name",
        "byte_count",
        coalesce_zero(F.col("records") - F.col("rejected")).alias("accepted_records"),
        coalesce_zero("rejected").alias("rejected_records"),
        F.array_join(F.sort_array(F.array_except(expected_columns, header)), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.sort_array(F.array_except(header, expected_columns)), ",").alias(
            "extra_columns"
        ),
        (F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)) == 0).alias(
            "schema_ok"
        ),
    )


def parse_review_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the pending review files and return their accepted records from bronze."""
    bronze = Bronze(spark, resolve_output_dir(spark, out_dir, "bronze"))
    ingest_review_files(read_export(spark, data_dir, REVIEW_FILES), bronze)
    return bronze.read(REVIEW_RECORDS).drop(INGESTION_DATE)


def review_file_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the pending review files, upserting by file name so reruns keep one row per file."""
    audit_table = Table(spark, resolve_output_dir(spark, out_dir, "review_file_audit"))
    audit_table.upsert(
        audit_files(read_export(spark, data_dir, REVIEW_FILES)), ["file_name"]
    )
    return audit_table.read()
