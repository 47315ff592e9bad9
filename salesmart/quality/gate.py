"""Bronze-to-silver quality gate that reconciles row counts and publishes only passing tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.concurrency import map_concurrently, run_concurrently
from salesmart.datasets import DATASETS, Dataset, RawTableReader
from salesmart.functions.columns import coalesce_zero
from salesmart.operators.dedup import find_duplicate_candidates, find_removed_rows
from salesmart.plans.cleaning import RULES, CleaningRules
from salesmart.plans.silver import DerivedSilver, StoredSilver
from salesmart.sources.exports import read_with_inferred_schema
from salesmart.sources.frames import create_local_df
from salesmart.sources.scratch import materialize, resolve_output_dir
from salesmart.sources.tables import Table

MISSING_KEY = "missing_key"
DUPLICATE = "duplicate"
GATE_REPORT_SCHEMA = (
    "table_name string, rows_in bigint, missing_key_rows bigint, duplicate_rows bigint,"
    " rows_out bigint, passed boolean"
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


class QualityGateError(ValueError):
    """Raised when cleaning drops more rows from a table than the threshold allows."""


def enforce_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the declared columns, ignoring extras. Raise on missing columns or type mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in dataset.schema
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{dataset.name}: {'; '.join(mismatches)}")
    return df.select(*dataset.schema.names)


def find_rejected_rows(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the raw rows dropped by cleaning, with their ``copies`` count and ``reason``."""
    reason = F.when(F.expr(rules.has_ids), DUPLICATE).otherwise(MISSING_KEY)
    duplicate_candidates = find_duplicate_candidates(
        rules.identified(raw), rules.identity
    )
    candidates = materialize(
        duplicate_candidates.unionByName(raw.filter(f"NOT ({rules.has_ids})"))
    )
    return find_removed_rows(candidates, rules.survivors(candidates)).withColumn(
        "reason", reason
    )


def quarantine(silver: StoredSilver, name: str) -> Table:
    """Return the table of rows that the last gated run rejected from silver table ``name``."""
    return silver.stored(f"quarantine/{name}")


def refresh_with_quality_gate(
    read_raw: RawTableReader,
    silver: StoredSilver,
    max_loss_ratio: Fraction = Fraction(5, 100),
) -> DataFrame:
    """Clean all tables and publish only those that pass the row count check.

    A table fails if it is empty or loses more than ``max_loss_ratio`` of its rows, in which case
    it keeps its previous version. All input schemas are validated before any write. The report
    covers both passing and failing tables and is stored alongside them as ``row_count_report``.
    """
    inputs = dict(
        zip(
            DATASETS,
            map_concurrently(
                silver.spark, lambda d: enforce_schema(read_raw(d), d), DATASETS
            ),
        )
    )
    cleaned = DerivedSilver(inputs.__getitem__, sift=True)
    rejection_metrics = {
        reason: coalesce_zero(F.sum(F.when(F.col("reason") == reason, F.col("copies"))))
        for reason in (MISSING_KEY, DUPLICATE)
    }

    def apply_gate(rules: CleaningRules) -> tuple:
        raw = inputs[rules.source]
        table = silver.stored(rules.name)
        quarantine_table = quarantine(silver, rules.name)
        rows_in, staged, rejected = run_concurrently(
            silver.spark,
            raw.count,
            lambda: table.stage(cleaned.table(rules.name)),
            lambda: quarantine_table.stage(
                find_rejected_rows(raw, rules), **rejection_metrics
            ),
        )
        quarantine_table.publish(rejected)
        passed = (
            staged.row_count > 0 and staged.row_count >= (1 - max_loss_ratio) * rows_in
        )
        if passed:
            table.publish(staged)
        missing_key_count = rejected.metrics[MISSING_KEY]
        duplicate_count = rejected.metrics[DUPLICATE]
        return (
            rules.source.name,
            rows_in,
            missing_key_count,
            duplicate_count,
            staged.row_count,
            passed,
        )

    report = silver.stored("row_count_report")
    report.replace(
        create_local_df(
            silver.spark,
            map_concurrently(silver.spark, apply_gate, RULES.values()),
            GATE_REPORT_SCHEMA,
        )
    )
    return report.read()


def require_passed(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` listing the failed tables in ``report``, if there are any."""
    if failed := sorted(report.filter("NOT passed").collect()):
        messages = (
            f"{row.table_name} kept {row.rows_out} of {row.rows_in} rows"
            for row in failed
        )
        raise QualityGateError("; ".join(messages))


def row_count_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the quality gate on an export folder and return the row count reconciliation report."""
    silver = StoredSilver(spark, resolve_output_dir(spark, out_dir, "silver"))
    return refresh_with_quality_gate(
        lambda dataset: read_with_inferred_schema(spark, data_dir, dataset.name), silver
    )
