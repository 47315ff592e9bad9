"""The end-to-end pipeline from CSV files to the star schema, in independently runnable stages."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import DATASETS
from salesmart.functions import money
from salesmart.operators.joins import union_all
from salesmart.plans.cleaning import RULES
from salesmart.plans.ingest import CsvSource, ingest
from salesmart.plans.lake import Lake
from salesmart.plans.silver import refresh
from salesmart.plans.star_schema import GOLD_TABLES
from salesmart.quality.gate import refresh_with_quality_gate, require_passed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobConfig:
    """Job sources and output locations. Every location is a URI that all executors can reach.

    With ``append_fact``, each run appends its full snapshot to the fact table instead of
    overwriting it. With ``allowed_loss``, such as 0.05, a table that loses a larger fraction of its
    rows during cleaning is not published and the job stops before the gold stage.
    """

    sources: Sequence[CsvSource]
    run_date: date
    bronze_uri: str
    silver_uri: str
    gold_uri: str
    append_fact: bool = False
    allowed_loss: float | None = None
    retries: int = 1

    def lake(self, spark: SparkSession) -> Lake:
        return Lake.at(spark, self.bronze_uri, self.silver_uri, self.gold_uri)


def _setup(lake: Lake, _job: JobConfig) -> dict[str, int]:
    lake.warehouse.create()
    return {}


def _ingest(lake: Lake, job: JobConfig) -> dict[str, int]:
    return _collect_metric_by_table(
        ingest(job.sources, lake.bronze, job.run_date), "rows_read"
    )


def _clean(lake: Lake, job: JobConfig) -> dict[str, int]:
    if job.allowed_loss is None:
        return _collect_metric_by_table(
            refresh(lake.bronze, lake.silver), "rows_written"
        )
    report = refresh_with_quality_gate(
        lake.bronze.latest, lake.silver, Fraction(str(job.allowed_loss))
    )
    require_passed(report)
    output_counts = _collect_metric_by_table(report, "rows_out")
    return {name: output_counts[rules.source.name] for name, rules in RULES.items()}


def _load(lake: Lake, job: JobConfig) -> dict[str, int]:
    return lake.warehouse.load(lake.silver, lake.silver.content_id(), job.append_fact)


def _collect_metric_by_table(report: DataFrame, metric: str) -> dict[str, int]:
    return dict(report.select("table_name", metric).collect())


STAGES: dict[str, Callable[[Lake, JobConfig], dict[str, int]]] = {
    "setup": _setup,
    "bronze": _ingest,
    "silver": _clean,
    "gold": _load,
}


def run(
    spark: SparkSession, job: JobConfig, stages: Collection[str] = tuple(STAGES)
) -> dict[str, dict[str, int]]:
    """Run the selected stages in order and return the written row counts by stage and table.

    Each stage is idempotent and reads only the persisted output of earlier stages. A failed stage
    is retried up to ``job.retries`` times; after that, its error is raised and no later stage runs.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
        )
    return {
        name: _run_stage(job.lake(spark), job, name)
        for name in STAGES
        if name in stages
    }


def _run_stage(lake: Lake, job: JobConfig, name: str) -> dict[str, int]:
    for _ in range(job.retries):
        try:
            return STAGES[name](lake, job)
        except Exception:
            log.exception("Stage %s failed and will be tried again", name)
    return STAGES[name](lake, job)


def summarize_tables(lake: Lake) -> DataFrame:
    """Return the row count of each table in each layer, using the latest partition for bronze.

    Price totals are included to reconcile the silver order items with the gold fact table.
    """
    ingested_datasets = filter(lake.bronze.has, DATASETS)
    tables = [
        *(
            ("bronze", dataset.name, lake.bronze.latest(dataset))
            for dataset in ingested_datasets
        ),
        *(("silver", name, lake.silver.table(name)) for name in RULES),
        *(("gold", gold.name, lake.warehouse.read(gold)) for gold in GOLD_TABLES),
    ]

    def summarize_table(layer: str, name: str, df: DataFrame) -> DataFrame:
        has_price = ("price", "double") in df.dtypes
        price_total = money.total_or_zero("price") if has_price else F.lit(None)
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            price_total.cast("double").alias("price_total"),
        )

    return union_all(summarize_table(*table) for table in tables)
