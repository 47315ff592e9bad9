"""Persisted star schema and its load operations.

Changes follow the write-audit-publish pattern: data is staged, validated against the table's
constraints and only then published, so an interrupted or failed write leaves the table unchanged.
Each table records its last load ID, which is the only state needed to resume a load.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.concurrency import map_concurrently, run_concurrently
from salesmart.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    filter_over_length_limits,
    find_violations,
    filter_within_length_limits,
)
from salesmart.operators.joins import skew_safe_join, union_all
from salesmart.operators.key_filter import build_membership_filter
from salesmart.operators.keys import generate_surrogate_keys
from salesmart.plans.dimensions import get_candidate_members
from salesmart.plans.fact_folders import (
    CORRECTED_MONTH,
    PURCHASE_MONTH,
    REMOVED,
    REVISION,
    is_correction,
    read_folders,
)
from salesmart.plans.facts import ITEM_COLUMNS, ORDER_MEASURES, build_order_headers
from salesmart.plans.silver import Silver
from salesmart.plans.star_schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACT_SALES,
    GOLD_TABLES,
    GoldTable,
)
from salesmart.sources.frames import create_local_df
from salesmart.sources.storage import join_uri
from salesmart.sources.tables import StagedVersion, Table, partition_of

log = logging.getLogger(__name__)

UNDATED_PARTITION = "undated"
LOAD_LOG_SCHEMA = "load_id string, table_name string, rows_written bigint"
DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, position int, required boolean, max_length int,"
    " row_count bigint"
)

Snapshot = dict[GoldTable, DataFrame]


def with_purchase_month(df: DataFrame) -> DataFrame:
    """Add the fact partition column derived from ``full_date``, e.g. ``2024-01`` or ``undated``."""
    month = F.substring(F.col("full_date").cast("string"), 1, 7)
    return df.withColumn(PURCHASE_MONTH, F.coalesce(month, F.lit(UNDATED_PARTITION)))


def keyed_sales(
    silver: Silver, items: DataFrame, dimension_dfs: Mapping[GoldTable, DataFrame]
) -> DataFrame:
    """Build fact rows from ``items``, looking up surrogate keys in ``dimension_dfs``.

    Unmatched IDs get a null key. Date and customer keys are resolved per order rather than per
    item, and each natural key is dropped right after its lookup to reduce shuffle size.
    """

    def with_surrogate_keys(df: DataFrame, *dimensions: GoldTable) -> DataFrame:
        for dimension in dimensions:
            keys = dimension_dfs[dimension].select(dimension.natural_key, dimension.key)
            df = skew_safe_join(df, keys, dimension.natural_key, "left").drop(
                dimension.natural_key
            )
        return df

    headers = with_purchase_month(build_order_headers(silver, *ORDER_MEASURES))
    return skew_safe_join(
        with_surrogate_keys(items, DIM_PRODUCT, DIM_SELLER),
        with_surrogate_keys(headers, DIM_DATE, DIM_CUSTOMER),
        "order_id",
    )


def quarantine_overlength_rows(
    quarantine: Table, gold: GoldTable, incoming: DataFrame
) -> None:
    """Quarantine rows exceeding the length limits of ``gold``, unless already quarantined."""
    if any(field.max_length for field in gold.fields):
        rejected = filter_over_length_limits(incoming, gold.fields)
        quarantine.append(
            rejected.subtract(quarantine.read()) if quarantine.exists() else rejected
        )


class Warehouse:
    """Manages the gold tables under ``uri``, their quarantine tables and the completed-load log."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)
        self.load_log = Table(spark, join_uri(uri, "load_log"))

    def table(self, gold: GoldTable) -> Table:
        return Table(self.spark, join_uri(self.uri, gold.name), gold.schema)

    def quarantine(self, gold: GoldTable) -> Table:
        """Return the quarantine table of overlength dimension members or, for the fact, orders."""
        return Table(self.spark, join_uri(self.uri, "quarantine", gold.name))

    def read(self, gold: GoldTable) -> DataFrame:
        return self.fact() if gold is FACT_SALES else self.table(gold).read()

    def fact(
        self, months: Collection[str] | None = None, with_month: bool = False
    ) -> DataFrame:
        """Read all or selected fact ``months`` (e.g. ``2024-01``), with corrections applied."""
        table = self.table(FACT_SALES)
        return read_folders(table, table.folders(months), with_month)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the five gold tables that is unaffected by later loads."""
        return {gold: self.read(gold) for gold in GOLD_TABLES}

    def last_key(self, gold: GoldTable) -> int:
        """Return the highest surrogate key assigned so far, without scanning the table."""
        return self.table(gold).current().notes.get("last_key", 0)

    def create(self) -> None:
        """Create missing tables with their constraints, leaving existing tables unchanged."""

        def create_table(gold: GoldTable) -> None:
            self.table(gold).create(constraints=_get_constraints(gold))

        map_concurrently(self.spark, create_table, GOLD_TABLES)

    def adopt(self, dimension: GoldTable, df: DataFrame) -> None:
        """Import a dimension from a legacy system, preserving its rows and surrogate keys.

        Existing facts may reference any of these rows, so constraint violations only log a warning.
        """
        table = self.table(dimension)
        if table.current().folders:
            raise ValueError(
                f"{dimension.name} already has members, whose keys must not change"
            )
        staged = table.stage(df.to(dimension.schema), last_key=F.max(dimension.key))
        try:
            enforce_constraints(dimension.name, table.preview(staged), dimension.fields)
        except ConstraintViolation as exc:
            log.warning("The inherited %s", exc)
        self._publish(dimension, staged)

    def describe(self) -> DataFrame:
        """Return one metadata row per stored gold table column, including the table's row count."""

        def describe_table(gold: GoldTable) -> list[tuple]:
            version = self.table(gold).current()
            row_count = self.read(gold).count()
            constraints = version.notes["constraints"]
            return [
                (
                    gold.name,
                    name,
                    position,
                    constraints[name]["required"],
                    constraints[name]["max_length"],
                    row_count,
                )
                for position, name in enumerate(version.schema.names, start=1)
            ]

        descriptions = map_concurrently(self.spark, describe_table, GOLD_TABLES)
        return create_local_df(
            self.spark,
            [row for rows in descriptions for row in rows],
            DESCRIPTION_SCHEMA,
        )

    def load(
        self, silver: Silver, load_id: str | None = None, append: bool = False
    ) -> dict[str, int]:
        """Load the four dimensions, then the fact, and return the number of rows written per table.

        By default, ``silver`` is a full snapshot that overwrites the fact table; with ``append``
        it is added to the existing rows. Loads are idempotent per ``load_id``: a rerun resumes an
        interrupted load and is a no-op after a completed one.
        """
        load_id = load_id or uuid.uuid4().hex

        def is_loaded(table: Table) -> bool:
            return table.current().notes.get("load_id") == load_id

        def load_dimension(dimension: GoldTable) -> None:
            if not is_loaded(self.table(dimension)):
                self.insert_members(
                    dimension, get_candidate_members(silver, dimension), load_id=load_id
                )

        map_concurrently(self.spark, load_dimension, DIMENSIONS)
        if not is_loaded(self.table(FACT_SALES)):
            self.load_fact(silver, append, load_id=load_id)
        rows_written = {
            gold.name: self.table(gold).current().notes["rows_written"]
            for gold in GOLD_TABLES
        }
        if not is_loaded(self.load_log):
            entries = [
                (load_id, name, row_count) for name, row_count in rows_written.items()
            ]
            self.load_log.append(
                create_local_df(self.spark, entries, LOAD_LOG_SCHEMA), load_id=load_id
            )
        return rows_written

    def insert_members(self, dimension: GoldTable, incoming: DataFrame, **notes) -> int:
        """Insert new dimension members and return the number inserted.

        Existing members keep their surrogate keys and attributes (SCD Type 0); only new rows are
        written. ``incoming`` must have one row per natural key and is aligned by column name.
        """
        incoming = incoming.select(*dimension.content)

        def stage_new_members() -> StagedVersion:
            existing = self.table(dimension).read_or_empty(dimension.schema)
            valid = filter_within_length_limits(incoming, dimension.fields)
            new_members = valid.join(existing, dimension.natural_key, "left_anti")
            key = generate_surrogate_keys(self.last_key(dimension)).alias(dimension.key)
            return self._stage(dimension, new_members.select(key, *dimension.content))

        staged, _ = run_concurrently(
            self.spark, stage_new_members, partial(self._reject, dimension, incoming)
        )
        self._publish(dimension, staged, keep=staged.base.folders, **notes)
        return staged.row_count

    def merge_members(self, dimension: GoldTable, incoming: DataFrame) -> DataFrame:
        """Upsert dimension members (SCD Type 1), preserving existing surrogate keys.

        Returns the merged dimension with the ``action`` taken: inserted, updated or unchanged.
        """
        incoming = incoming.select(*dimension.content)
        values = F.struct(*dimension.attributes)
        new_values = F.col("_incoming")
        changes = filter_within_length_limits(incoming, dimension.fields).select(
            dimension.natural_key, values.alias("_incoming")
        )
        existing = self.table(dimension).read_or_empty(dimension.schema)
        action = (
            F.when(F.isnull(dimension.key), "inserted")
            .when(new_values != values, "updated")
            .otherwise("unchanged")
        )
        merged = existing.join(changes, dimension.natural_key, "full").select(
            F.coalesce(
                dimension.key, generate_surrogate_keys(self.last_key(dimension))
            ).alias(dimension.key),
            dimension.natural_key,
            *(
                F.coalesce(new_values, values)[name].alias(name)
                for name in dimension.attributes
            ),
            action.alias("action"),
        )
        staged, _ = run_concurrently(
            self.spark,
            partial(self._stage, dimension, merged),
            partial(self._reject, dimension, incoming),
        )
        self._publish(dimension, staged)
        return self.table(dimension).preview(staged)

    def load_fact(self, silver: Silver, append: bool = False, **notes) -> int:
        """Overwrite or append to the fact from ``silver`` and return the number of rows written."""
        version = self.table(FACT_SALES).current()
        last_key = self.last_key(FACT_SALES) if append else 0
        sales = self.keyed_sales(silver, silver.table("order_items", *ITEM_COLUMNS))
        staged, _ = run_concurrently(
            self.spark,
            partial(self._stage_fact, sales, key=generate_surrogate_keys(last_key)),
            partial(self.reject_orders, silver),
        )
        retained_folders = version.folders if append else ()
        key_offsets = version.notes.get("loads_start_after", []) if append else []
        self._publish(
            FACT_SALES,
            staged,
            retained_folders,
            loads_start_after=[*key_offsets, last_key],
            **notes,
        )
        return staged.row_count

    def rebuild_fact(self, sales: DataFrame, increment: int) -> None:
        """Overwrite the fact with an increment's ``sales``, which already have surrogate keys."""
        staged = self._stage_fact(sales, key=F.col(FACT_SALES.key))
        self._publish(FACT_SALES, staged, increment=increment)

    def amend_fact(
        self, new_sales: DataFrame, corrected_sales: DataFrame, increment: int
    ) -> None:
        """Write only an increment's new rows and corrections, which may supersede existing rows."""
        staged, corrections = run_concurrently(
            self.spark,
            partial(self._stage_fact, new_sales, key=F.col(FACT_SALES.key)),
            partial(
                self._stage_versions, corrected_sales.withColumn(REMOVED, F.lit(False))
            ),
        )
        retained_folders = [*staged.base.folders, *corrections.folders]
        notes = {"increment": increment, "rows_corrected": corrections.row_count}
        self._publish(
            FACT_SALES,
            staged,
            retained_folders,
            corrections.metrics["last_key"],
            **notes,
        )

    def repair_fact(self, orders: DataFrame, sales: DataFrame, increment: int) -> None:
        """Replace the fact rows for ``orders`` with ``sales``, writing only the differences.

        Month partitions that become empty are dropped.
        """
        join_keys = [FACT_SALES.key, PURCHASE_MONTH]
        content = F.struct(*FACT_SALES.content)
        candidates = self.fact(with_month=True).filter(
            build_membership_filter(orders, ["order_id"])
        )
        existing = skew_safe_join(candidates, orders, "order_id", "semi")
        staged = self._stage_versions(
            existing.select(*join_keys, content.alias("held"))
            .join(sales.select(*join_keys, content.alias("due")), join_keys, "full")
            .filter("held IS DISTINCT FROM due")
            .select(*join_keys, "due.*", F.isnull("due").alias(REMOVED))
        )
        folders = [*staged.base.folders, *staged.folders]
        affected_months = set(map(partition_of, staged.folders))
        affected_folders = [
            folder for folder in folders if partition_of(folder) in affected_months
        ]
        remaining = read_folders(
            self.table(FACT_SALES), affected_folders, with_month=True
        ).select(PURCHASE_MONTH)
        empty_months = affected_months - {
            month for (month,) in remaining.distinct().collect()
        }
        retained_folders = [
            folder for folder in folders if partition_of(folder) not in empty_months
        ]
        self._publish(
            FACT_SALES,
            replace(staged, folders=()),
            retained_folders,
            increment=increment,
        )

    def compact(self) -> list[str]:
        """Compact each incrementally updated month into one folder and return those months.

        The data is unchanged, but reports read fewer files and have no corrections to apply.
        """
        version = self.table(FACT_SALES).current()
        folder_counts = Counter(map(partition_of, version.folders))
        months = {
            partition_of(folder) for folder in version.folders if is_correction(folder)
        }
        months |= {month for month, count in folder_counts.items() if count > 1}
        if months:
            staged = self._stage_fact(
                self.fact(months, with_month=True), F.col(FACT_SALES.key)
            )
            retained_folders = [
                folder
                for folder in version.folders
                if partition_of(folder) not in months
            ]
            self.table(FACT_SALES).publish(staged, retained_folders, **version.notes)
        return sorted(months)

    def last_increment(self) -> int | None:
        """Return the last increment number applied to the fact, or None after a snapshot load."""
        return self.table(FACT_SALES).current().notes.get("increment")

    def reject_orders(self, silver: Silver) -> None:
        """Quarantine orders whose items are excluded from the fact by an overlength order ID."""
        self._reject(FACT_SALES, silver.table("orders"))

    def keyed_sales(self, silver: Silver, items: DataFrame) -> DataFrame:
        """Apply :func:`keyed_sales` to ``items`` using the stored dimensions."""
        return keyed_sales(silver, items, {dim: self.read(dim) for dim in DIMENSIONS})

    def months(self) -> set[str]:
        """Return the fact table's non-empty month partitions."""
        return set(map(partition_of, self.table(FACT_SALES).current().folders))

    def sales(self, months: Collection[str] | None = None) -> DataFrame:
        """Join all or selected fact ``months`` (e.g. ``2024-01``) to the four dimensions."""
        sales = self.fact(months)
        # Seller and product strings repeat across rows and compress well in later shuffles.
        # Customer strings do not, so that dimension is joined last.
        for dimension in (DIM_SELLER, DIM_PRODUCT, DIM_DATE, DIM_CUSTOMER):
            sales = skew_safe_join(sales, self.read(dimension), dimension.key, "left")
        foreign_keys = [dimension.key for dimension in reversed(DIMENSIONS)]
        fact_columns = [
            name for name in FACT_SALES.schema.names if name not in foreign_keys
        ]
        return sales.select(
            *foreign_keys,
            *fact_columns,
            *(name for dim in DIMENSIONS for name in dim.content),
        )

    def fact_by_load(self) -> DataFrame:
        """Return the fact with the 1-based ``load_number`` of the load that appended each row."""
        key_offsets = (
            self.table(FACT_SALES).current().notes.get("loads_start_after", [0])
        )
        preceding_offsets = F.filter(
            F.lit(key_offsets), lambda offset: offset < F.col(FACT_SALES.key)
        )
        return self.read(FACT_SALES).withColumn(
            "load_number", F.size(preceding_offsets)
        )

    def create_views(self) -> None:
        """Register the five gold tables as temporary views under their table names.

        The fact view also exposes ``purchase_month``; filtering on it enables partition pruning.
        """
        self.fact(with_month=True).createOrReplaceTempView(FACT_SALES.name)
        for dimension in DIMENSIONS:
            self.read(dimension).createOrReplaceTempView(dimension.name)

    def audit(self) -> DataFrame:
        """Validate all stored rows against every constraint and return any violations."""
        return union_all(
            find_violations(self.read(gold), gold.fields, self._parents(gold)).select(
                F.lit(gold.name).alias("table_name"), "*"
            )
            for gold in GOLD_TABLES
        )

    def _reject(self, gold: GoldTable, incoming: DataFrame) -> None:
        quarantine_overlength_rows(self.quarantine(gold), gold, incoming)

    def _stage_versions(self, sales: DataFrame) -> StagedVersion:
        revision = F.lit(self.table(FACT_SALES).current().number + 1).alias(REVISION)
        month = F.col(PURCHASE_MONTH).alias(CORRECTED_MONTH)
        versions = sales.hint("rebalance", PURCHASE_MONTH)
        versions = versions.select(*FACT_SALES.schema.names, revision, REMOVED, month)
        return self._stage(FACT_SALES, versions, partition_by=CORRECTED_MONTH)

    def _stage_fact(self, sales: DataFrame, key: Column) -> StagedVersion:
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        df = sales.hint("rebalance", PURCHASE_MONTH).select(
            key.alias(FACT_SALES.key), *FACT_SALES.content, PURCHASE_MONTH
        )
        return self._stage(FACT_SALES, df, partition_by=PURCHASE_MONTH)

    def _stage(
        self, gold: GoldTable, df: DataFrame, partition_by: str | None = None
    ) -> StagedVersion:
        """Stage ``df`` and validate the written rows against the table's constraints."""
        table = self.table(gold)
        staged = table.stage(df, partition_by, last_key=F.max(gold.key))
        if staged.row_count:
            staged_df = table.preview(staged)
            if REMOVED in staged_df.columns:
                staged_df = staged_df.filter(~F.col(REMOVED))
            enforce_constraints(gold.name, staged_df, gold.fields, self._parents(gold))
        return staged

    def _publish(
        self,
        gold: GoldTable,
        staged: StagedVersion,
        keep: Collection[str] = (),
        max_retained_key: int | None = None,
        **notes,
    ) -> None:
        base_last_key = staged.base.notes.get("last_key", 0) if keep else 0
        self.table(gold).publish(
            staged,
            keep,
            constraints=_get_constraints(gold),
            last_key=max(
                staged.metrics["last_key"] or 0, max_retained_key or 0, base_last_key
            ),
            rows_written=staged.row_count,
            **notes,
        )

    def _parents(self, gold: GoldTable) -> dict[str, DataFrame]:
        parent_names = {field.points_to for field in gold.fields}
        return {
            parent.name: self.read(parent)
            for parent in DIMENSIONS
            if parent.name in parent_names
        }


def _get_constraints(gold: GoldTable) -> dict[str, dict]:
    return {
        field.name: {
            "required": field.required,
            "unique": field.unique,
            "max_length": field.max_length,
            "points_to": field.points_to,
        }
        for field in gold.fields
    }
