"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and appending
exposes partial writes to readers. Instead, each change is written to a new directory and committed
with a small manifest that lists the table's data directories::

    <table>/data/<random name>/part-*.parquet
    <table>/versions/0000000007.json

An interrupted write leaves an orphaned directory that readers never see. A table supports one
writer at a time. Nothing is deleted; :meth:`Table.unused_folders` lists what can be cleaned up.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.sources.frames import create_empty_df
from salesmart.sources.scratch import resolve_output_dir
from salesmart.sources.storage import COMPRESSION, Storage, join_uri


class TableNotFoundError(FileNotFoundError):
    """Raised when a required table has no committed version."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds metadata committed atomically with the data."""

    number: int = 0
    schema: StructType | None = None
    folders: tuple[str, ...] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedVersion:
    """Written but uncommitted data, along with the version it is based on."""

    base: TableVersion
    schema: StructType
    folders: tuple[str, ...]
    metrics: Mapping[str, Any]

    @property
    def row_count(self) -> int:
        return self.metrics["row_count"]


class Table:
    """A versioned table at ``uri``. Uses the latest commit's schema unless ``schema`` is given."""

    def __init__(self, spark: SparkSession, uri: str, schema: StructType | None = None):
        self.spark = spark
        self.uri = str(uri)
        self._schema = schema
        self._storage = Storage(spark, uri)

    def current(self) -> TableVersion:
        """Return the latest version, or version 0 if the table does not exist."""
        manifest_uri = self._storage.last_match(
            join_uri(self.uri, "versions", "*.json")
        )
        if not manifest_uri:
            return TableVersion()
        manifest = json.loads(self._storage.read_text(manifest_uri))
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(
            manifest["number"], schema, tuple(manifest["folders"]), manifest["notes"]
        )

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        version = self._existing()
        return self.scan(version.schema, version.folders)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current version's data directories, optionally filtered by partition value."""
        folders = self._existing().folders
        return [
            folder
            for folder in folders
            if partitions is None or partition_of(folder) in partitions
        ]

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def create(self, **notes) -> None:
        """Create an empty table with the configured schema if it does not exist."""
        if not self.exists():
            self.publish(StagedVersion(TableVersion(), self._schema, (), {}), **notes)

    def replace(self, rows: DataFrame, **notes) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        staged = self.stage(rows)
        self.publish(staged, **notes)
        return staged.row_count

    def append(self, rows: DataFrame, **notes) -> int:
        """Append ``rows`` without rewriting existing data and return the number of rows written."""
        staged = self.stage(rows)
        self.publish(staged, keep=staged.base.folders, **notes)
        return staged.row_count

    def upsert(
        self, rows: DataFrame, keys: list[str], replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` on ``keys``. If given, ``replacing`` supplies the keys to delete instead.

        This rewrites the whole table, which is acceptable for audit and quarantine tables.
        """
        if self.exists():
            keys_to_delete = (rows if replacing is None else replacing).select(*keys)
            retained_df = self.read().join(keys_to_delete, keys, "left_anti")
            rows = rows.unionByName(retained_df, allowMissingColumns=True)
        self.replace(rows)

    def stage(
        self, rows: DataFrame, partition_by: str | None = None, **metrics: Column
    ) -> StagedVersion:
        """Write rows without committing, collecting the row count and ``metrics`` in the same pass."""
        base_version = self.current()
        folder = f"data/{uuid.uuid4().hex}"
        target_uri = join_uri(self.uri, folder)
        observation = Observation()
        aggregates = {"row_count": F.count("*"), **metrics}
        observed_df = rows.observe(
            observation, *(c.alias(name) for name, c in aggregates.items())
        )
        observed_df.write.parquet(
            target_uri, partitionBy=partition_by, compression=COMPRESSION
        )
        metric_values = observation.get
        if partition_by:
            folders = tuple(
                f"{folder}/{name}" for name in self._storage.folders(target_uri)
            )
            return StagedVersion(
                base_version, rows.drop(partition_by).schema, folders, metric_values
            )
        return StagedVersion(
            base_version,
            rows.schema,
            (folder,) if metric_values["row_count"] else (),
            metric_values,
        )

    def preview(self, staged: StagedVersion) -> DataFrame:
        """Read staged data so it can be validated before it is committed."""
        return self.scan(staged.schema, staged.folders)

    def publish(
        self, staged: StagedVersion, keep: Collection[str] = (), **notes
    ) -> None:
        """Commit a version with the staged data, the directories in ``keep`` and new ``notes``.

        Raises ``FileExistsError`` if another version was committed since the data was staged.
        """
        version_number = staged.base.number + 1
        manifest = {
            "number": version_number,
            "schema": (self._schema or staged.schema).jsonValue(),
            "folders": [*keep, *staged.folders],
            "notes": notes,
        }
        uri = join_uri(self.uri, "versions", f"{version_number:010d}.json")
        self._storage.create_text(uri, json.dumps(manifest))

    def unused_folders(self) -> list[str]:
        """List data directories outside the current version, from old versions or failed writes."""
        referenced_dirs = {folder.split("/")[1] for folder in self.current().folders}
        data_uri = join_uri(self.uri, "data")
        return [
            join_uri(data_uri, name)
            for name in self._storage.folders(data_uri)
            if name not in referenced_dirs
        ]

    def scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(join_uri(self.uri, f) for f in folders)
        )

    def _existing(self) -> TableVersion:
        version = self.current()
        if not version.number:
            raise TableNotFoundError(f"There is no table at {self.uri}")
        return version


def partition_of(folder: str) -> str:
    """Extract the partition value from a path such as ``data/3f9c/purchase_month=2024-01-01``."""
    return folder.partition("=")[2]


def save(rows: DataFrame, out_dir: str | None, table_name: str) -> DataFrame:
    """Overwrite ``table_name`` in the job's output directory and read it back."""
    table = Table(
        rows.sparkSession, resolve_output_dir(rows.sparkSession, out_dir, table_name)
    )
    table.replace(rows)
    return table.read()
