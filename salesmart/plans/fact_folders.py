"""Merge-on-read for the fact table, whose corrections are stored alongside the base rows.

An incremental load never rewrites stored rows. It adds a ``purchase_month=`` folder for new sales
and a ``corrected_month=`` folder for new versions of existing ones. Readers take the latest version
of each key. A version marked ``removed`` is a tombstone that deletes the row from that month.
"""

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators.dedup import deduplicate_by_key
from salesmart.operators.joins import union_all
from salesmart.operators.key_filter import build_membership_filter
from salesmart.plans.star_schema import FACT_SALES
from salesmart.sources.tables import Table, partition_of

PURCHASE_MONTH = "purchase_month"
CORRECTED_MONTH = "corrected_month"
REVISION = "revision"
REMOVED = "removed"

_VERSIONED_SCHEMA = FACT_SALES.schema.add(REVISION, "integer").add(REMOVED, "boolean")


def is_correction(folder: str) -> bool:
    return f"/{CORRECTED_MONTH}=" in folder


def read_folders(
    fact_table: Table, folders: Collection[str], with_month: bool = False
) -> DataFrame:
    """Read the latest version of each row in ``folders``, optionally with its ``purchase_month``.

    The month is a literal in each scan, so filtering on it prunes the other scans from the plan.
    Correction keys are read eagerly so that unaffected rows can skip the shuffle.
    """

    def scan_folders(schema: StructType, folders: list[str]) -> DataFrame:
        if not with_month:
            return fact_table.scan(schema, folders)
        folders_by_month = (
            groupby(sorted(folders, key=partition_of), partition_of)
            if folders
            else [("", [])]
        )
        return union_all(
            fact_table.scan(schema, list(month_folders)).withColumn(
                PURCHASE_MONTH, F.lit(month)
            )
            for month, month_folders in folders_by_month
        )

    base_rows = scan_folders(
        FACT_SALES.schema, [folder for folder in folders if not is_correction(folder)]
    )
    if not (correction_folders := list(filter(is_correction, folders))):
        return base_rows
    keys = [FACT_SALES.key, PURCHASE_MONTH] if with_month else [FACT_SALES.key]
    corrections = scan_folders(_VERSIONED_SCHEMA, correction_folders).fillna(
        {REMOVED: False}
    )
    # A row that changes month has a tombstone and a live version in the same revision, so break
    # ties in favor of the live version.
    latest_corrections = deduplicate_by_key(
        corrections, keys, F.negative(REVISION), F.col(REMOVED).cast("int")
    )
    latest_corrections = latest_corrections.filter(~F.col(REMOVED)).drop(
        REVISION, REMOVED
    )
    maybe_corrected = build_membership_filter(
        fact_table.scan(_VERSIONED_SCHEMA, correction_folders), [FACT_SALES.key]
    )
    uncorrected = base_rows.filter(maybe_corrected).join(corrections, keys, "anti")
    return union_all(
        [latest_corrections, uncorrected, base_rows.filter(~maybe_corrected)]
    )


def read_tombstones(fact_table: Table, folders: Collection[str]) -> DataFrame:
    """Read the keys that ``folders`` delete from a month. A later version may restore a key."""
    corrections = fact_table.scan(
        _VERSIONED_SCHEMA, list(filter(is_correction, folders))
    )
    return corrections.filter(REMOVED).select(FACT_SALES.key)
