"""Helpers for identifying rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import ColumnOrName
from salesmart.sources.scratch import materialize, materialize_narrow

BROADCAST_ROWS = 500_000


def digest(text: ColumnOrName) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def with_row_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique row id and materialize the result so task retries cannot change the ids."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if within ``BROADCAST_ROWS``."""
    keys = materialize_narrow(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
