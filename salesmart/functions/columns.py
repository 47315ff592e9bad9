"""Helpers for code that accepts a column or a column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0 or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def count_nulls(columns: list[str]) -> Column:
    """Return an aggregate that counts the nulls across all the given columns."""
    return F.expr(" + ".join(f"count_if(`{name}` IS NULL)" for name in columns))


def safe_log1p(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)``, treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))
