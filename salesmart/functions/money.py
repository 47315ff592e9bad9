"""Monetary amounts are stored and reported as doubles, but summed as decimals.

A sum of doubles depends on row order, which is nondeterministic, and drifts by whole cents over
billions of rows. Decimal sums are exact to ten places. A subtotal of up to 15 digits round-trips
through a double, so sums can be aggregated in stages. Amounts that overflow the decimal type are
summed separately as doubles, so they are included in the total without failing the report.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from salesmart.functions.columns import ColumnOrName, as_column, coalesce_zero

_DECIMAL_TYPE = "decimal(26,10)"
_DECIMAL_LIMIT = 1e16
# The widest count type whose product with a decimal amount keeps a scale of 10.
_COUNT_TYPE = "decimal(11,0)"


def split(amount: ColumnOrName) -> tuple[Column, Column]:
    """Split an amount into decimal and overflow (double) parts to sum separately. One is zero."""
    amount = as_column(amount)
    is_overflow = F.abs(amount) >= _DECIMAL_LIMIT
    exact = F.when(is_overflow, 0.0).otherwise(amount).cast(_DECIMAL_TYPE)
    return exact, F.when(is_overflow, amount).otherwise(0.0)


def exact_sum(
    amount: ColumnOrName,
    times: ColumnOrName | None = None,
    over: WindowSpec | None = None,
) -> Column:
    """Return the unrounded aggregate or window sum, optionally weighted by the count ``times``."""
    parts = split(amount)
    if times is not None:
        parts = [part * as_column(times).cast(_COUNT_TYPE) for part in parts]
    exact, overflow = (
        F.sum(part).over(over) if over else F.sum(part) for part in parts
    )
    return exact.cast("double") + overflow


def add(amount: ColumnOrName, other: ColumnOrName) -> Column:
    """Add two amounts without rounding."""
    exact, overflow = (left + right for left, right in zip(split(amount), split(other)))
    return exact.cast("double") + overflow


def plain_total(amount: ColumnOrName) -> Column:
    """Return the unrounded aggregate sum for a small group, such as one order's payments.

    Amounts that fit are summed as integer micro-units, which is exact and cheaper than decimals.
    """
    amount = as_column(amount)
    micros = F.rint(amount * 1e6)
    fits_micros = (F.abs(amount) < 1e9) & (micros / 1e6 == amount)
    fixed_point_sum = (
        F.try_sum(F.when(fits_micros, micros.cast("long")).otherwise(0)) / 1e6
    )
    float_sum = F.sum(F.when(fits_micros, 0.0).otherwise(amount))
    return F.coalesce(fixed_point_sum + float_sum, F.sum(amount))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to cents, with ties rounded away from zero."""
    return F.round(amount, 2)


def total(amount: ColumnOrName, times: ColumnOrName | None = None) -> Column:
    """Return the aggregate sum rounded to cents, or null if there are no non-null values."""
    return round_to_cents(exact_sum(amount, times))


def total_or_zero(amount: ColumnOrName) -> Column:
    """Return the aggregate :func:`total`, or 0 if there are no non-null values."""
    return coalesce_zero(total(amount))
