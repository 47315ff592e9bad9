"""Parse exported strings into typed values. Malformed input returns null and never raises.

A plain cast is too lenient for a warehouse: it accepts ``NaN`` and ``12d`` as numbers and ``2023``
as a timestamp. Each value is therefore validated against its format before it is cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.columns import ColumnOrName, as_column

# Placeholders that spreadsheets, databases and DataFrame libraries write for missing CSV values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)? *+\z"


def null_if_marker(name: str) -> Column:
    """Replace empty strings and exact null markers with null, leaving other values unchanged."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return F.expr(f"if(`{name}` IN ({markers}), NULL, `{name}`)")


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def to_time(text: ColumnOrName) -> Column:
    """Parse a timestamp from ``yyyy-MM-dd``, optionally with `` HH:mm:ss`` or ``THH:mm:ss``.

    The result is a ``timestamp_ntz``, so calendar dates do not shift with the session time zone.
    """
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
