"""Parse CSV file contents stored in a string column, each with its own header.

Spark's CSV reader applies one header to all files and cannot identify records with extra fields.
These expressions split the text instead, so files with different headers are read in one job.
The patterns use possessive quantifiers to run in linear time and constant stack space on fields of
any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import ColumnOrName
from salesmart.functions.parsing import null_if_marker

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def parse_header(content: ColumnOrName) -> Column:
    """Return a file's column names, or an empty array if the file is empty."""
    line = F.regexp_extract(_strip_bom(content), _RECORD_PATTERN, 0)
    return F.when(line != "", F.transform(_split_fields(line), _unquote)).otherwise(
        F.array()
    )


def deduplicate_column_names(header: Column) -> Column:
    """Make column names unique by giving duplicates the first unused suffix, starting at ``.1``."""

    def append_unique_name(acc: Column, name: Column) -> Column:
        suffixes = F.sequence(F.lit(0), F.size(acc))
        candidates = F.transform(
            suffixes, lambda n: F.concat_ws(".", name, F.when(n > 0, n))
        )
        return F.array_append(acc, F.array_except(candidates, acc)[0])

    return F.aggregate(header, F.array().cast("array<string>"), append_unique_name)


def with_line_feeds(text: ColumnOrName) -> Column:
    """Normalize CRLF line endings to LF."""
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def split_records(
    files_df: DataFrame, content_column: str, columns: Sequence[str]
) -> DataFrame:
    """Apply :func:`parse_aligned_records`, name the columns and normalize CRLF to LF in fields."""
    records = parse_aligned_records(
        files_df, content_column, parse_header(content_column), columns
    )
    positional_names = {name: f"_{i}" for i, name in enumerate(columns)}
    named_columns = {
        name: with_line_feeds(field) for name, field in positional_names.items()
    }
    return records.withColumns(named_columns).drop(*positional_names.values())


def parse_aligned_records(
    files_df: DataFrame, content_column: str, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Explode each file into one row per record, preserving the other input columns.

    The requested ``columns`` are returned as ``_0``, ``_1`` and so on. They are matched by name
    against ``header``, using the first occurrence of a duplicate name. Null markers and fields
    missing from the header or record become null. ``record`` holds the raw text, and ``overfull``
    flags records with more fields than the header.
    """
    passthrough_columns = [name for name in files_df.columns if name != content_column]
    positions = F.array(
        *(F.array_position("_header", name).cast("int") - 1 for name in columns)
    )
    lines = F.regexp_extract_all(_strip_bom(content_column), F.lit(_RECORD_PATTERN), 0)
    records = (
        files_df.withColumn("_header", header)
        .select(
            *passthrough_columns,
            content_column,
            F.size("_header").alias("_width"),
            positions.alias("_positions"),
        )
        .select(
            *passthrough_columns,
            "_width",
            "_positions",
            F.posexplode(lines).alias("_line", "record"),
        )
        .filter(F.col("_line") > 0)
        # Each file is one input row, so rebalance to parse a large file's records in parallel.
        .hint("rebalance")
        .withColumn("_fields", _split_fields("record"))
    )
    raw_fields = {
        f"_{i}": F.get("_fields", F.get("_positions", i)) for i in range(len(columns))
    }
    return (
        records.withColumns(raw_fields)
        .withColumns({name: _unquote(F.col(name)) for name in raw_fields})
        .select(
            *passthrough_columns,
            *(null_if_marker(name).alias(name) for name in raw_fields),
            "record",
            (F.size("_fields") > F.col("_width")).alias("overfull"),
        )
    )


def _strip_bom(content: ColumnOrName) -> Column:
    return F.regexp_replace(content, r"\A\uFEFF", "")


def _split_fields(record: ColumnOrName) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
