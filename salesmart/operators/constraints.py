"""Database-style constraints, validated as Spark jobs because Parquet does not enforce any."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from salesmart.operators.joins import union_all
from salesmart.sources.frames import create_empty_df

_VIOLATIONS_SCHEMA = "rule string, column_name string, row_count bigint"
_CROSS_ROW_RULES = ("unique", "foreign_key")


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    ``points_to`` names a foreign key's parent table, whose key column must have the same name.
    """

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    points_to: str | None = None


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate the table's constraints."""


def too_long(fields: Sequence[Field]) -> Column:
    """Return the comma-separated names of fields over their length limit, or an empty string.

    Length is measured in code points. Nulls never violate a limit.
    """
    limited_fields = [field for field in fields if field.max_length]
    return F.concat_ws(
        ",", *(F.when(F.length(f.name) > f.max_length, f.name) for f in limited_fields)
    )


def filter_within_length_limits(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    return df.filter(too_long(fields) == "")


def filter_over_length_limits(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return rows that exceed a length limit, listing the offending columns in ``too_long``."""
    return df.withColumn("too_long", too_long(fields)).filter(F.col("too_long") != "")


def find_violations(
    df: DataFrame,
    fields: Sequence[Field],
    parent_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return ``rule``, ``column_name`` and the offending ``row_count`` per violated constraint.

    ``parent_tables`` holds the tables referenced by foreign keys. ``df`` is scanned once: each
    value that needs a cross-row check or fails a row-level check is exploded into an entry, and
    the entries are unioned with the parent keys. With partial aggregation, a key shared by many
    rows is shuffled only once per task.
    """
    checks = [
        (rule, field) for field in fields for rule in _build_rule_conditions(field)
    ]
    if not checks:
        return create_empty_df(df.sparkSession, StructType.fromDDL(_VIOLATIONS_SCHEMA))
    value_types = sorted(
        {
            field.type.simpleString()
            for rule, field in checks
            if rule in _CROSS_ROW_RULES
        }
    )

    def build_entry_expr(check_index: int) -> str:
        rule, field = checks[check_index]
        field_type = field.type.simpleString() if rule in _CROSS_ROW_RULES else None
        value_exprs = (
            f"CAST({field.name if dtype == field_type else 'NULL'} AS {dtype}) AS value_{i}"
            for i, dtype in enumerate(value_types)
        )
        return f"struct({', '.join([f'{check_index} AS number', *value_exprs])})"

    entry_exprs = (
        f"if({_build_rule_conditions(f)[rule]}, {build_entry_expr(i)}, NULL)"
        for i, (rule, f) in enumerate(checks)
    )
    entry_dfs = [
        df.selectExpr(f"explode(array({', '.join(entry_exprs)})) AS entry", "1 AS uses")
    ]
    entry_dfs += [
        parent_tables[field.points_to].selectExpr(
            f"{build_entry_expr(i)} AS entry", "0 AS uses"
        )
        for i, (rule, field) in enumerate(checks)
        if rule == "foreign_key"
    ]
    entries = union_all(entry_dfs).filter("entry IS NOT NULL").select("entry.*", "uses")
    return (
        entries.groupBy(entries.columns[:-1])
        .agg(F.sum("uses").alias("uses"), (F.min("uses") == 0).alias("has_parent"))
        .withColumn("rule", F.lit([rule for rule, _ in checks])[F.col("number")])
        .filter("NOT has_parent AND uses > if(rule = 'unique', 1, 0)")
        .groupBy(
            "rule",
            F.lit([f.name for _, f in checks])[F.col("number")].alias("column_name"),
        )
        .agg(F.sum("uses").alias("row_count"))
    )


def enforce_constraints(
    table_name: str,
    df: DataFrame,
    fields: Sequence[Field],
    parent_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Raise :class:`ConstraintViolation` listing every constraint that ``df`` violates."""
    violations = sorted(find_violations(df, fields, parent_tables).collect())
    if violations:
        details = "; ".join(
            f"{rule} on {column} ({count} rows)" for rule, column, count in violations
        )
        raise ConstraintViolation(f"{table_name} breaks {details}")


def _build_rule_conditions(field: Field) -> dict[str, str]:
    """Map each of the field's rules to a SQL predicate that selects the rows to check."""
    name = field.name
    rules = {
        "required": field.required and f"{name} IS NULL",
        "max_length": field.max_length and f"length({name}) > {field.max_length}",
        "unique": field.unique and f"{name} IS NOT NULL",
        "foreign_key": field.points_to and f"{name} IS NOT NULL",
    }
    return {rule: condition for rule, condition in rules.items() if condition}
