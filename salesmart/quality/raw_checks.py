"""Data quality checks on raw exports, run before cleaning masks the issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import EXPORT_DATE, TRANSLATIONS, Dataset, RawTableReader
from salesmart.functions.parsing import to_number, to_time
from salesmart.operators.dedup import aggregate_duplicates
from salesmart.operators.joins import union_all
from salesmart.plans.cleaning import RULES, CleaningRules
from salesmart.sources.exports import make_export_reader


def missing_values(read_raw: RawTableReader) -> DataFrame:
    """Count nulls and blanks per column in one scan per table. Required columns fail on nulls."""
    return union_all(
        _count_missing_values(read_raw(rules.source), rules) for rules in RULES.values()
    )


def repeated_keys(read_raw: RawTableReader) -> DataFrame:
    """Find duplicate natural keys in tables that should have one row per key.

    A ``version_count`` of 1 means harmless exact duplicates; more means a conflict for cleaning.
    """
    keyed_datasets = [
        *(rules.source for rules in RULES.values() if rules.key),
        TRANSLATIONS,
    ]
    return union_all(
        _find_duplicate_keys(read_raw(dataset), dataset) for dataset in keyed_datasets
    )


def unreadable_values(read_raw: RawTableReader) -> DataFrame:
    """Return raw values that cleaning would parse as null, with counts and export date ranges."""
    parsing_rules = [rules for rules in RULES.values() if rules.numbers or rules.times]
    return union_all(
        _find_unparseable_values(read_raw(rules.source), rules)
        for rules in parsing_rules
    )


def _count_missing_values(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.trim(name) == "").alias("blank_count"),
            F.lit(name in rules.required).alias("required"),
        )
        for name in rules.source.columns
    ]
    return (
        raw.agg(F.array(*column_stats).alias("columns"))
        .select(F.lit(rules.source.name).alias("table_name"), F.inline("columns"))
        .withColumn("passed", F.expr("NOT required OR null_count = 0"))
    )


def _find_duplicate_keys(raw: DataFrame, dataset: Dataset) -> DataFrame:
    key = dataset.columns[0]
    keyed_rows = raw.filter(F.isnotnull(key))
    versions = aggregate_duplicates(
        keyed_rows, dataset.columns, F.count("*").alias("count")
    )
    return (
        versions.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
        .select(F.lit(dataset.name).alias("table_name"), "*")
    )


def _find_unparseable_values(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    parsers = dict.fromkeys(rules.numbers, to_number) | dict.fromkeys(
        rules.times, to_time
    )
    parse_failures = {
        name: F.when(F.isnull(parse(name)), F.col(name))
        for name, parse in parsers.items()
    }
    values_by_column = F.create_map(
        *(part for name in parsers for part in (F.lit(name), name))
    )
    return (
        raw.withColumns(parse_failures)
        .select(
            EXPORT_DATE, F.explode(values_by_column).alias("column_name", "raw_value")
        )
        .filter(F.isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min(EXPORT_DATE).alias("first_export"),
            F.max(EXPORT_DATE).alias("last_export"),
        )
        .select(F.lit(rules.source.name).alias("table_name"), "*")
    )


def required_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every exported column and flag missing required IDs."""
    return missing_values(make_export_reader(spark, data_dir))


def repeated_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate natural keys in an export folder."""
    return repeated_keys(make_export_reader(spark, data_dir))


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List numeric and timestamp values in an export folder that would silently parse as null."""
    return unreadable_values(make_export_reader(spark, data_dir))
