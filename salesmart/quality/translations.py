"""Detect untranslated categories, whose sales are excluded from the category reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import (
    CATEGORY,
    ENGLISH_CATEGORY,
    PRODUCTS,
    TRANSLATIONS,
    RawTableReader,
)
from salesmart.functions import money
from salesmart.functions.columns import coalesce_zero
from salesmart.functions.text import as_label
from salesmart.operators.joins import skew_safe_join
from salesmart.plans import cleaning
from salesmart.plans.facts import build_item_facts
from salesmart.plans.silver import DerivedSilver
from salesmart.sources.exports import make_export_reader


def missing_translations(read_raw: RawTableReader) -> DataFrame:
    """Return each source category without an English name, with its product count and sales.

    ``suggested_name`` is the translation of a name that differs only in case or surrounding spaces.
    """
    translations = read_raw(TRANSLATIONS).filter(F.isnotnull(ENGLISH_CATEGORY))
    products = cleaning.PRODUCTS.survivors(read_raw(PRODUCTS)).filter(
        F.isnotnull(CATEGORY)
    )
    product_sales = (
        build_item_facts(DerivedSilver(read_raw))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("items_sold"), money.exact_sum("price").alias("revenue")
        )
    )
    untranslated = (
        skew_safe_join(products, translations, CATEGORY, "anti")
        .join(product_sales, "product_id", "left")
        .groupBy(CATEGORY)
        .agg(
            F.count("*").alias("products"),
            coalesce_zero(F.sum("items_sold")).alias("items_sold"),
            money.total_or_zero("revenue").alias("revenue"),
        )
    )
    join_key = as_label(CATEGORY).alias("label")
    suggestions = translations.groupBy(join_key).agg(
        F.min(ENGLISH_CATEGORY).alias("suggested_name")
    )
    return (
        untranslated.select("*", join_key)
        .join(suggestions, "label", "left")
        .drop("label")
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the translations missing from an export folder and the revenue affected by each."""
    return missing_translations(make_export_reader(spark, data_dir))
