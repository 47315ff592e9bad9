"""Detect city name variants (accents, spacing, typos) that split a single city's sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import fold
from salesmart.operators.joins import skew_safe_join
from salesmart.plans.silver import Silver, from_exports


def spellings(silver: Silver) -> DataFrame:
    """Count customers per state and city spelling, then normalize the name once per group."""
    locations = silver.table("customers", "customer_state", "customer_city")
    counts = locations.groupBy("customer_state", "customer_city").agg(
        F.count("*").alias("customers")
    )
    cities = counts.filter(F.isnotnull("customer_city"))
    return cities.withColumn("folded_city", fold("customer_city"))


def preferred_spellings(silver: Silver) -> DataFrame:
    """Map each spelling to the most frequent one with the same state and normalized name."""
    variants = spellings(silver).withColumn(
        "city", F.struct("customer_state", "folded_city")
    )
    most_frequent = F.min(F.struct(F.negative("customers"), "customer_city"))[
        "customer_city"
    ]
    preferred = variants.groupBy("city").agg(most_frequent.alias("preferred_city"))
    return skew_safe_join(variants, preferred, "city").select(
        "customer_state", "customer_city", "folded_city", "preferred_city", "customers"
    )


def likely_typos(silver: Silver, min_frequency_ratio: int = 5) -> DataFrame:
    """Suggest corrections for city names at edit distance 1 from another name in the same state.

    A suggestion must have at least ``min_frequency_ratio`` times as many customers. To avoid
    pairwise comparison, each name is expanded into patterns with a wildcard at each position,
    either replacing a character or inserted next to one. Two distinct names share a pattern if and
    only if they are one edit apart, and only a pattern's most frequent name can be the best match.
    """
    names = (
        spellings(silver)
        .filter(F.isnotnull("customer_state"))
        .groupBy("customer_state", "folded_city")
        .agg(F.sum("customers").alias("customers"))
    )
    # Gap 2i precedes character i and gap 2i + 1 replaces it. Hashing keeps long patterns small.
    prefix = F.expr("left(folded_city, cast(gap div 2 AS int))")
    suffix = F.expr("substring(folded_city, cast((gap + 1) div 2 AS int) + 1)")
    pattern = F.unhex(F.sha2(F.concat_ws(":", F.length(prefix), prefix, suffix), 256))
    gap_positions = F.explode(F.sequence(F.lit(0), F.length("folded_city") * 2))
    patterns = names.withColumn("gap", gap_positions).withColumn("pattern", pattern)

    sort_key = F.struct(F.negative("customers"), "folded_city", "customers")
    candidates = patterns.groupBy("customer_state", "pattern").agg(
        F.min(sort_key).alias("leader"), F.min("customers").alias("fewest")
    )
    candidates = candidates.filter(
        F.col("leader.customers") >= min_frequency_ratio * F.col("fewest")
    )
    return (
        skew_safe_join(patterns, candidates, ["customer_state", "pattern"])
        .filter(F.col("leader.customers") >= min_frequency_ratio * F.col("customers"))
        .filter("leader.folded_city != folded_city")
        .groupBy("customer_state", "folded_city", "customers")
        .agg(
            F.min("leader")["folded_city"].alias("suggested_city"),
            F.min("leader")["customers"].alias("suggested_customers"),
        )
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize exported city spellings that still differ after uppercasing, e.g. by accents."""
    return preferred_spellings(from_exports(spark, data_dir))


def match_misspelled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare exported city names that are likely typos."""
    return likely_typos(from_exports(spark, data_dir))
