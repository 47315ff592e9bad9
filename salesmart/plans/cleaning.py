"""Clean raw string data into silver tables.

Every table goes through the same steps in the same order:

1. Drop rows missing a required id first, so an invalid duplicate never replaces a valid row.
2. Deduplicate on the raw strings. Tables with a key keep the earliest exported row per key,
   breaking ties by the smallest string values. Tables without a key keep their distinct rows.
3. Parse numbers and timestamps, and uppercase locations. Unparseable values become null and their
   rows are kept. Columns missing from the input are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import datasets
from salesmart.datasets import CATEGORY, ENGLISH_CATEGORY, EXPORT_DATE, Dataset
from salesmart.functions.parsing import to_number, to_time
from salesmart.operators.dedup import deduplicate_rows, first_version
from salesmart.operators.joins import skew_safe_join
from salesmart.operators.key_filter import build_duplicate_filter
from salesmart.operators.ordering import exact_median
from salesmart.sources.scratch import materialize


@dataclass(frozen=True)
class CleaningRules:
    """Rules for transforming a raw dataset into the silver table ``name``."""

    name: str
    source: Dataset
    required: tuple[str, ...]
    key: str | None = None
    numbers: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    places: tuple[str, ...] = ()

    def identified(self, raw: DataFrame) -> DataFrame:
        """Select the declared columns and drop rows missing a required id.

        Ingestion metadata is excluded so that a re-ingested row still equals its original.
        """
        input_columns = raw.columns
        declared_columns = [
            name for name in self.source.schema.names if name in input_columns
        ]
        return raw.select(*declared_columns).filter(self.has_ids)

    @property
    def has_ids(self) -> str:
        """SQL predicate for non-null required ids. Unlike ``dropna``, it pushes down to Parquet."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.required)

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that form the deduplication key."""
        return (self.key,) if self.key else self.source.columns

    def survivors(self, raw: DataFrame, sift: bool = False) -> DataFrame:
        """Return the valid, deduplicated rows before type conversion.

        With ``sift``, a first pass finds duplicate candidates so that only those are shuffled.
        That pass runs eagerly, and ``raw`` must be deterministic.
        """
        valid_rows = self.identified(raw)
        if sift:
            maybe_duplicate = build_duplicate_filter(
                valid_rows,
                [name for name in valid_rows.columns if name in self.identity],
            )
            return self.survivors(valid_rows.filter(maybe_duplicate)).unionByName(
                valid_rows.filter(~maybe_duplicate)
            )
        if self.key:
            return first_version(valid_rows, self.key, EXPORT_DATE)
        return deduplicate_rows(valid_rows, EXPORT_DATE)

    def typed(self, df: DataFrame) -> DataFrame:
        converters = (
            dict.fromkeys(self.numbers, to_number)
            | dict.fromkeys(self.times, to_time)
            | dict.fromkeys(self.places, F.upper)
        )
        input_columns = df.columns
        return df.withColumns(
            {c: convert(c) for c, convert in converters.items() if c in input_columns}
        )

    def apply(self, raw: DataFrame, sift: bool = False) -> DataFrame:
        return self.typed(self.survivors(raw, sift))


CUSTOMERS = CleaningRules(
    "customers",
    datasets.CUSTOMERS,
    required=("customer_id",),
    key="customer_id",
    places=("customer_city", "customer_state"),
)
ORDERS = CleaningRules(
    "orders",
    datasets.ORDERS,
    required=("order_id", "customer_id"),
    key="order_id",
    times=datasets.ORDER_TIMESTAMP_COLUMNS,
)
ORDER_ITEMS = CleaningRules(
    "order_items",
    datasets.ORDER_ITEMS,
    required=("order_id", "product_id"),
    numbers=("price", "freight_value"),
    times=("shipping_limit_date",),
)
PAYMENTS = CleaningRules(
    "payments", datasets.PAYMENTS, required=("order_id",), numbers=("payment_value",)
)
REVIEWS = CleaningRules(
    "reviews",
    datasets.REVIEWS,
    required=("order_id",),
    key="review_id",
    numbers=("review_score",),
)
PRODUCTS = CleaningRules(
    "products",
    datasets.PRODUCTS,
    required=("product_id",),
    key="product_id",
    numbers=("product_weight_g",),
)
SELLERS = CleaningRules(
    "sellers",
    datasets.SELLERS,
    required=("seller_id",),
    key="seller_id",
    places=("seller_city", "seller_state"),
)

RULES = {
    rules.name: rules
    for rules in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS, PRODUCTS, SELLERS)
}


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers and uppercase their city and state."""
    return CUSTOMERS.apply(raw)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Drop orders without a customer id, deduplicate and parse timestamps."""
    return ORDERS.apply(raw)


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Drop items without an order or product id, deduplicate and parse amounts and timestamps."""
    return ORDER_ITEMS.apply(raw)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Drop payments without an order id, deduplicate and parse the payment value."""
    return PAYMENTS.apply(raw)


def clean_reviews(raw: DataFrame, sift: bool = False) -> DataFrame:
    """Deduplicate reviews and impute missing scores with the median to avoid biasing means.

    The median is computed eagerly. If ``raw`` has only the columns needed to compute it, the same
    deduplicated rows are reused for the result.
    """
    scores = get_original_scores(raw, sift)
    if REVIEWS.identified(raw).columns == scores.columns:
        reviews = scores = materialize(scores)
    else:
        reviews = REVIEWS.apply(raw, sift)
    return impute_scores(reviews, exact_median(scores, "review_score"))


def clean_products(
    raw: DataFrame,
    translations: DataFrame,
    keep_untranslated: bool = False,
    sift: bool = False,
) -> DataFrame:
    """Deduplicate products, parse their weight and translate their category to English."""
    return translate_categories(
        PRODUCTS.apply(raw, sift), translations, keep_untranslated
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Deduplicate sellers and uppercase their city and state."""
    return SELLERS.apply(raw)


def get_original_scores(raw_reviews: DataFrame, sift: bool = False) -> DataFrame:
    """Return deduplicated review scores before imputation, without reading the comment columns."""
    scores = raw_reviews.select("review_id", "order_id", "review_score", EXPORT_DATE)
    return REVIEWS.apply(scores, sift)


def impute_scores(reviews: DataFrame, median: float | None) -> DataFrame:
    return reviews.withColumn("review_score", F.coalesce("review_score", F.lit(median)))


def translate_categories(
    products: DataFrame, translations: DataFrame, keep_untranslated: bool = False
) -> DataFrame:
    """Replace each category with its English name, using the smallest if there are several.

    Untranslated categories become null unless ``keep_untranslated`` is set. The lookup is reduced
    to two columns and one row per category, so the join adds no rows or ingestion metadata.
    """
    lookup = translations.groupBy(CATEGORY).agg(
        F.min(ENGLISH_CATEGORY).alias(ENGLISH_CATEGORY)
    )
    category = (
        F.coalesce(ENGLISH_CATEGORY, CATEGORY)
        if keep_untranslated
        else F.col(ENGLISH_CATEGORY)
    )
    translated = skew_safe_join(products, lookup, CATEGORY, "left").withColumn(
        CATEGORY, category
    )
    return translated.select(*products.columns)
