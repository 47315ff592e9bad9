"""Customer location history (SCD Type 2), which a one-row-per-customer dimension cannot retain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.datasets import CUSTOMERS, EXPORT_DATE
from salesmart.operators.dedup import deduplicate_by_key
from salesmart.plans import cleaning
from salesmart.sources.exports import read_export
from salesmart.sources.tables import save


def build_location_history(raw_customers: DataFrame) -> DataFrame:
    """Return one row per customer location version, valid from its first export to the next change.

    Returning to an earlier location starts a new version. Rows are first deduplicated by customer
    and export date, so a window partition never has more rows than there are export dates.
    """
    rules = cleaning.CUSTOMERS
    deduplicated_df = deduplicate_by_key(
        rules.identified(raw_customers), ["customer_id", EXPORT_DATE]
    )
    typed_df = rules.typed(deduplicated_df)
    customer_window = Window.partitionBy("customer_id").orderBy(EXPORT_DATE)
    location = F.struct(*rules.places)
    flagged_df = typed_df.withColumn(
        "moved", ~location.eqNullSafe(F.lag(location).over(customer_window))
    )
    return flagged_df.filter("moved").select(
        "customer_id",
        F.row_number().over(customer_window).alias("version"),
        *rules.places,
        F.col(EXPORT_DATE).alias("valid_from"),
        F.lead(EXPORT_DATE).over(customer_window).alias("valid_to"),
    )


def customer_place_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the location history of all customers from an export directory."""
    history = build_location_history(read_export(spark, data_dir, CUSTOMERS))
    return save(history, out_dir, "customer_place_history")
