"""Jobs that load gold tables from a folder of Parquet exports and return the stored data.

Each job writes to ``<out_dir>/gold``, or to a new scratch directory if ``out_dir`` is not given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import CUSTOMERS, EXPORT_DATE
from salesmart.operators.dedup import latest_version
from salesmart.plans import cleaning
from salesmart.plans.dimensions import get_candidate_members
from salesmart.plans.silver import StoredSilver, from_exports
from salesmart.plans.star_schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    MEASURES,
    GoldTable,
)
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.exports import read_with_inferred_schema, read_export
from salesmart.sources.scratch import materialize, resolve_output_dir

STORED_CUSTOMERS = "stored_customers"


def open_warehouse(spark: SparkSession, out_dir: str | None = None) -> Warehouse:
    return Warehouse(spark, resolve_output_dir(spark, out_dir, "gold"))


def open_seeded_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Warehouse:
    """Open a warehouse, seeding its customer dimension from a previous load if it is empty."""
    warehouse = open_warehouse(spark, out_dir)
    if not warehouse.table(DIM_CUSTOMER).current().folders:
        warehouse.adopt(
            DIM_CUSTOMER, read_with_inferred_schema(spark, data_dir, STORED_CUSTOMERS)
        )
    return warehouse


def build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Warehouse:
    """Write the silver tables from the exports, then load the full star schema from silver."""
    silver = StoredSilver(spark, resolve_output_dir(spark, out_dir, "silver"))
    silver.replace(from_exports(spark, data_dir, sift=True))
    warehouse = open_warehouse(spark, out_dir)
    warehouse.load(silver, silver.content_id())
    return warehouse


def described_sales(warehouse: Warehouse) -> DataFrame:
    """Return the stored sales joined to all four dimensions, without surrogate keys."""
    dimension_columns = [name for dimension in DIMENSIONS for name in dimension.content]
    return warehouse.sales().select("order_id", *dimension_columns, *MEASURES)


def silver_to_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the star schema and return the denormalized sales for reporting."""
    return described_sales(build_warehouse(spark, data_dir, out_dir))


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the date dimension with one member per distinct order date."""
    warehouse = open_warehouse(spark, out_dir)
    warehouse.insert_members(
        DIM_DATE, get_candidate_members(from_exports(spark, data_dir), DIM_DATE)
    )
    return warehouse.read(DIM_DATE)


def dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the customer dimension, quarantining rows that exceed a length limit."""
    return _insert_from_exports(open_warehouse(spark, out_dir), DIM_CUSTOMER, data_dir)


def dim_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the product dimension, quarantining rows that exceed a length limit."""
    return _insert_from_exports(open_warehouse(spark, out_dir), DIM_PRODUCT, data_dir)


def dim_seller(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the seller dimension, quarantining rows that exceed a length limit."""
    return _insert_from_exports(open_warehouse(spark, out_dir), DIM_SELLER, data_dir)


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new customers into the seeded dimension; ``is_new`` flags rows added by this load."""
    warehouse = open_seeded_warehouse(spark, data_dir, out_dir)
    is_new = F.col(DIM_CUSTOMER.key) > warehouse.last_key(DIM_CUSTOMER)
    return _insert_from_exports(warehouse, DIM_CUSTOMER, data_dir).withColumn(
        "is_new", is_new
    )


def merge_customer_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each customer's latest values into the seeded dimension.

    Unlike the insert-only loads, this updates existing members.
    """
    raw = cleaning.CUSTOMERS.identified(read_export(spark, data_dir, CUSTOMERS))
    latest_customers = cleaning.CUSTOMERS.typed(
        latest_version(raw, "customer_id", EXPORT_DATE)
    )
    warehouse = open_seeded_warehouse(spark, data_dir, out_dir)
    return warehouse.merge_members(DIM_CUSTOMER, materialize(latest_customers))


def _insert_from_exports(
    warehouse: Warehouse, dimension: GoldTable, data_dir: str
) -> DataFrame:
    # The dimension and its quarantine both read these rows, so materialize to clean them only once.
    cleaned = materialize(
        get_candidate_members(from_exports(warehouse.spark, data_dir), dimension)
    )
    warehouse.insert_members(dimension, cleaned)
    return warehouse.read(dimension)
