"""Incrementally load the customer dimension as customer exports arrive."""

from pyspark.sql import DataFrame

from salesmart.datasets import CUSTOMERS
from salesmart.plans.cleaning import clean_customers
from salesmart.plans.star_schema import DIM_CUSTOMER
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.scratch import materialize
from salesmart.streaming.runner import FileStreamSource, run_foreach_batch


def add_customers(
    inbox: FileStreamSource, warehouse: Warehouse, checkpoint: str
) -> None:
    """Insert the first version of each new customer into the dimension.

    Exports must arrive complete and in order. The stream is stateless: the dimension tracks loaded
    customers, and its quarantine table tracks those whose first version exceeded a length limit,
    so their later versions are excluded too. Replays are idempotent because every customer in a
    processed batch is already in one of the two tables.
    """
    quarantine = warehouse.quarantine(DIM_CUSTOMER)

    def insert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        customers = clean_customers(batch_df)
        if quarantine.exists():
            customers = customers.join(quarantine.read(), "customer_id", "left_anti")
        warehouse.insert_members(DIM_CUSTOMER, materialize(customers))

    run_foreach_batch(
        inbox.stream(warehouse.spark, CUSTOMERS), insert_batch, checkpoint
    )
