"""Gap filling for sparse time series that have totals only for periods with activity."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    totals: DataFrame,
    period_column: str,
    step: Literal["day", "month"],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Fill in each group's missing periods between the global first and last period.

    ``totals`` has one row per group and period; its other columns are 0 in the added rows. Each row
    is exploded to fill the gap after it, so the input is evaluated once with no calendar join.
    The windows process only these totals, so each group's size is bounded by the number of periods.
    """
    global_window = Window.partitionBy()
    group_window = Window.partitionBy(*groups).orderBy(period_column)
    period = F.col(period_column)
    start = F.when(
        F.isnull(F.lag(period).over(group_window)), F.min(period).over(global_window)
    ).otherwise(period)
    end = F.coalesce(
        F.date_sub(F.lead(period).over(group_window), 1),
        F.max(period).over(global_window),
    )
    intervals = totals.withColumns({"_start": start, "_end": end})
    if step == "day":
        periods = F.sequence("_start", "_end")
    else:
        month_offsets = F.sequence(
            F.lit(0), F.months_between("_end", "_start").cast("int")
        )
        periods = F.transform(
            month_offsets, lambda offset: F.add_months("_start", offset)
        )
    measures = [name for name in totals.columns if name not in (*groups, period_column)]
    is_observed = period == F.col("_period")
    return intervals.withColumn("_period", F.explode(periods)).select(
        *groups,
        F.col("_period").alias(period_column),
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
