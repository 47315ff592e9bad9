"""Running totals, ranks and exact quantiles over groups too large for one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import ColumnOrName, coalesce_zero
from salesmart.sources.scratch import materialize

# Up to this many distinct values, collecting a histogram is cheaper than a distributed sort.
SMALL_HISTOGRAM_THRESHOLD = 10_000


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (``<name>_so_far``) and a group total (``<name>_in_all``) per measure.

    The running total sums each group up to and including the current row in ``order_by`` order,
    which must have no ties; a constant measure of 1 gives the rank. A plain window would sort each
    group in a single task. Instead, rows are range-partitioned evenly, each partition is summed
    independently, and the subtotals of preceding partitions are added as offsets.
    """
    partitioned = df.repartitionByRange(*groups, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses the same partitioning.
    partitioned = materialize(partitioned).withColumn(
        "_group", F.struct(*groups or [F.lit(0)])
    )

    # A group has at most one row per shuffle partition in these two windows.
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = subtotals.select(
        "_group",
        "_range",
        *(
            coalesce_zero(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_in_all") for name in measures),
    )

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumns(running_totals)
        .drop("_group", "_range")
    )


def quantile(value_column: str, count_column: str, probability: Fraction) -> Column:
    """Build an aggregate that returns the value at rank ``ceil(probability * n)`` of n values.

    Expects a histogram of ``value_column`` with :func:`with_running_totals` applied to
    ``count_column``.
    """
    scaled_rank = F.col(f"{count_column}_so_far") * probability.denominator
    threshold = F.col(f"{count_column}_in_all") * probability.numerator
    return F.min(F.when(scaled_rank >= threshold, F.col(value_column)))


def exact_quantiles(
    df: DataFrame,
    value_column: str,
    probabilities: Sequence[Fraction],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a ``quantiles`` array computed from its non-null values."""
    cumulative_counts = with_running_totals(
        _build_histogram(df, value_column, groups),
        [value_column],
        {"count": "count"},
        groups,
    )
    quantile_exprs = [
        quantile(value_column, "count", probability) for probability in probabilities
    ]
    return cumulative_counts.groupBy(*groups).agg(
        F.array(*quantile_exprs).alias("quantiles")
    )


def exact_median(df: DataFrame, value_column: str) -> float | None:
    """Return the lower median of the non-null values, or None if there are none."""
    histogram = (
        _build_histogram(df, value_column)
        .orderBy(value_column)
        .limit(SMALL_HISTOGRAM_THRESHOLD + 1)
        .collect()
    )
    if len(histogram) > SMALL_HISTOGRAM_THRESHOLD:
        return exact_quantiles(df, value_column, [Fraction(1, 2)]).first().quantiles[0]
    cumulative_counts = list(accumulate(count for _, count in histogram))
    return next(
        (
            row[0]
            for row, rank in zip(histogram, cumulative_counts)
            if 2 * rank >= cumulative_counts[-1]
        ),
        None,
    )


def _build_histogram(
    df: DataFrame, value_column: str, groups: Sequence[str] = ()
) -> DataFrame:
    return df.filter(F.isnotnull(value_column)).groupBy(*groups, value_column).count()
