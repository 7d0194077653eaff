"""Skew-tolerant running aggregates that avoid sending all of a key's rows to one task.

A window partitioned only by key sorts a hot key in a single task. Instead, each key's rows are range-partitioned into
slices along the sort order. Windows run within each slice, and a running aggregate over one partial aggregate per
slice provides each slice's starting value. The partial aggregates can be recursively split into coarser slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName
from sessionmart.functions.dates import to_ordinal_microseconds

Aggregate = Callable[[str], Column]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
# Slices of about 72 minutes and 16 ms limit a window to 262,144 partial aggregates or 16,384 distinct timestamps.
_TIME_SLICE_BITS = (32, 14)


def with_preceding_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Aggregate,
    input_column: str,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slices: Sequence[Column],
) -> DataFrame:
    """Add `output_column`: the aggregate of `input_column` over the key's preceding rows in `order`, or null if none.

    `agg_func` must be able to merge its own partial results, like `sum`, `min` and `max`. `slices` gives a row's slice
    id at each level, from coarse to fine; the ids must be non-decreasing along `order`. Rows that tie in `order` share
    a slice, so pre-aggregate them.
    """
    if not slices:
        key_window = (
            Window.partitionBy(*keys).orderBy(*order).rowsBetween(*_PRECEDING_FRAME)
        )
        return df.withColumn(output_column, agg_func(input_column).over(key_window))
    slice_columns = {
        f"_slice_{level}": slice_id for level, slice_id in enumerate(slices)
    }
    *coarser_slices, finest_slice = map(F.col, slice_columns)
    sliced_df = df.withColumns(slice_columns)
    partials_df = sliced_df.groupBy(*keys, *slice_columns).agg(
        agg_func(input_column).alias(input_column)
    )
    carry_df = with_preceding_aggregate(
        partials_df,
        "_carry",
        agg_func,
        input_column,
        keys=keys,
        order=[finest_slice],
        slices=coarser_slices,
    )
    carry_df = carry_df.filter("_carry IS NOT NULL").select(
        *keys, finest_slice, F.col("_carry").alias(input_column)
    )

    slice_window = (
        Window.partitionBy(*keys, finest_slice)
        .orderBy(F.desc("_is_carry"), *order)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        sliced_df.unionByName(
            carry_df.withColumn("_is_carry", F.lit(True)), allowMissingColumns=True
        )
        .withColumn(output_column, agg_func(input_column).over(slice_window))
        .filter("_is_carry IS NULL")
        .drop(*slice_columns, "_is_carry")
    )


def time_slices(time: ColumnOrName) -> list[Column]:
    """Return slice ids for time-ordered rows, fine-grained enough to distribute even a bulk import under one key."""
    return [
        F.shiftright(to_ordinal_microseconds(time), bits) for bits in _TIME_SLICE_BITS
    ]


def with_earlier_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Aggregate,
    input_column: str,
    *,
    keys: Sequence[str],
    time: str,
) -> DataFrame:
    """Add the aggregate over the key's strictly earlier rows. Expects one row per key and time."""
    return with_preceding_aggregate(
        df,
        output_column,
        agg_func,
        input_column,
        keys=keys,
        order=[time],
        slices=time_slices(time),
    )


def with_later_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Aggregate,
    input_column: str,
    *,
    keys: Sequence[str],
    time: str,
) -> DataFrame:
    """Add the aggregate over the key's strictly later rows. Expects one row per key and time."""
    slices = [-slice_id for slice_id in time_slices(time)]
    return with_preceding_aggregate(
        df,
        output_column,
        agg_func,
        input_column,
        keys=keys,
        order=[F.desc(time)],
        slices=slices,
    )
