"""Deduplicate records to the latest version per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ExtraAggregate = Column | Callable[[Column], Column]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **extra_aggs: ExtraAggregate,
) -> DataFrame:
    """Return the row with the greatest `order` values for each key, with nulls sorting lowest.

    The remaining columns break ties in schema order, so the result does not depend on partitioning. Each entry in
    `extra_aggs` adds a column: either an aggregate over all of the key's rows, or a function of the latest row's struct.

    Uses an aggregation instead of a window so that each task reduces a key to one row before the shuffle, regardless
    of how many versions it has.
    """
    columns = df.columns
    latest_row = F.max(
        F.struct(*order, *(name for name in columns if name not in {*keys, *order}))
    )
    extra_columns = [
        (agg if isinstance(agg, Column) else agg(latest_row)).alias(name)
        for name, agg in extra_aggs.items()
    ]
    latest_df = df.groupBy(*keys).agg(latest_row.alias("_winner"), *extra_columns)
    return latest_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_winner.`{name}`" for name in columns),
        *extra_aggs,
    )
