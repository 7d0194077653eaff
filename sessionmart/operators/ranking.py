"""Exact ranks and medians without sorting a whole table or group in a single task.

Both first count rows per distinct value, which collapses ties before the shuffle, and then process values by bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName, as_column
from sessionmart.functions.numbers import null_to_zero
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.running import with_preceding_aggregate

BUCKETS_PER_LOG_UNIT = 1024


def log_bucket(value: ColumnOrName, resolution: int = BUCKETS_PER_LOG_UNIT) -> Column:
    """Return an order-preserving logarithmic bucket id. Each bucket has a relative width of about 1 / `resolution`.

    No data scan is needed. By default, all 38-digit decimals fall into fewer than 180,000 buckets, which bounds the
    size of any window over one row per bucket.
    """
    double_value = as_column(value).cast("double")
    return F.floor(F.signum(double_value) * F.log1p(F.abs(double_value)) * resolution)


def with_ranks(
    df: DataFrame, metrics: Mapping[str, ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add a descending rank column per entry in `metrics`: 1 plus the number of rows with a strictly greater value.

    Metrics must be non-null numbers with an exact common type; all are counted in one pass. Rows are ranked globally,
    or per group of the `within` columns, where null is treated as a regular grouping value.
    """
    metric_values = F.array(*metrics.values())
    keys = [*within, "_metric"]
    counts_df = (
        df.select(*within, F.posexplode(metric_values).alias("_metric", "_value"))
        .groupBy(*keys, "_value")
        .count()
    )
    ranks_df = with_preceding_aggregate(
        counts_df,
        "_ahead",
        F.sum,
        "count",
        keys=keys,
        order=[F.desc("_value")],
        slices=[-log_bucket("_value")],
    ).select(
        F.struct(*keys, "_value").alias("_entry"),
        F.expr("coalesce(_ahead, 0) + 1 AS _rank"),
    )

    ranked_df = df
    for index, name in enumerate(metrics):
        join_key = F.struct(
            *within, F.lit(index).alias("_metric"), metric_values[index].alias("_value")
        )
        ranked_df = join_lookup(
            ranked_df.withColumn("_entry", join_key), ranks_df, ["_entry"]
        ).withColumnRenamed("_rank", name)
    return ranked_df.drop("_entry")


def compute_median_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    resolution: int = BUCKETS_PER_LOG_UNIT,
) -> DataFrame:
    """Return each group's `value_count`, and the `lower_middle` and `upper_middle` whose mean is the exact median.

    Keys must not be null. Null values are ignored, and groups with only nulls are omitted. Bucket counts identify the
    buckets that contain the middle values, and only those are sorted.
    """
    counts_df = (
        df.groupBy(*keys, as_column(value).alias("_value"))
        .agg(F.count(value).alias("_rows"))
        .withColumn("_band", null_to_zero(log_bucket("_value", resolution)))
    )
    group_window = Window.partitionBy(*keys)
    median_buckets_df = (
        counts_df.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_band_rows"))
        .withColumns(
            {
                "value_count": F.sum("_band_rows").over(group_window),
                "_below": F.sum("_band_rows").over(group_window.orderBy("_band"))
                - F.col("_band_rows"),
            }
        )
        .filter(
            "_band_rows > 0 AND value_count BETWEEN 2 * _below AND 2 * (_below + _band_rows)"
        )
    )
    cumulative_count = F.col("_below") + F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy("_value")
    )
    return (
        counts_df.join(median_buckets_df, [*keys, "_band"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            F.expr(
                "min(_value) FILTER (WHERE 2 * _reached >= value_count) AS lower_middle"
            ),
            F.expr(
                "min(_value) FILTER (WHERE 2 * _reached > value_count) AS upper_middle"
            ),
        )
    )
