"""Source freshness monitoring: age of the latest load, gaps between loads, and late-arriving versions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    exact_seconds_between,
    to_ordinal_hours,
    seconds_between,
    timestamp_literal,
    year_month,
)
from sessionmart.models.versions import business_time
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.running import with_earlier_aggregate
from sessionmart.quality.report import Report
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.feeds import FEEDS, Feed
from sessionmart.sources.seeds import literal_table


def check_freshness(
    bronze: Bronze, clock: Clock, feeds: Sequence[Feed] = FEEDS
) -> Report:
    """Check each feed's latest load against its freshness thresholds. An empty feed is an error; warnings pass."""
    latest_load_dfs = [
        bronze.read(feed).selectExpr(
            f"'{feed.table}' AS table_name", "max(_loaded_at) AS newest_loaded_at"
        )
        for feed in feeds
    ]
    age = exact_seconds_between("newest_loaded_at", timestamp_literal(clock.run_time))
    freshness_df = _with_freshness_thresholds(
        reduce(DataFrame.union, latest_load_dfs), feeds
    ).select(
        "table_name",
        "newest_loaded_at",
        F.floor(age).cast("bigint").alias("age_seconds"),
        "warn_after_hours",
        "error_after_hours",
        _severity(age).alias("status"),
    )
    results = freshness_df.collect()
    passed = all(result.status != "error" for result in results)
    return Report(literal_table(bronze.spark, results, freshness_df.schema), passed)


def load_gaps(loads_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Find gaps between loads that exceed the table's warning threshold, given `(table_name, _loaded_at)` rows.

    Thresholds are whole hours, so such a gap never falls within one clock hour. Only each hour's first and last load
    matter, so the window processes one row per hour of loading regardless of data volume.
    """
    hourly_df = loads_df.groupBy("table_name", to_ordinal_hours("_loaded_at")).agg(
        F.min("_loaded_at").alias("gap_end"), F.max("_loaded_at").alias("last_load")
    )
    gaps_df = hourly_df.withColumn(
        "gap_start",
        F.lag("last_load").over(Window.partitionBy("table_name").orderBy("gap_end")),
    )
    gap_seconds = exact_seconds_between("gap_start", "gap_end")
    return (
        _with_freshness_thresholds(gaps_df.filter("gap_start IS NOT NULL"), feeds)
        .select(
            "table_name",
            "gap_start",
            "gap_end",
            F.floor(gap_seconds).cast("bigint").alias("gap_seconds"),
            _severity(gap_seconds).alias("severity"),
        )
        .filter("severity != 'pass'")
    )


def summarize_late_arrivals(
    bronze: Bronze, feeds: Sequence[Feed], late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Summarize ingestion lag and the number of versions outdated on arrival, per feed and load month.

    A version is outdated if an earlier load already contained a newer version of its id. Versions without an id
    or a parseable business time are excluded.
    """
    feed_dfs = [
        bronze.read(feed).select(
            F.lit(feed.table).alias("table_name"),
            "raw_id",
            "_loaded_at",
            business_time(feed).alias("happened_at"),
        )
        for feed in feeds
    ]
    load_keys = ["table_name", "raw_id", "_loaded_at"]
    versions_df = reduce(DataFrame.union, feed_dfs).filter("raw_id IS NOT NULL")
    loads_df = versions_df.groupBy(*load_keys).agg(F.max("happened_at").alias("newest"))
    prior_max_df = with_earlier_aggregate(
        loads_df,
        "newest_before",
        F.max,
        "newest",
        keys=["table_name", "raw_id"],
        time="_loaded_at",
    )
    return (
        join_lookup(
            versions_df,
            prior_max_df.select(*load_keys, "newest_before").dropna(),
            load_keys,
        )
        .withColumn("lag", seconds_between("happened_at", "_loaded_at"))
        .groupBy("table_name", year_month("_loaded_at").alias("load_month"))
        .agg(
            F.count("happened_at").alias("row_count"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
            F.max("lag").alias("max_lag_seconds"),
            F.expr("count_if(newest_before > happened_at) AS outdated_rows"),
        )
        .filter("row_count > 0")
    )


def _with_freshness_thresholds(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    def build_threshold_column(threshold: str) -> Column:
        cases = " ".join(
            f"WHEN '{feed.table}' THEN {getattr(feed, threshold)}" for feed in feeds
        )
        return F.expr(f"CASE table_name {cases} END")

    return df.withColumns(
        {
            threshold: build_threshold_column(threshold)
            for threshold in ("warn_after_hours", "error_after_hours")
        }
    )


def _severity(seconds: Column) -> Column:
    """Map a delay to a severity. A delay equal to a threshold does not breach it; a null delay is an error."""
    return (
        F.when(seconds <= F.col("warn_after_hours") * SECONDS_PER_HOUR, "pass")
        .when(seconds <= F.col("error_after_hours") * SECONDS_PER_HOUR, "warn")
        .otherwise("error")
    )
