"""Read access to the raw feeds and the calendar seed."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.functions.dates import is_on_dates, timestamp_literal
from sessionmart.sources.feeds import Feed
from sessionmart.sources.folders import Folder
from sessionmart.sources.landing import Landing
from sessionmart.sources.seeds import read_seed

CALENDAR = "raw_calendar"
LOAD_DATE = "load_date"

# The calendar seed's columns and their declared types.
CALENDAR_TYPES = {
    "date_key": "int",
    "date_value": "date",
    "year": "int",
    "quarter_num": "int",
    "month_num": "int",
    "week_num": "int",
    "day_of_week": "int",
    "is_weekend": "boolean",
    "month_name": "string",
    "year_month": "string",
}


@dataclass(frozen=True)
class Bronze:
    """Read-only access to the `raw_<feed>.parquet` tables under `root`, each a file or a directory.

    If a table is partitioned by `load_date` (the date of `_loaded_at`), reading specific dates uses partition pruning.
    If `landing` is set, rows ingested by this library are included and the tables under `root` are optional.
    """

    spark: SparkSession
    root: str
    landing: Landing | None = None
    loaded_before: date | None = None

    def before(self, cutoff: date) -> Bronze:
        """Return a copy limited to rows loaded before a date or timestamp, for backfills and replays."""
        return replace(self, loaded_before=cutoff)

    def read(self, feed: Feed, load_dates: Collection[str] | None = None) -> DataFrame:
        """Read the feed with its declared schema, optionally filtered to `load_dates` (ISO date strings)."""
        source_dfs = (
            [self._read_given(feed, load_dates)] if self._is_given(feed) else []
        )
        if self.landing:
            source_dfs.append(self.landing.rows(feed, load_dates))
        df = reduce(DataFrame.unionByName, source_dfs)
        if load_dates is not None:
            df = df.filter(
                is_on_dates("_loaded_at", map(date.fromisoformat, load_dates))
            )
        if self.loaded_before:
            df = df.filter(F.col("_loaded_at") < timestamp_literal(self.loaded_before))
        return df

    def watched_paths(self, feed: Feed) -> list[str]:
        """Return the paths a stream should monitor for the feed's new Parquet files."""
        external_paths = [self.path(feed.table)] if self._is_given(feed) else []
        return (
            [*external_paths, self.landing.file_pattern(feed)]
            if self.landing
            else external_paths
        )

    def calendar(self) -> DataFrame:
        """Read the calendar seed as strings from `raw_calendar.csv`, falling back to its Parquet copy."""
        if Folder(self.spark, self.root).has(f"{CALENDAR}.csv"):
            return read_seed(self.spark, f"{self.root}/{CALENDAR}.csv")
        schema = ", ".join(f"{name} string" for name in CALENDAR_TYPES)
        return self.spark.read.schema(schema).parquet(self.path(CALENDAR))

    def path(self, table: str) -> str:
        """Return the expected path of a raw table under `root`."""
        return f"{self.root}/{table}.parquet"

    def _is_given(self, feed: Feed) -> bool:
        return self.landing is None or Folder(self.spark, self.root).has(
            f"{feed.table}.parquet"
        )

    def _read_given(self, feed: Feed, load_dates: Collection[str] | None) -> DataFrame:
        df = self.spark.read.schema(feed.schema).parquet(self.path(feed.table))
        partition_columns = df.columns[len(feed.schema) :]
        if load_dates is not None and LOAD_DATE in partition_columns:
            df = df.filter(F.col(LOAD_DATE).cast("string").isin(list(load_dates)))
        return df.drop(*partition_columns) if partition_columns else df


def count_rows_per_load_date(raw_df: DataFrame) -> dict[str, int]:
    """Return a feed's row counts keyed by ISO load date. Only the `_loaded_at` column is read."""
    counts_df = raw_df.groupBy(F.col("_loaded_at").cast("date")).count()
    return {
        load_date.isoformat(): row_count
        for load_date, row_count in sorted(counts_df.collect())
    }
