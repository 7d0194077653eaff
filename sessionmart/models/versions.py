"""Deduplicate raw records to the latest version per id.

Versions are ordered by business time, then load time, then file name and the raw text of every other column, with
nulls sorting lowest. This is a total order, so the result does not depend on how rows are split into batches.
"""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.casts import safe_date, safe_timestamp
from sessionmart.operators.latest import latest_per_key
from sessionmart.sources.feeds import Feed

BUSINESS_TIME = "_business_time"


@cache
def business_time(feed: Feed) -> Column:
    """Return a version's effective timestamp as reported by the source, or null if it is missing or unparseable."""
    if feed.versioned_by is None:
        return F.lit(None).cast("timestamp_ntz")
    if feed.versioned_by in feed.date_columns:
        return safe_date(feed.versioned_by).cast("timestamp_ntz")
    return safe_timestamp(feed.versioned_by)


def get_tie_breaker_columns(feed: Feed) -> list[str]:
    """Return the string columns that break ties between versions with the same business time and load time."""
    return ["_filename", *(name for name in feed.columns if name != "raw_id")]


def parsed_column_name(time_column: str) -> str:
    """Return the name `get_latest_versions` gives a parsed time or date column, other than the business time."""
    return f"_parsed_{time_column}"


def get_latest_versions(
    raw_df: DataFrame, feed: Feed, **aggregates: Column
) -> DataFrame:
    """Return the latest raw row per id, with `BUSINESS_TIME` and the other times and dates parsed as timestamps.

    Ids are matched exactly, and rows with a null id are dropped. Timestamps are parsed inside the aggregation because
    Spark would inline the parsing from a later projection into every filter and join condition that uses it.
    """
    timestamp_parsers = {
        parsed_column_name(name): partial(_parse_version_timestamp, name)
        for name in (*feed.time_columns, *feed.date_columns)
        if name != feed.versioned_by
    }
    versions_df = raw_df.filter("raw_id IS NOT NULL").withColumn(
        BUSINESS_TIME, business_time(feed)
    )
    order_columns = [BUSINESS_TIME, "_loaded_at", *get_tie_breaker_columns(feed)]
    return latest_per_key(
        versions_df, ["raw_id"], order_columns, **timestamp_parsers, **aggregates
    )


def _parse_version_timestamp(name: str, version: Column) -> Column:
    return safe_timestamp(version[name])
