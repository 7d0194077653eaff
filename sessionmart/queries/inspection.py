"""Inspect individual transformations between the raw data and the warehouse to trace a value's lineage."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.clock import REPORTING_CLOCK, Clock
from sessionmart.functions.casts import (
    safe_date,
    safe_decimal,
    safe_integer,
    safe_timestamp,
)
from sessionmart.functions.dates import days_since, seconds_between, within_last_days
from sessionmart.functions.keys import nullable_surrogate_key, surrogate_key
from sessionmart.functions.numbers import null_to_zero
from sessionmart.models import calendar, gold
from sessionmart.models.silver import stg_users
from sessionmart.models.versions import get_latest_versions
from sessionmart.operators.merge import filter_incremental_rows
from sessionmart.operators.ranking import with_ranks
from sessionmart.quality import profiling
from sessionmart.queries.inputs import derive_relations
from sessionmart.session import materialize
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.feeds import FEEDS, PARTICIPANTS, RECORDINGS, USERS


def bronze_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, blanks and maximum length for every string column in bronze."""
    bronze = Bronze(spark, source)
    return reduce(
        DataFrame.union,
        (profiling.profile_text(bronze.read(feed), feed.table) for feed in FEEDS),
    )


def user_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw user email, name, plan, status and country value with its cleaned value and frequency."""
    columns = ["email", "display_name", "plan_type", "plan_status", "country_code"]
    return profiling.profile_raw_values(
        Bronze(spark, source).read(USERS),
        {name: stg_users.columns[name] for name in columns},
    )


def typed_recordings(spark: SparkSession, source: str) -> DataFrame:
    """Cast the timestamp and numeric columns of the raw recordings; unparseable values become null."""
    raw_df = Bronze(spark, source).read(RECORDINGS)
    return raw_df.select(
        "raw_id",
        safe_timestamp("started_at").alias("started_at"),
        safe_timestamp("ended_at").alias("ended_at"),
        safe_date("started_at").alias("start_date"),
        safe_integer("duration_seconds").alias("duration_seconds"),
        safe_integer("participant_count").alias("participant_count"),
        safe_decimal("storage_mb").alias("storage_mb"),
    )


def recovered_times(spark: SparkSession, source: str) -> DataFrame:
    """Return every raw timestamp that is not ISO-8601, with its detected format and parsed value."""
    return profiling.recover_timestamps(Bronze(spark, source))


def participant_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the single-column, composite, nullable and SHA-256 surrogate keys for each raw participant row."""
    raw_df = Bronze(spark, source).read(PARTICIPANTS)
    return raw_df.select(
        "raw_id",
        "recording_id",
        "user_id",
        surrogate_key("raw_id").alias("participant_sk"),
        surrogate_key("recording_id").alias("recording_sk"),
        surrogate_key("recording_id", "user_id").alias("seat_sk"),
        nullable_surrogate_key("user_id").alias("user_sk"),
        surrogate_key("recording_id", algorithm="sha256").alias("recording_sk_sha256"),
    )


def newest_recording_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest raw version and the version count of each recording, regardless of status."""
    raw_df = Bronze(spark, source).read(RECORDINGS)
    return get_latest_versions(raw_df, RECORDINGS, version_count=F.count("*")).select(
        *raw_df.columns, "version_count"
    )


def unread_recordings(
    spark: SparkSession,
    source: str,
    read_before: date = date(2026, 6, 1),
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the raw recordings an incremental run must read if its target holds the loads before `read_before`."""
    bronze = Bronze(spark, source)
    return filter_incremental_rows(
        bronze.read(RECORDINGS),
        bronze.before(read_before).read(RECORDINGS),
        "_loaded_at",
        lookback,
    )


def recording_times(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return each recording's elapsed time, date key and age, and whether the elapsed and reported durations match."""
    elapsed = seconds_between("started_at", "ended_at")
    return derive_relations(spark, source)["fact_recording"].select(
        "recording_sk",
        elapsed.alias("elapsed_seconds"),
        (elapsed == F.col("duration_seconds")).alias("duration_agrees"),
        "date_key",
        days_since("started_at", clock.today).alias("days_since_start"),
        within_last_days("started_at", clock.today, 90).alias("in_last_90_days"),
    )


def recording_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank recordings by storage and by duration across the whole fact table, treating nulls as 0."""
    recordings = derive_relations(spark, source)["fact_recording"].select(
        "recording_sk", "storage_mb", "duration_seconds"
    )
    metrics = {
        "rank_by_storage": null_to_zero("storage_mb"),
        "rank_by_duration": null_to_zero("duration_seconds"),
    }
    return with_ranks(materialize(recordings), metrics)


def latest_active_subscription(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return the subscription `dim_user` uses for each user, with the MRR of their other active subscriptions."""
    return gold.latest_active_subscription(
        derive_relations(spark, source, clock)["stg_subscriptions"]
    )


def calendar_extension(
    spark: SparkSession,
    source: str,
    first_day: date = calendar.FIRST_DAY,
    last_day: date = date(2035, 12, 31),
) -> DataFrame:
    """Generate the missing date dimension rows needed to cover all recordings and the given date range."""
    tables = derive_relations(spark, source)
    return calendar.generate_missing_days(
        tables["dim_date"], tables["fact_recording"], first_day, last_day
    )
