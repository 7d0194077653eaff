"""Impute missing recording sizes from the storage used per participant-minute by each recording type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.models.rules import (
    MAX_DURATION_SECONDS,
    MAX_PARTICIPANTS,
    MAX_STORAGE_MB,
)
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.ranking import compute_median_bounds

# Rates have high cardinality and cluster around the median, so they need finer buckets than durations.
_RATE_RESOLUTION = 2**15


def compute_storage_rates(fact_df: DataFrame) -> DataFrame:
    """Compute the exact median MB per participant-minute by recording type. It is robust to bad participant counts."""
    training_df = _filter_valid_recordings(fact_df).filter(
        F.col("storage_mb").between(0, MAX_STORAGE_MB)
    )
    rate = F.try_divide("storage_mb", "participant_minutes")
    return compute_median_bounds(
        training_df, ["recording_type"], rate, _RATE_RESOLUTION
    ).selectExpr(
        "recording_type",
        "value_count AS training_rows",
        "(lower_middle + upper_middle) / 2 AS mb_per_participant_minute",
    )


def estimate_storage(fact_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Estimate storage for valid recordings with no size. The estimate is null for types missing from `rates_df`."""
    return join_lookup(
        _filter_valid_recordings(fact_df).filter("storage_mb IS NULL"),
        rates_df,
        ["recording_type"],
    ).selectExpr(
        "recording_sk",
        "recording_type",
        "coalesce(training_rows, 0) AS training_rows",
        "mb_per_participant_minute",
        "mb_per_participant_minute * participant_minutes AS estimated_storage_mb",
    )


def _filter_valid_recordings(fact_df: DataFrame) -> DataFrame:
    return fact_df.filter(
        f"duration_seconds BETWEEN 1 AND {MAX_DURATION_SECONDS} AND participant_count BETWEEN 1 AND {MAX_PARTICIPANTS}"
    ).withColumn(
        "participant_minutes", F.expr("double(duration_minutes * participant_count)")
    )
