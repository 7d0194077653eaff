"""User plan history (SCD Type 2), reconstructed from all raw record versions rather than from snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.models.silver import stg_users
from sessionmart.models.versions import business_time, get_tie_breaker_columns
from sessionmart.operators.history import build_validity_periods
from sessionmart.operators.latest import latest_per_key
from sessionmart.sources.feeds import USERS

PLAN_VERSION_KEY = ["user_sk", "updated_at"]
_PLAN_COLUMNS = ["plan_type", "plan_status"]


def extract_plan_versions(raw_users: DataFrame) -> DataFrame:
    """Return each user's plan and status at every valid update timestamp, using the silver layer's tie-breakers."""
    versions = raw_users.filter("raw_id IS NOT NULL").select(
        *(stg_users.columns[name] for name in ["user_sk", *_PLAN_COLUMNS]),
        business_time(USERS).alias("updated_at"),
        F.struct("_loaded_at", *get_tie_breaker_columns(USERS)).alias("precedence"),
    )
    return latest_per_key(
        versions.filter("updated_at IS NOT NULL"), PLAN_VERSION_KEY, ["precedence"]
    )


def preferred_versions(
    stored: DataFrame, arrived: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming versions that are new or take precedence over the stored version with the same key."""
    stored_precedence = stored.select(*keys, F.col("precedence").alias("rival"))
    joined = arrived.join(stored_precedence, list(keys), "left")
    return joined.filter("rival IS NULL OR precedence > rival").select(*arrived.columns)


def build_plan_history(versions: DataFrame) -> DataFrame:
    """Return one row per user and period of unchanged plan and status.

    Each user's periods are contiguous, and the last is open-ended.
    """
    return build_validity_periods(
        versions, "user_sk", "updated_at", _PLAN_COLUMNS
    ).selectExpr(
        "user_sk",
        "valid_from",
        "valid_to",
        *_PLAN_COLUMNS,
        "previous.plan_type AS previous_plan_type",
    )
