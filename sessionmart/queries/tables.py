"""Build a single table and its upstream dependencies, then read it back."""

from pyspark.sql import DataFrame, SparkSession

from sessionmart.clock import REPORTING_CLOCK, Clock
from sessionmart.plans.history import backfill_plan_history
from sessionmart.plans.warehouse import Warehouse
from sessionmart.queries.inputs import build_relations
from sessionmart.sources.bronze import Bronze


def build_table(
    spark: SparkSession,
    source: str,
    name: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Update only the named table and its upstream dependencies, and return the table."""
    return build_relations(spark, source, [name], clock, location)[name]


def stg_users(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Return one cleaned, typed row per user."""
    return build_table(spark, source, "stg_users", clock, location)


def stg_studios(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Return one cleaned, typed row per studio."""
    return build_table(spark, source, "stg_studios", clock, location)


def stg_recordings(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Return one typed row per completed recording, with its duration and date key."""
    return build_table(spark, source, "stg_recordings", clock, location)


def stg_participants(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Return the participants of each recording. Anonymous guests have no user key."""
    return build_table(spark, source, "stg_participants", clock, location)


def stg_subscriptions(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Return one typed row per subscription, with its monthly recurring revenue (MRR) and active flag."""
    return build_table(spark, source, "stg_subscriptions", clock, location)


def dim_user(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Return each user with their plan tier and latest active subscription."""
    return build_table(spark, source, "dim_user", clock, location)


def dim_studio(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Return each studio with its owner's email, name, tier and country."""
    return build_table(spark, source, "dim_studio", clock, location)


def fact_recording(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Return the keys, measures and duration bucket for each completed recording."""
    return build_table(spark, source, "fact_recording", clock, location)


def user_history_backfill(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Backfill the validity periods of each user's plan and status from all raw record versions."""
    return backfill_plan_history(Warehouse(spark, location), Bronze(spark, source))
