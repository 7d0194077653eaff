"""Engagement, revenue, usage and user network analytics, computed directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from sessionmart.analytics import attendance, engagement, network, revenue, usage
from sessionmart.analytics.engagement import (
    DEFAULT_TIER_THRESHOLDS,
    RECENT_DAYS,
    TierThresholds,
)
from sessionmart.clock import REPORTING_CLOCK, Clock
from sessionmart.models.history import build_plan_history, extract_plan_versions
from sessionmart.models.versions import get_latest_versions
from sessionmart.queries.inputs import derive_relations
from sessionmart.sources.feeds import RECORDINGS


def host_activity(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return sessions and minutes per host over the last `days` days."""
    recordings = derive_relations(spark, source, clock)["fact_recording"]
    return engagement.get_recent_activity(recordings, "host_user_sk", clock, days).drop(
        "total_sessions"
    )


def studio_activity(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return each studio's activity over the last `days` days, with its lifetime rank."""
    tables = derive_relations(spark, source, clock)
    return engagement.get_studio_activity(
        tables["stg_studios"], tables["fact_recording"], clock, days
    )


def engagement_tiers(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    cuts: TierThresholds = DEFAULT_TIER_THRESHOLDS,
) -> DataFrame:
    """Classify each user as Power User, Active, Casual or Dormant based on recent sessions."""
    tables = derive_relations(spark, source, clock)
    return engagement.engagement_tiers(
        tables["dim_user"], tables["fact_recording"], clock, cuts
    )


def pre_churn_tiers(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    cuts: TierThresholds = DEFAULT_TIER_THRESHOLDS,
) -> DataFrame:
    """Return each recently churned user's engagement tier for the 30 days up to cancellation."""
    tables = derive_relations(spark, source, clock)
    subscriptions, users, recordings = (
        tables[name] for name in ("stg_subscriptions", "stg_users", "fact_recording")
    )
    return engagement.pre_churn_tiers(subscriptions, users, recordings, clock, cuts)


def signup_cohort_retention(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return the share of each monthly sign-up cohort that still hosts recordings in later months."""
    tables = derive_relations(spark, source, clock)
    return engagement.compute_cohort_retention(
        tables["stg_users"], tables["fact_recording"], clock
    )


def mrr_monthly_movements(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return opening, new, expansion, contraction, churned and closing MRR per month."""
    tables = derive_relations(spark, source, clock)
    return revenue.compute_mrr_movements(
        revenue.get_paid_terms(tables["stg_subscriptions"], tables["stg_users"]), clock
    )


def revenue_retention(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return net and gross revenue retention per plan, relative to its users' revenue a year ago."""
    tables = derive_relations(spark, source, clock)
    return revenue.revenue_retention(
        revenue.get_paid_terms(tables["stg_subscriptions"], tables["stg_users"]), clock
    )


def plan_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return plan upgrades and downgrades per month."""
    return revenue.plan_transitions(
        build_plan_history(
            extract_plan_versions(derive_relations(spark, source)["raw_users"])
        )
    )


def winback_candidates(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return a ranked win-back list of users who recently cancelled a paid subscription and have no other."""
    tables = derive_relations(spark, source, clock)
    return revenue.winback_candidates(
        tables["kpi_churned_users"], tables["stg_subscriptions"]
    )


def usage_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate usage for every combination of month, recording type, duration bucket and host tier."""
    tables = derive_relations(spark, source)
    return usage.usage_cube(
        tables["fact_recording"], tables["dim_user"], tables["dim_date"]
    )


def usage_by_plan_at_time(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly usage by the host's plan at recording time and their current plan."""
    tables = derive_relations(spark, source)
    return usage.aggregate_usage_by_plan(
        tables["fact_recording"],
        extract_plan_versions(tables["raw_users"]),
        tables["stg_users"],
    )


def peak_concurrent_recordings(spark: SparkSession, source: str) -> DataFrame:
    """Return the peak number of concurrent recordings per day."""
    return usage.compute_peak_concurrency(
        derive_relations(spark, source)["fact_recording"]
    )


def recording_failure_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly session outcomes, including the failed and incomplete sessions excluded from silver."""
    return usage.compute_failure_rates(
        get_latest_versions(
            derive_relations(spark, source)["raw_recordings"], RECORDINGS
        )
    )


def approx_monthly_activity(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly activity at lower cost, using approximate distinct counts and duration percentiles."""
    tables = derive_relations(spark, source)
    return usage.approximate_monthly_activity(
        tables["fact_recording"], tables["dim_date"]
    )


def approx_rolling_attendees(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Estimate the rolling 30-day distinct attendee count for each day, including guests."""
    tables = derive_relations(spark, source, clock)
    return attendance.rolling_attendees(
        tables["stg_participants"], tables["dim_date"], clock
    )


def user_attendance(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's attendance metrics across all participant roles."""
    tables = derive_relations(spark, source)
    return attendance.user_attendance(
        tables["stg_users"], tables["stg_participants"], tables["fact_recording"]
    )


def guest_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Return users who were anonymous guests before signing up, with the host of the first recording they joined."""
    tables = derive_relations(spark, source)
    return network.guest_conversion(
        tables["stg_users"], tables["stg_participants"], tables["fact_recording"]
    )


def referral_chains(spark: SparkSession, source: str) -> DataFrame:
    """Build referral chains by linking each sign-up to the host whose recording they joined as a guest."""
    return network.referral_chains(
        derive_relations(spark, source)["stg_users"], guest_conversion(spark, source)
    )


def collaboration_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return the connected components of registered users linked by shared recordings."""
    tables = derive_relations(spark, source)
    return network.find_collaboration_groups(
        tables["stg_participants"], tables["fact_recording"]
    )
