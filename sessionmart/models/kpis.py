"""The five KPI views used by dashboards.

The fact table has one row per recording, so session counts are row counts. It is always aggregated before joining to
the user or studio dimension, which avoids join skew from high-volume hosts or studios.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.functions.dates import days_since
from sessionmart.functions.numbers import (
    to_amount,
    mb_to_gb,
    null_to_zero,
    rounded_ratio,
    sum_as_decimal,
)
from sessionmart.models.rules import MONTHS_PER_YEAR
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.ranking import compute_median_bounds, with_ranks

CHURN_WINDOW_DAYS = 90
MONTH_COLUMNS = ["year", "month_num", "month_name", "year_month"]
REVENUE_SEGMENT_COLUMNS = ["plan_type", "billing_cycle", "plan_tier", "country_code"]


def with_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add month columns from the calendar, dropping recordings with no matching date."""
    return fact.join(calendar.select("date_key", *MONTH_COLUMNS), "date_key")


def monthly_recording_activity(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sessions, hosts, studios, durations and storage by month and recording type. All metrics are exact."""
    sessions = with_month(fact, calendar).withColumn(
        "segment", F.struct(*MONTH_COLUMNS, "recording_type")
    )
    totals = sessions.groupBy("segment").agg(
        F.count("*").alias("total_sessions"),
        F.count_distinct("host_user_sk").alias("unique_hosts"),
        F.count_distinct("studio_sk").alias("active_studios"),
        to_amount(sum_as_decimal("participant_count"), 0).alias("total_participants"),
        F.sum("duration_minutes").alias("minutes"),
        F.sum("storage_mb").alias("megabytes"),
    )
    return totals.join(
        compute_median_bounds(sessions, ["segment"], "duration_minutes"),
        "segment",
        "left",
    ).select(
        "segment.*",
        "total_sessions",
        "unique_hosts",
        "active_studios",
        "total_participants",
        rounded_ratio("minutes", "value_count", 1).alias("avg_duration_minutes"),
        to_amount(F.expr("(lower_middle + upper_middle) / 2"), 1).alias(
            "median_duration_minutes"
        ),
        to_amount("megabytes").alias("total_storage_mb"),
        mb_to_gb("megabytes").alias("total_storage_gb"),
    )


def user_engagement(users: DataFrame, fact: DataFrame, clock: Clock) -> DataFrame:
    """Return each user's lifetime hosting activity and days since last session, including users with no sessions."""
    host_metrics = fact.groupBy(F.col("host_user_sk").alias("user_sk")).agg(
        F.count("*").alias("sessions"),
        F.sum("duration_minutes").alias("minutes"),
        sum_as_decimal("participant_count").alias("participants"),
        F.count("participant_count").alias("head_counts"),
        F.max("started_at").alias("last_session_at"),
    )
    return users.join(host_metrics, "user_sk", "left").select(
        "user_sk",
        "user_nk",
        "email",
        "display_name",
        "plan_tier",
        "plan_type",
        "country_code",
        "current_mrr_usd",
        null_to_zero("sessions").alias("lifetime_sessions"),
        to_amount(null_to_zero("minutes"), 1).alias("total_minutes_recorded"),
        rounded_ratio("participants", "head_counts", 1).alias(
            "avg_participants_per_session"
        ),
        "last_session_at",
        days_since("last_session_at", clock.today).alias("days_since_last_session"),
    )


def get_paying_users(users: DataFrame) -> DataFrame:
    """Return the revenue segment and MRR of each active user with positive MRR.

    `plan_type` comes from the account, not the subscription.
    """
    paying_users = users.filter("plan_status = 'active' AND current_mrr_usd > 0")
    return paying_users.withColumnRenamed(
        "active_billing_cycle", "billing_cycle"
    ).select(*REVENUE_SEGMENT_COLUMNS, "current_mrr_usd")


def compute_revenue_metrics(segments: DataFrame) -> DataFrame:
    """Compute MRR, ARPU and estimated ARR from each segment's `payers` and monthly `revenue`."""
    revenue = F.col("revenue").cast("decimal(30,2)")
    return segments.select(
        *REVENUE_SEGMENT_COLUMNS,
        F.col("payers").alias("paying_users"),
        to_amount(revenue).alias("total_mrr_usd"),
        rounded_ratio(revenue, "payers", 2).alias("arpu_usd"),
        to_amount(revenue * MONTHS_PER_YEAR).alias("arr_usd_estimate"),
    )


def mrr_summary(users: DataFrame) -> DataFrame:
    """Aggregate paying users and monthly and annual recurring revenue by plan, billing cycle, tier and country."""
    segments = get_paying_users(users).groupBy(*REVENUE_SEGMENT_COLUMNS)
    return compute_revenue_metrics(
        segments.agg(
            F.count("*").alias("payers"), F.sum("current_mrr_usd").alias("revenue")
        )
    )


def get_recent_cancellations(
    subscriptions: DataFrame, clock: Clock, days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Return subscriptions that ended in the last `days` days and have a cancellation reason."""
    return (
        subscriptions.filter("NOT is_active AND cancellation_reason IS NOT NULL")
        .selectExpr(
            "subscription_sk",
            "user_sk",
            "plan_type AS churned_plan",
            "mrr_usd_normalised AS lost_mrr_usd",
            "end_date AS churn_date",
            "cancellation_reason",
        )
        .withColumn("days_since_churn", days_since("churn_date", clock.today))
        .filter(F.col("days_since_churn") <= days)
    )


def churned_users(
    subscriptions: DataFrame,
    engagement: DataFrame,
    clock: Clock,
    days: int = CHURN_WINDOW_DAYS,
) -> DataFrame:
    """Return one row per recent cancellation by a known user, with lost MRR and the user's lifetime usage.

    `engagement` has a row for every user, so a single join provides both account attributes and usage metrics.
    """
    return join_lookup(
        get_recent_cancellations(subscriptions, clock, days),
        engagement,
        ["user_sk"],
        "inner",
    ).select(
        "user_sk",
        "email",
        "display_name",
        "plan_tier",
        "country_code",
        "churned_plan",
        "lost_mrr_usd",
        "churn_date",
        "cancellation_reason",
        "days_since_churn",
        "lifetime_sessions",
        "total_minutes_recorded",
    )


def aggregate_studio_usage(studios: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each studio's lifetime usage and owner, including studios with no recordings."""
    studio_metrics = fact.groupBy("studio_sk").agg(
        F.count("*").alias("sessions"),
        F.sum("duration_minutes").alias("minutes"),
        F.count("duration_minutes").alias("timed_sessions"),
        F.sum("storage_mb").alias("megabytes"),
        F.max("started_at").alias("last_session_at"),
    )
    return studios.join(studio_metrics, "studio_sk", "left").select(
        "studio_sk",
        "studio_nk",
        "studio_name",
        "owner_email",
        "owner_name",
        "owner_plan_tier",
        "country_code",
        null_to_zero("sessions").alias("total_sessions"),
        to_amount(null_to_zero("minutes")).alias("total_minutes"),
        rounded_ratio("minutes", "timed_sessions", 1).alias("avg_session_minutes"),
        to_amount(null_to_zero("megabytes")).alias("total_storage_mb"),
        mb_to_gb(null_to_zero("megabytes")).alias("total_storage_gb"),
        "last_session_at",
    )


def rank_studios(usage: DataFrame) -> DataFrame:
    """Add session and storage ranks to the output of `aggregate_studio_usage`. Ties share a rank and leave a gap."""
    metrics = {
        "rank_by_sessions": "total_sessions",
        "rank_by_storage": "total_storage_mb",
    }
    return with_ranks(usage, metrics).withColumns(
        {name: F.col(name).cast("int") for name in metrics}
    )


def studio_leaderboard(studios: DataFrame, fact: DataFrame) -> DataFrame:
    """Rank all studios by session count and by storage."""
    return rank_studios(aggregate_studio_usage(studios, fact))
