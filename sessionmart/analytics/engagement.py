"""Engagement metrics: recent host and studio activity, and retention by sign-up cohort."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.functions.dates import (
    date_to_key,
    days_since,
    format_month_index,
    month_index,
    within_last_days,
)
from sessionmart.functions.numbers import (
    to_amount,
    null_to_zero,
    rounded_ratio,
    sum_amount,
)
from sessionmart.models.kpis import CHURN_WINDOW_DAYS, get_recent_cancellations
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.ranking import with_ranks
from sessionmart.session import materialize

RECENT_DAYS = 30


class TierThresholds(NamedTuple):
    """Minimum number of recent sessions for each engagement tier."""

    power: int = 8
    active: int = 3
    casual: int = 1

    def tier(self, session_count: Column) -> Column:
        """Return the tier label for a recent session count."""
        return (
            F.when(session_count >= self.power, "Power User")
            .when(session_count >= self.active, "Active")
            .when(session_count >= self.casual, "Casual")
            .otherwise("Dormant")
        )


DEFAULT_TIER_THRESHOLDS = TierThresholds()


def get_recent_activity(
    fact: DataFrame, key: str, clock: Clock, days: int = RECENT_DAYS
) -> DataFrame:
    """Return `total_sessions` per host or studio, plus the count and minutes of those started in the last `days` days."""
    return (
        fact.withColumn("is_recent", within_last_days("started_at", clock.today, days))
        .groupBy(key)
        .agg(
            F.count("*").alias("total_sessions"),
            F.count_if("is_recent").alias(f"sessions_{days}d"),
            sum_amount(F.expr("IF(is_recent, duration_minutes, NULL)")).alias(
                f"minutes_{days}d"
            ),
        )
    )


def get_studio_activity(
    studios: DataFrame, fact: DataFrame, clock: Clock, days: int = RECENT_DAYS
) -> DataFrame:
    """Return every studio's recent activity and its rank by lifetime session count."""
    sessions_col = f"sessions_{days}d"
    minutes_col = f"minutes_{days}d"
    activity = studios.join(
        get_recent_activity(fact, "studio_sk", clock, days), "studio_sk", "left"
    ).select(
        "studio_sk",
        "studio_name",
        null_to_zero("total_sessions").alias("total_sessions"),
        null_to_zero(sessions_col).alias(sessions_col),
        to_amount(null_to_zero(minutes_col)).alias(minutes_col),
    )
    return with_ranks(materialize(activity), {"rank": "total_sessions"}).selectExpr(
        "studio_sk",
        "studio_name",
        "total_sessions",
        "int(rank) AS rank_by_sessions",
        sessions_col,
        minutes_col,
    )


def engagement_tiers(
    users: DataFrame,
    fact: DataFrame,
    clock: Clock,
    thresholds: TierThresholds = DEFAULT_TIER_THRESHOLDS,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Assign every user in `dim_user` an engagement tier based on the sessions they hosted recently."""
    activity = (
        _filter_recent_sessions(fact, clock, days)
        .groupBy(F.col("host_user_sk").alias("user_sk"))
        .count()
    )
    session_count = null_to_zero("count")
    return users.join(activity, "user_sk", "left").select(
        "user_sk",
        "plan_tier",
        session_count.alias(f"sessions_{days}d"),
        thresholds.tier(session_count).alias("engagement_tier"),
    )


def pre_churn_tiers(
    subscriptions: DataFrame,
    users: DataFrame,
    fact: DataFrame,
    clock: Clock,
    thresholds: TierThresholds = DEFAULT_TIER_THRESHOLDS,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return each recent cancellation by a known user with their engagement tier over the `days` days up to it.

    Both sides are reduced to one row per user and day and joined on that key, so users with many sessions or
    cancellations do not cause a join explosion.
    """
    churn_keys = ["user_sk", "churn_date"]
    cancellations = get_recent_cancellations(subscriptions, clock)
    churn_dates = (
        cancellations.select(*churn_keys).distinct().join(users, "user_sk", "left_semi")
    )
    daily_sessions = (
        _filter_recent_sessions(fact, clock, CHURN_WINDOW_DAYS + days)
        .groupBy(
            F.col("host_user_sk").alias("user_sk"), F.expr("date(started_at) AS day")
        )
        .count()
    )
    pre_churn_activity = (
        churn_dates.selectExpr(
            *churn_keys,
            f"explode(sequence(date_sub(churn_date, {days}), churn_date)) AS day",
        )
        .join(daily_sessions, ["user_sk", "day"], "left")
        .groupBy(*churn_keys)
        .agg(null_to_zero(F.sum("count")).alias("sessions_before_churn"))
    )
    return join_lookup(cancellations, pre_churn_activity, churn_keys, "inner").select(
        "subscription_sk",
        *churn_keys,
        "lost_mrr_usd",
        "sessions_before_churn",
        thresholds.tier(F.col("sessions_before_churn")).alias("pre_churn_tier"),
    )


def compute_cohort_retention(
    users: DataFrame, fact: DataFrame, clock: Clock
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that hosted a recording in that month and each later month."""
    user_cohorts = users.select("user_sk", month_index("created_at").alias("cohort"))
    active_months = (
        fact.filter(days_since("started_at", clock.today) >= 0)
        .select(
            F.col("host_user_sk").alias("user_sk"),
            month_index("started_at").alias("month"),
        )
        .distinct()
    )
    active_counts = (
        active_months.join(user_cohorts, "user_sk")
        .filter("month >= cohort")
        .groupBy("cohort", F.expr("month - cohort AS months_since_signup"))
        .agg(F.count("*").alias("active_users"))
    )
    return active_counts.join(
        user_cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_users")), "cohort"
    ).select(
        format_month_index("cohort").alias("cohort_month"),
        "months_since_signup",
        "cohort_users",
        "active_users",
        rounded_ratio("active_users", "cohort_users", 4)
        .cast("decimal(5,4)")
        .alias("retention"),
    )


def _filter_recent_sessions(fact: DataFrame, clock: Clock, days: int) -> DataFrame:
    """Filter to the last `days` days on `date_key`, so Parquet statistics let the fact table scan skip other months."""
    start_date = clock.today - timedelta(days=days)
    return fact.filter(
        F.col("date_key").between(date_to_key(start_date), date_to_key(clock.today))
    )
