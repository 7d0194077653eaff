"""Gold layer: the user and studio dimensions and the recording fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.functions.dates import timestamp_literal
from sessionmart.functions.numbers import to_amount, null_to_zero
from sessionmart.models import rules
from sessionmart.operators.latest import latest_per_key
from sessionmart.operators.lookup import join_lookup


def latest_active_subscription(subscriptions: DataFrame) -> DataFrame:
    """Return each user's latest active subscription, with their active subscription count and the MRR of the others.

    Subscriptions are ordered by start date, with null treated as the latest. The highest ID breaks ties.
    """
    output_cols = [
        "user_sk",
        "subscription_nk",
        "plan_type",
        "billing_cycle",
        "start_date",
        "mrr_usd_normalised",
    ]
    active = subscriptions.filter("is_active").selectExpr(
        *output_cols, "start_date IS NULL AS is_undated"
    )
    latest = latest_per_key(
        active,
        ["user_sk"],
        ["is_undated", "start_date", "subscription_nk"],
        active_subscriptions=F.count("*"),
        active_mrr_usd=F.sum("mrr_usd_normalised"),
    )
    other_mrr = to_amount(
        null_to_zero("active_mrr_usd") - null_to_zero("mrr_usd_normalised")
    )
    return latest.select(
        *output_cols, "active_subscriptions", other_mrr.alias("other_mrr_usd")
    )


def dim_user(users: DataFrame, subscriptions: DataFrame, clock: Clock) -> DataFrame:
    """Build the user dimension with each user's current state, plan tier and latest active subscription."""
    latest_subscriptions = latest_active_subscription(subscriptions).selectExpr(
        "user_sk",
        "plan_type AS active_plan_type",
        "mrr_usd_normalised AS current_mrr_usd",
        "billing_cycle AS active_billing_cycle",
    )
    accounts = users.select(
        "user_sk",
        "user_nk",
        "email",
        "display_name",
        "plan_type",
        "plan_status",
        "country_code",
        rules.plan_tier("plan_type").alias("plan_tier"),
        "created_at",
        "updated_at",
    )
    return accounts.join(latest_subscriptions, "user_sk", "left").withColumn(
        "dwh_updated_at", timestamp_literal(clock.run_time)
    )


def dim_studio(studios: DataFrame, users: DataFrame, clock: Clock) -> DataFrame:
    """Build the studio dimension with owner attributes from `dim_user`, which are null if the owner is not found."""
    owners = users.selectExpr(
        "user_sk",
        "email AS owner_email",
        "display_name AS owner_name",
        "plan_tier AS owner_plan_tier",
        "country_code",
    )
    return join_lookup(studios, owners, ["user_sk"]).select(
        "studio_sk",
        "studio_nk",
        "studio_name",
        "plan_type",
        "owner_email",
        "owner_name",
        "owner_plan_tier",
        "country_code",
        "created_at",
        "updated_at",
        timestamp_literal(clock.run_time).alias("dwh_updated_at"),
    )


def fact_recording(recordings: DataFrame, clock: Clock) -> DataFrame:
    """Build the fact table with one row per completed recording.

    Dimensions are not joined, so orphaned rows are retained for data quality checks to detect.
    """
    return recordings.select(
        "recording_sk",
        "studio_sk",
        "host_user_sk",
        "date_key",
        "recording_nk",
        "session_title",
        "recording_type",
        "status",
        "duration_seconds",
        "duration_minutes",
        "participant_count",
        "storage_mb",
        rules.duration_bucket("duration_seconds").alias("duration_bucket"),
        "started_at",
        "ended_at",
        "silver_loaded_at",
        timestamp_literal(clock.run_time).alias("gold_loaded_at"),
    )
