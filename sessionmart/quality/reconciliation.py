"""Reconcile metrics across tables and explain the discrepancies."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.numbers import null_to_zero, sum_amount
from sessionmart.models.gold import latest_active_subscription
from sessionmart.quality.checks import Tables

# View -> (session count column, foreign key, dimension, dimension key) for the join that can drop recordings.
_KPI_JOIN_SPECS = {
    "kpi_monthly_recording_activity": (
        "total_sessions",
        "date_key",
        "dim_date",
        "date_key",
    ),
    "kpi_user_engagement": ("lifetime_sessions", "host_user_sk", "dim_user", "user_sk"),
    "kpi_studio_leaderboard": (
        "total_sessions",
        "studio_sk",
        "dim_studio",
        "studio_sk",
    ),
}


def reconcile_kpis(tables: Tables) -> DataFrame:
    """Return each KPI view's session count, plus the sessions and storage dropped by unmatched dimension keys.

    Reported and dropped sessions are computed independently, so comparing their sum with the fact table's row count
    validates the view.
    """
    return reduce(
        DataFrame.union,
        (_reconcile_kpi(tables, view, *spec) for view, spec in _KPI_JOIN_SPECS.items()),
    )


def _reconcile_kpi(
    tables: Tables,
    view: str,
    sessions_col: str,
    fact_key: str,
    dim_table: str,
    dim_key: str,
) -> DataFrame:
    fact_counts = (
        tables["fact_recording"]
        .groupBy(F.col(fact_key).alias(dim_key))
        .agg(F.count("*").alias("in_fact"), F.sum("storage_mb").alias("megabytes"))
        .join(tables[dim_table].selectExpr(dim_key, "true AS known"), dim_key, "left")
        .selectExpr(
            "in_fact",
            "IF(known, NULL, in_fact) AS lost",
            "IF(known, NULL, megabytes) AS lost_megabytes",
        )
    )
    view_counts = tables[view].selectExpr(f"{sessions_col} AS in_view")
    return fact_counts.unionByName(view_counts, allowMissingColumns=True).select(
        F.lit(view).alias("kpi_name"),
        null_to_zero(F.sum("in_fact")).alias("fact_sessions"),
        null_to_zero(F.sum("in_view")).alias("kpi_sessions"),
        null_to_zero(F.sum("lost")).alias("lost_sessions"),
        sum_amount("lost_megabytes").alias("lost_storage_mb"),
    )


def reconcile_revenue(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate active subscriptions and their MRR by `treatment`; the `counted` total matches `kpi_mrr_summary`.

    The summary includes only the latest subscription of each known, active user, and only if its price is positive.
    """
    treatment_expr = """
        CASE
            WHEN plan_status IS NULL THEN 'unknown_user'
            WHEN plan_status != 'active' THEN 'account_not_active'
            WHEN mrr_usd_normalised > 0 THEN 'counted'
            ELSE 'no_positive_price'
        END
    """
    stack_args = f"{treatment_expr}, 1L, CAST(mrr_usd_normalised AS decimal(38,2)), 'not_latest', others, other_mrr_usd"
    return (
        latest_active_subscription(subscriptions)
        .join(users.select("user_sk", "plan_status"), "user_sk", "left")
        .withColumn("others", F.col("active_subscriptions") - 1)
        .selectExpr(f"stack(2, {stack_args}) AS (treatment, subscriptions, mrr_usd)")
        .filter("subscriptions > 0")
        .groupBy("treatment")
        .agg(
            F.sum("subscriptions").alias("subscriptions"),
            sum_amount("mrr_usd").alias("mrr_usd"),
        )
    )


def reconcile_attendance(recordings: DataFrame, participants: DataFrame) -> DataFrame:
    """Compare reported participant counts with the participant bridge table, for recordings in either table."""
    bridge_counts = participants.groupBy("recording_sk").agg(
        F.expr("count(*) AS bridge_count"),
        F.expr("count_if(participant_role = 'host') AS host_count"),
        F.expr("count_if(user_sk IS NULL) AS anonymous_count"),
    )
    reported_counts = recordings.selectExpr(
        "recording_sk", "participant_count AS reported_count", "true AS is_recorded"
    )
    verdict_expr = """
        CASE
            WHEN is_recorded IS NULL THEN 'no_recording'
            WHEN bridge_count = 0 THEN 'no_participants'
            WHEN reported_count IS NULL THEN 'not_reported'
            WHEN reported_count = bridge_count THEN 'match'
            ELSE 'mismatch'
        END
    """
    return (
        reported_counts.join(bridge_counts, "recording_sk", "full")
        .fillna(0, ["bridge_count", "host_count", "anonymous_count"])
        .withColumn("verdict", F.expr(verdict_expr))
        .drop("is_recorded")
    )
