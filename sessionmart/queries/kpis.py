"""KPIs, computed directly from the raw tables or exposed as SQL views over a persisted warehouse."""

from pyspark.sql import DataFrame, SparkSession

from sessionmart.clock import REPORTING_CLOCK, Clock
from sessionmart.models import kpis
from sessionmart.plans.lineage import VIEWS
from sessionmart.queries.inputs import build_relations, derive_relations
from sessionmart.session import materialize

# Per-country dashboard overview. Unioning the views and grouping once treats a null country like any other key.
COUNTRY_OVERVIEW_SQL = """
    WITH figures (country_code, users, sessions, studio_rank, payers, mrr, cancellations, lost_mrr) AS (
        SELECT country_code, 1, lifetime_sessions, NULL, 0, 0, 0, 0 FROM kpi_user_engagement
        UNION ALL SELECT country_code, 0, 0, rank_by_sessions, 0, 0, 0, 0 FROM kpi_studio_leaderboard
        UNION ALL SELECT country_code, 0, 0, NULL, paying_users, total_mrr_usd, 0, 0 FROM kpi_mrr_summary
        UNION ALL SELECT country_code, 0, 0, NULL, 0, 0, 1, coalesce(lost_mrr_usd, 0) FROM kpi_churned_users
    )
    SELECT
        country_code,
        sum(users) AS users,
        sum(sessions) AS hosted_sessions,
        count(studio_rank) AS studios,
        min(studio_rank) AS best_studio_rank,
        sum(payers) AS paying_users,
        sum(mrr) AS total_mrr_usd,
        sum(cancellations) AS churned_subscriptions,
        CAST(sum(lost_mrr) AS decimal(38, 2)) AS lost_mrr_usd
    FROM figures
    GROUP BY country_code
"""


def monthly_recording_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions, hosts, studios, durations and storage per month and recording type."""
    return derive_relations(spark, source)["kpi_monthly_recording_activity"]


def user_engagement(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return lifetime recording activity and recency per user."""
    return derive_relations(spark, source, clock)["kpi_user_engagement"]


def mrr_summary(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return paying users and MRR per plan, billing cycle, tier and country."""
    return derive_relations(spark, source, clock)["kpi_mrr_summary"]


def churned_users(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return subscriptions cancelled in the last 90 days, with the lost MRR and the user's lifetime usage."""
    return derive_relations(spark, source, clock)["kpi_churned_users"]


def studio_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank all studios by session count and by storage."""
    tables = derive_relations(spark, source)
    return kpis.rank_studios(
        materialize(
            kpis.aggregate_studio_usage(tables["dim_studio"], tables["fact_recording"])
        )
    )


def ask_views(
    spark: SparkSession,
    source: str,
    sql: str = COUNTRY_OVERVIEW_SQL,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Register the five KPI views and run `sql` against them. Defaults to the per-country overview."""
    build_relations(spark, source, VIEWS, clock, location)
    return spark.sql(sql)
