"""Materialized KPI tables, updated incrementally from silver by recomputing only the affected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.models import gold, kpis
from sessionmart.plans.live_dimensions import (
    ACCOUNT_TABLES,
    get_affected_user_keys,
    build_dim_user_rows,
)
from sessionmart.plans.warehouse import Warehouse
from sessionmart.sources.seeds import literal_table
from sessionmart.sources.table import TableMetadata

LIVE_MONTHLY_ACTIVITY = "live_monthly_activity"
LIVE_MRR_SUMMARY = "live_mrr_summary"


def update_monthly_activity(warehouse: Warehouse, clock: Clock) -> None:
    """Incrementally materialize `kpi_monthly_recording_activity` from `stg_recordings` and the stored `dim_date`.

    Distinct counts and medians are not additive, so both the old and new month of each changed recording are
    recomputed. Reloading the calendar triggers a recompute of all months.
    """
    recordings_table = warehouse.silver("stg_recordings")
    activity_table = warehouse.table(LIVE_MONTHLY_ACTIVITY)
    last_versions = activity_table.revision().notes
    current_versions = warehouse.versions("stg_recordings", "dim_date")
    if last_versions == current_versions:
        return
    fact_df = gold.fact_recording(recordings_table.read(), clock)
    calendar_df = warehouse.read("dim_date")
    if last_versions.get("dim_date") != current_versions["dim_date"]:
        activity_table.replace(
            kpis.monthly_recording_activity(fact_df, calendar_df), current_versions
        )
        return

    changes = recordings_table.changes_since(last_versions["stg_recordings"])
    affected_months_df = (
        kpis.with_month(changes.before.union(changes.after), calendar_df)
        .select("year_month")
        .distinct()
    )
    month_ranges_df = calendar_df.groupBy("year_month").agg(
        F.min("date_key"), F.max("date_key")
    )
    # Collects at most one row per calendar month. Literal ranges push down to the scan of files sorted by `date_key`.
    months = month_ranges_df.join(affected_months_df, "year_month").collect()
    date_predicate = (
        " OR ".join(f"date_key BETWEEN {first} AND {last}" for _, first, last in months)
        or "false"
    )
    affected_dates_df = calendar_df.filter(
        F.col("year_month").isin([month for month, _, _ in months])
    )
    recomputed_df = kpis.monthly_recording_activity(
        fact_df.filter(date_predicate), affected_dates_df
    )
    activity_table.replace_keys(
        literal_table(warehouse.spark, months, "year_month string"),
        recomputed_df,
        current_versions,
    )


def update_mrr_summary(warehouse: Warehouse, clock: Clock) -> None:
    """Incrementally materialize `kpi_mrr_summary` from `stg_users` and `stg_subscriptions`.

    Subtracts the affected users' previous contributions from the summary and adds their current ones.
    """
    summary_table = warehouse.table(LIVE_MRR_SUMMARY)
    last_versions = summary_table.revision().notes
    current_versions = warehouse.versions(*ACCOUNT_TABLES)
    if last_versions == current_versions:
        return
    if not last_versions:
        summary_table.replace(
            kpis.mrr_summary(warehouse.relations(clock).derive("dim_user")),
            current_versions,
        )
        return
    affected_keys_df = get_affected_user_keys(warehouse, last_versions)

    def get_signed_contributions(versions: TableMetadata, sign: int) -> DataFrame:
        paying_users_df = kpis.get_paying_users(
            build_dim_user_rows(warehouse, affected_keys_df, versions, clock)
        )
        return paying_users_df.selectExpr(
            *kpis.REVENUE_SEGMENT_COLUMNS, f"{sign}", f"{sign} * current_mrr_usd"
        )

    segments_df = (
        summary_table.read()
        .select(*kpis.REVENUE_SEGMENT_COLUMNS, "paying_users", "total_mrr_usd")
        .union(get_signed_contributions(last_versions, -1))
        .union(get_signed_contributions(current_versions, 1))
        .groupBy(*kpis.REVENUE_SEGMENT_COLUMNS)
        .agg(
            F.sum("paying_users").alias("payers"),
            F.sum("total_mrr_usd").alias("revenue"),
        )
    )
    summary_table.replace(
        kpis.compute_revenue_metrics(segments_df.filter("payers > 0")), current_versions
    )
