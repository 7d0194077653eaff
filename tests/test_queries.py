"""Tests for every built-in query with an exact result against its reference SQL, on sample, messy and empty feeds."""

import pytest

from sessionmart.queries import (
    analytics,
    inspection,
    kpis,
    landing,
    learning,
    quality,
    runs,
    tables,
)
from sessionmart.queries.specs import render_sql
from sessionmart.session import run_in_parallel
from sessionmart.sources.feeds import FEEDS
from tests import messy_feeds
from tests.support import assert_matches_sql, rows_of, run_sql, version, write_source

QUERY_SPECS = {
    tables.stg_users: "stg_users",
    tables.stg_studios: "stg_studios",
    tables.stg_recordings: "stg_recordings",
    tables.stg_participants: "stg_participants",
    tables.stg_subscriptions: "stg_subscriptions",
    tables.dim_user: "dim_user",
    tables.dim_studio: "dim_studio",
    tables.fact_recording: "fact_recording",
    tables.user_history_backfill: "user_plan_history",
    kpis.monthly_recording_activity: "kpi_monthly_recording_activity",
    kpis.user_engagement: "kpi_user_engagement",
    kpis.mrr_summary: "kpi_mrr_summary",
    kpis.churned_users: "kpi_churned_users",
    kpis.studio_leaderboard: "kpi_studio_leaderboard",
    kpis.ask_views: "country_overview",
    runs.warehouse_build: "warehouse_build",
    runs.warehouse_gated_build: "warehouse_gated_build",
    runs.warehouse_incremental_run: "warehouse_incremental_run",
    runs.warehouse_refresh: "kpi_user_engagement",
    runs.warehouse_upkeep: "warehouse_upkeep",
    runs.silver_layer_run: "silver_layer_run",
    runs.gold_layer_run: "gold_layer_run",
    runs.fact_incremental_merge: "fact_incremental_merge",
    runs.subscription_expiry: "subscription_expiry",
    runs.user_dimension_rebuild: "scd1_rebuild",
    runs.user_snapshots: "scd2_snapshot",
    runs.participant_merge: "merge_upsert",
    landing.bronze_landing: "bronze_landing",
    landing.land_csv_recordings: "land_csv_recordings",
    landing.land_json_participants: "land_json_participants",
    landing.rejected_lines: "rejected_lines",
    quality.quality_report: "quality_report",
    quality.checks_silver_accounts: "checks_silver_accounts",
    quality.checks_silver_sessions: "checks_silver_sessions",
    quality.checks_dimensions: "checks_dimensions",
    quality.checks_fact: "checks_fact",
    quality.checks_kpi_views: "checks_kpi_views",
    quality.missing_values: "check_not_null",
    quality.repeated_ids: "check_unique",
    quality.unlisted_labels: "check_accepted_values",
    quality.broken_links: "check_relationships",
    quality.values_out_of_range: "check_between",
    quality.negative_durations: "check_negative_duration",
    quality.orphaned_recordings: "check_orphaned_recordings",
    quality.unpaid_subscriptions: "check_zero_paid_mrr",
    quality.recording_quarantine: "recording_quarantine",
    quality.source_freshness: "source_freshness",
    quality.late_arrival_report: "late_arrival_report",
    quality.kpi_reconciliation: "kpi_reconciliation",
    quality.mrr_reconciliation: "mrr_reconciliation",
    quality.attendance_reconciliation: "attendance_reconciliation",
    inspection.user_spellings: "clean_text",
    inspection.typed_recordings: "safe_casts",
    inspection.participant_keys: "surrogate_keys",
    inspection.newest_recording_versions: "latest_per_key",
    inspection.unread_recordings: "incremental_filter",
    inspection.recording_times: "date_math",
    inspection.recording_ranks: "global_rank",
    inspection.latest_active_subscription: "latest_active_subscription",
    inspection.calendar_extension: "calendar_extension",
    analytics.host_activity: "user_activity_30d",
    analytics.studio_activity: "studio_activity_30d",
    analytics.engagement_tiers: "engagement_tiers",
    analytics.pre_churn_tiers: "pre_churn_tiers",
    analytics.signup_cohort_retention: "signup_cohort_retention",
    analytics.mrr_monthly_movements: "mrr_monthly_movements",
    analytics.revenue_retention: "revenue_retention",
    analytics.plan_transitions: "plan_transitions",
    analytics.winback_candidates: "winback_candidates",
    analytics.usage_cube: "usage_cube",
    analytics.usage_by_plan_at_time: "usage_by_plan_at_time",
    analytics.peak_concurrent_recordings: "peak_concurrent_recordings",
    analytics.recording_failure_rates: "recording_failure_rates",
    analytics.user_attendance: "user_attendance",
    analytics.guest_conversion: "guest_conversion",
    analytics.referral_chains: "referral_chains",
    learning.storage_estimates: "storage_estimates",
}


@pytest.mark.parametrize("query", QUERY_SPECS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(
    spark, data_dir, messy_source, empty_source, query
):
    sql = render_sql(QUERY_SPECS[query])

    def compare(source: str) -> None:
        assert_matches_sql(query(spark.newSession(), source), source, sql)

    run_in_parallel(
        spark, compare, [str(data_dir / "sf0.001"), messy_source, empty_source]
    )


def test_bronze_profile_matches_reference_sql(spark, messy_source):
    assert_matches_sql(
        inspection.bronze_profile(spark, messy_source),
        messy_source,
        render_sql("bronze_scan"),
    )


def test_bronze_profile_lists_columns_of_empty_tables(spark, empty_source):
    profile_df = inspection.bronze_profile(spark, empty_source)
    assert rows_of(
        profile_df, "row_count", "null_count", "blank_count", "max_length"
    ) == {(0, 0, 0, None): 45}


def test_land_and_refresh_matches_leaderboard_over_existing_and_landed_rows(
    spark, messy_source, tmp_path
):
    feeds = messy_feeds.generate_feeds()
    columns_by_feed = {feed.name: feed.columns for feed in FEEDS}
    for line in run_sql(messy_source, render_sql("delivered_lines")).to_pylist():
        if line["fields"]:
            values = dict(
                zip(columns_by_feed[line["feed"]], line["fields"], strict=True)
            )
            feeds[line["feed"]].append(
                version(loaded="2026-07-01T12:00", file=line["object_key"], **values)
            )
    combined_source = write_source(tmp_path / "combined", **feeds)

    for _ in range(2):
        leaderboard_df = landing.land_and_refresh(
            spark, messy_source, location=str(tmp_path / "warehouse")
        )
        assert_matches_sql(
            leaderboard_df, combined_source, render_sql("kpi_studio_leaderboard")
        )
