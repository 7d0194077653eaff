"""Data quality queries: check reports, failing rows, source freshness and reconciliations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionmart.clock import REPORTING_CLOCK, Clock
from sessionmart.plans.lineage import TABLES, VIEWS
from sessionmart.plans.warehouse import Warehouse
from sessionmart.quality import freshness, reconciliation, report, suite
from sessionmart.quality.checks import (
    AcceptedValues,
    Between,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from sessionmart.quality.quarantine import quarantine_rows
from sessionmart.quality.suite import ALL_CHECKS, COLUMN_CHECKS, get_checks
from sessionmart.queries.inputs import build_relations, derive_relations
from sessionmart.session import materialize, write_scratch_table
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.feeds import FEEDS, RECORDINGS, STUDIOS, USERS


def quality_report(
    spark: SparkSession,
    source: str,
    checks: Sequence[Check] = ALL_CHECKS,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Build the required tables, run the checks and return the failure count for each."""
    tables = build_relations(
        spark,
        source,
        {name for check in checks for name in check.tables},
        clock,
        location,
    )
    return report.run_checks(spark, tables, checks).rows


def checks_silver_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Run the column checks on the silver user, studio and subscription tables."""
    checks = get_checks(
        "stg_users", "stg_studios", "stg_subscriptions", among=COLUMN_CHECKS
    )
    return quality_report(spark, source, checks)


def checks_silver_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Run the column checks on the silver recording and participant tables."""
    return quality_report(
        spark,
        source,
        get_checks("stg_recordings", "stg_participants", among=COLUMN_CHECKS),
    )


def checks_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Run the column checks on the user and studio dimensions."""
    return quality_report(
        spark, source, get_checks("dim_user", "dim_studio", among=COLUMN_CHECKS)
    )


def checks_fact(spark: SparkSession, source: str) -> DataFrame:
    """Run the column checks on the fact table, including referential integrity against its three dimensions."""
    return quality_report(
        spark, source, get_checks("fact_recording", among=COLUMN_CHECKS)
    )


def checks_kpi_views(spark: SparkSession, source: str) -> DataFrame:
    """Run the checks on the KPI views."""
    return quality_report(spark, source, get_checks(*VIEWS))


def missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Return rows in the user and recording tables that fail a not-null check."""
    checks = get_checks(
        "stg_users", "stg_recordings", "dim_user", "fact_recording", kind=NotNull
    )
    return report.find_failing_rows(derive_relations(spark, source), checks).drop(
        "bad_value"
    )


def repeated_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the duplicate IDs in each bronze table, with their row counts."""
    duplicates = report.find_invalid_values(
        derive_relations(spark, source),
        [Unique(feed.table, "raw_id") for feed in FEEDS],
    )
    return duplicates.selectExpr("table_name", "bad_value AS raw_id", "row_count")


def unlisted_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return values that fail an accepted-values check, with their row counts."""
    return report.find_invalid_values(
        derive_relations(spark, source), get_checks(*TABLES, kind=AcceptedValues)
    )


def broken_links(spark: SparkSession, source: str) -> DataFrame:
    """Return rows whose foreign key has no match in the parent table."""
    return report.find_orphaned_rows(
        derive_relations(spark, source),
        get_checks(*TABLES, among=COLUMN_CHECKS, kind=Relationship),
    )


def values_out_of_range(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return silver and gold rows that fail a range check."""
    return report.find_failing_rows(
        derive_relations(spark, source, clock),
        get_checks(*TABLES, kind=Between),
        "decimal(38,2)",
    )


def negative_durations(spark: SparkSession, source: str) -> DataFrame:
    """Return recordings with a negative duration."""
    recordings = suite.NO_NEGATIVE_DURATION.violations(derive_relations(spark, source))
    return recordings.select("recording_sk", "recording_nk", "duration_seconds")


def orphaned_recordings(spark: SparkSession, source: str) -> DataFrame:
    """Return recordings whose studio is missing from the studio dimension."""
    return suite.NO_ORPHANED_RECORDINGS.violations(
        derive_relations(spark, source)
    ).select("recording_sk", "studio_sk")


def unpaid_subscriptions(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return active subscriptions on a paid plan with zero or negative MRR."""
    subscriptions = suite.NO_ZERO_PAID_MRR.violations(
        derive_relations(spark, source, clock)
    )
    return subscriptions.select(
        "subscription_sk", "user_sk", "plan_type", "mrr_usd_normalised"
    )


def recording_quarantine(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Split the fact table into trusted and quarantine tables, and return the quarantined rows with failure reasons."""
    warehouse = Warehouse(spark, location)
    tables = derive_relations(spark, source)
    tables["fact_recording"] = write_scratch_table(tables["fact_recording"], "fact")
    quarantine_table = warehouse.table("quarantined_recordings")
    quarantine_rows(
        tables,
        "fact_recording",
        warehouse.table("trusted_recordings"),
        quarantine_table,
    )
    return quarantine_table.read().select(
        "recording_sk", "recording_nk", "failed_checks", "reasons"
    )


def source_freshness(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Check the freshness of each bronze table to detect stalled loaders."""
    return freshness.check_freshness(Bronze(spark, source), clock).rows


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarize late-arriving and out-of-order versions of users, studios and recordings."""
    return freshness.summarize_late_arrivals(
        Bronze(spark, source), [USERS, STUDIOS, RECORDINGS]
    )


def kpi_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each KPI view with the fact table, reporting the sessions and storage it drops."""
    tables = derive_relations(spark, source)
    dimension_cols = ["studio_sk", "host_user_sk", "date_key", "recording_type"]
    measure_cols = ["duration_minutes", "participant_count", "storage_mb", "started_at"]
    tables["fact_recording"] = materialize(
        tables["fact_recording"].select(*dimension_cols, *measure_cols)
    )
    return reconciliation.reconcile_kpis(tables)


def mrr_reconciliation(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Reconcile active subscription revenue with the MRR summary, breaking down excluded revenue by reason."""
    tables = derive_relations(spark, source, clock)
    return reconciliation.reconcile_revenue(
        tables["stg_subscriptions"], tables["stg_users"]
    )


def attendance_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each recording's reported participant count with the participant bridge table."""
    tables = derive_relations(spark, source)
    return reconciliation.reconcile_attendance(
        tables["fact_recording"], tables["stg_participants"]
    )
