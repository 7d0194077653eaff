"""Tests that every data quality check type detects violations and that freshness thresholds are exact."""

from datetime import datetime

from sessionmart import Bronze, Warehouse
from sessionmart.clock import REPORTING_CLOCK
from sessionmart.quality.checks import (
    AcceptedValues,
    Between,
    Forbidden,
    NotNull,
    Relationship,
    Unique,
)
from sessionmart.quality.freshness import check_freshness
from sessionmart.quality.report import run_checks
from sessionmart.queries import inspection, quality
from sessionmart.queries.inputs import derive_relations
from sessionmart.sources.feeds import STUDIOS, USERS
from sessionmart.sources.seeds import literal_table
from tests.support import assert_same_rows, to_multiset, rows_of, version, write_source

EXPECTED_FAILURES = {
    NotNull("child", "label"): 2,
    Unique("child", "label"): 2,
    Unique("parent", "label"): 1,
    AcceptedValues("child", "label", ("it's", "a\\b")): 2,
    Between("child", "size", 0, 5): 2,
    Between("child", "size", 0, 5, where="label = 'x'"): 1,
    Forbidden("child", "size", "no_large", "size > 100"): 0,
    Relationship("child", "label", "parent", "label"): 4,
    Relationship("child", "label", "parent", "label", required=True): 6,
}


def test_failure_counts_match_violation_rows(spark):
    child_rows = [
        ("it's", 0),
        ("it's", 5),
        ("a\\b", 1),
        ("x", 6),
        ("x", None),
        ("x", 1),
    ]
    child_rows += [("null", -1), (None, 1), (None, 1)]
    tables = {
        "child": literal_table(spark, child_rows, "label string, size int"),
        "parent": literal_table(
            spark,
            [("it's",), ("it's",), ("a\\b",), ("unused",), (None,)],
            "label string",
        ),
    }
    report = run_checks(spark, tables, list(EXPECTED_FAILURES))
    assert [result.failures for result in report.rows.collect()] == list(
        EXPECTED_FAILURES.values()
    )
    assert {
        check: check.violations(tables).count() for check in EXPECTED_FAILURES
    } == EXPECTED_FAILURES
    assert not report.passed
    assert run_checks(
        spark,
        {name: df.limit(0) for name, df in tables.items()},
        list(EXPECTED_FAILURES),
    ).passed


def test_age_equal_to_freshness_threshold_is_not_a_breach(spark, tmp_path):
    source = write_source(
        tmp_path,
        users=[version(None, "2026-07-01T10:00"), version("u", "2026-01-01")],
        studios=[version("s", "2026-07-01T09:59:59.999999")],
        recordings=[version("r", "2026-07-01T05:59:59.500")],
        participants=[version("p", "2026-07-01T12:00:00.500")],
    )
    report = check_freshness(Bronze(spark, source), REPORTING_CLOCK)
    assert rows_of(report.rows, "table_name", "age_seconds", "status") == to_multiset(
        ("raw_users", 7200, "pass"),
        ("raw_studios", 7200, "warn"),
        ("raw_recordings", 21600, "error"),
        ("raw_participants", -1, "pass"),
        ("raw_subscriptions", None, "error"),
    )
    assert not report.passed
    assert check_freshness(
        Bronze(spark, source), REPORTING_CLOCK, [USERS, STUDIOS]
    ).passed


def test_union_of_trusted_and_quarantined_rows_equals_fact_table(
    spark, messy_source, tmp_path
):
    quality.recording_quarantine(spark, messy_source, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    trusted_df = warehouse.read("trusted_recordings")
    quarantined_df = warehouse.read("quarantined_recordings").drop(
        "failed_checks", "reasons"
    )
    assert not trusted_df.isEmpty() and not quarantined_df.isEmpty()
    assert_same_rows(
        trusted_df.union(quarantined_df),
        derive_relations(spark, messy_source)["fact_recording"],
    )


def test_recovered_times_lists_only_values_silver_cannot_parse(spark, tmp_path):
    users = [
        version("u", created_at="1750000000", updated_at="2026-01-01"),
        version(None, created_at="1750000000"),
    ]
    source = write_source(
        tmp_path,
        users=users,
        subscriptions=[version("b", start_date="12/25/2025", end_date="n/a")],
    )
    assert rows_of(inspection.recovered_times(spark, source)) == to_multiset(
        (
            "raw_users",
            "created_at",
            "1750000000",
            "epoch_seconds",
            datetime(2025, 6, 15, 15, 6, 40),
            False,
            2,
        ),
        (
            "raw_subscriptions",
            "start_date",
            "12/25/2025",
            "month_day_year",
            datetime(2025, 12, 25),
            False,
            1,
        ),
        ("raw_subscriptions", "end_date", "n/a", "unrecognised", None, False, 1),
    )
