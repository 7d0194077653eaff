"""End-to-end tests on a small synthetic dataset with hand-computed tables, KPIs and check failures."""

from datetime import date
from decimal import Decimal as D

import pytest

from sessionmart import Bronze, Clock, Warehouse, build
from tests.support import to_multiset, rows_of, version, write_source

CLOCK = Clock.on(date(2024, 6, 30))
JANUARY = "2024-01-01T00:00:00"


def make_raw_rows(columns: str, *rows: tuple, **common_fields: str) -> list[dict]:
    """Build raw feed rows from `(load_hour, raw_id, *values)` tuples."""
    return [
        version(
            raw_id,
            f"2024-06-30T0{load_hour}:00",
            **common_fields,
            **dict(zip(columns.split(), values, strict=True)),
        )
        for load_hour, raw_id, *values in rows
    ]


USERS = make_raw_rows(
    "email display_name plan_type plan_status country_code updated_at",
    (
        1,
        "u1",
        " Ann@Example.com ",
        "ann-marie LEE",
        "PRO",
        "Active",
        " us",
        "2024-02-01T00:00:00",
    ),
    (2, "u1", "ann@example.com", "ann", "standard", "active", "us", JANUARY),
    (1, "u2", "bo@example.com", "  ", "business", "active", "", "n/a"),
    (1, "u3", "cy@example.com", "cy", None, "churned", "de", JANUARY),
    (1, None, "di@example.com", "di", "pro", "active", "us", JANUARY),
    created_at=JANUARY,
)
STUDIOS = make_raw_rows(
    "user_id studio_name plan_type",
    (1, "s1", "u1", " Main ", "pro"),
    (1, "s2", "u2", "", None),
    (1, "s3", "u9", "Idle", "free"),
)
RECORDINGS = make_raw_rows(
    "studio_id host_user_id started_at ended_at duration_seconds participant_count recording_type status storage_mb",
    (
        1,
        "r1",
        "s1",
        "u1",
        "2024-06-01T10:00",
        "2024-06-01T11:00",
        "3600",
        "2",
        "video",
        "completed",
        "1024",
    ),
    (
        1,
        "r2",
        "s1",
        "u1",
        "2024-06-10T10:00:00.9",
        "2024-06-10T10:10:00.1",
        "x",
        "3",
        "VIDEO",
        "completed",
        "512.005",
    ),
    (
        1,
        "r3",
        "s2",
        "u2",
        "2024-05-31T23:59",
        None,
        "598.5",
        "1",
        None,
        "completed",
        None,
    ),
    (
        1,
        "r4",
        "s2",
        "u2",
        "2019-12-31T10:00",
        None,
        None,
        "501",
        "audio",
        "completed",
        "10",
    ),
    (
        1,
        "r5",
        "s1",
        "u1",
        "2024-06-11T10:00",
        "2024-06-11T10:05",
        "300",
        "1",
        "audio",
        "completed",
        "1",
    ),
    (
        2,
        "r5",
        "s1",
        "u1",
        "2024-06-11T10:00",
        "2024-06-11T10:06",
        "360",
        "1",
        "audio",
        "failed",
        "1",
    ),
    (
        1,
        "r6",
        "s1",
        "u1",
        "2024-06-12T10:00",
        None,
        "60",
        "1",
        "audio",
        "Completed",
        "1",
    ),
    (
        1,
        "r7",
        "s9",
        "u1",
        "2024-06-20T10:00",
        "2024-06-20T09:59",
        None,
        "1",
        "audio",
        "completed",
        "1",
    ),
)
PARTICIPANTS = make_raw_rows(
    "user_id guest_email role joined_at left_at",
    (1, "p1", "u1", None, "HOST", "2024-06-01T10:00", "2024-06-01T11:00"),
    (1, "p2", None, " G@Example.com ", None, "2024-06-01T10:05", None),
    (2, "p2", None, " G@Example.com ", None, "2024-06-01T10:05", "2024-06-01T10:35"),
    (1, "p3", "u2", "", "viewer", "2024-06-01T10:00", "bad"),
    recording_id="r1",
)
SUBSCRIPTIONS = make_raw_rows(
    "user_id plan_type billing_cycle mrr_usd start_date end_date cancellation_reason",
    (1, "b1", "u1", "pro", "Annual", "100", "2024-01-01", None, None),
    (1, "b2", "u1", "standard", "monthly", "15", "2023-01-01", "2024-04-01", "upgrade"),
    (1, "b3", "u2", "business", "monthly", "0", "2024-01-01", "2024-06-30", None),
    (1, "b4", "u3", "pro", "monthly", "24", "2024-01-01", "2024-06-29", " price "),
    (2, "b4", "u3", "pro", "monthly", "24", "2024-01-01", None, None),
    (1, "b5", "u3", "pro", "monthly", "24", "2023-01-01", "2024-03-31", "price"),
    (1, "b6", "u3", "pro", "monthly", "24", "2023-01-01", "", "price"),
)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    source = write_source(
        tmp_path_factory.mktemp("example"),
        users=USERS,
        studios=STUDIOS,
        recordings=RECORDINGS,
        participants=PARTICIPANTS,
        subscriptions=SUBSCRIPTIONS,
    )
    return build(Warehouse(spark), Bronze(spark, source), CLOCK)


def collect_relation_rows(build_result, relation_name: str, columns: str):
    return rows_of(build_result.relations[relation_name], *columns.split())


def test_dimensions(built):
    columns = (
        "user_nk email display_name plan_type plan_tier country_code current_mrr_usd"
    )
    assert collect_relation_rows(built, "dim_user", columns) == to_multiset(
        ("u1", "ann@example.com", "Ann-Marie Lee", "pro", "Tier 3", "US", D("8.33")),
        ("u2", "bo@example.com", None, "business", "Tier 2", None, 0),
        ("u3", "cy@example.com", "Cy", "unknown", "Free", "DE", None),
    )
    assert collect_relation_rows(
        built, "dim_studio", "studio_nk studio_name plan_type owner_plan_tier"
    ) == to_multiset(
        ("s1", "Main", "pro", "Tier 3"),
        ("s2", None, "unknown", "Tier 2"),
        ("s3", "Idle", "free", None),
    )


def test_fact_and_bridge(built):
    assert collect_relation_rows(
        built,
        "fact_recording",
        "recording_nk duration_seconds duration_bucket storage_mb date_key",
    ) == to_multiset(
        ("r1", 3600, "long", 1024, 20240601),
        ("r2", 600, "medium", D("512.01"), 20240610),
        ("r3", 599, "short", None, 20240531),
        ("r4", None, "short", 10, 20191231),
        ("r7", -60, "short", 1, 20240620),
    )
    columns = "participant_nk guest_email participant_role session_duration_seconds"
    assert collect_relation_rows(built, "stg_participants", columns) == to_multiset(
        ("p1", None, "host", 3600),
        ("p2", "g@example.com", "guest", 1800),
        ("p3", None, "viewer", None),
    )


def test_monthly_activity(built):
    assert rows_of(built.relations["kpi_monthly_recording_activity"]) == to_multiset(
        (2024, 5, "May", "2024-05", "unknown", 1, 1, 1, 1, 10, 10, None, None),
        (2024, 6, "June", "2024-06", "audio", 1, 1, 1, 1, -1, -1, 1, 0),
        (
            2024,
            6,
            "June",
            "2024-06",
            "video",
            2,
            1,
            1,
            5,
            35,
            35,
            D("1536.01"),
            D("1.5"),
        ),
    )


def test_user_engagement(built):
    columns = "user_nk lifetime_sessions total_minutes_recorded avg_participants_per_session days_since_last_session"
    assert collect_relation_rows(built, "kpi_user_engagement", columns) == to_multiset(
        ("u1", 3, 69, 2, 10), ("u2", 2, 10, 251, 30), ("u3", 0, 0, None, None)
    )


def test_revenue_and_churn(built):
    assert rows_of(built.relations["kpi_mrr_summary"]) == to_multiset(
        ("pro", "annual", "Tier 3", "US", 1, D("8.33"), D("8.33"), D("99.96"))
    )
    columns = "churned_plan lost_mrr_usd cancellation_reason days_since_churn lifetime_sessions total_minutes_recorded"
    assert collect_relation_rows(built, "kpi_churned_users", columns) == to_multiset(
        ("standard", 15, "upgrade", 90, 3, 69), ("pro", 24, "price", 1, 0, 0)
    )


def test_leaderboard(built):
    columns = (
        "studio_nk total_sessions total_minutes avg_session_minutes total_storage_gb"
    )
    assert collect_relation_rows(
        built, "kpi_studio_leaderboard", f"{columns} rank_by_sessions rank_by_storage"
    ) == to_multiset(
        ("s1", 2, 70, 35, D("1.5"), 1, 1),
        ("s2", 2, D("9.98"), 10, D("0.01"), 1, 2),
        ("s3", 0, 0, None, 0, 3, 3),
    )


def test_reports_expected_data_quality_failures(built):
    results_df = built.checks.rows
    assert not built.checks.passed
    assert (
        results_df.select("table_name", "column_name", "check_name").distinct().count()
        == 91
    )
    failures = [
        ("duration_seconds", "not_null"),
        ("duration_seconds", "between"),
        ("participant_count", "between"),
    ]
    assert rows_of(results_df.filter("status = 'fail'").drop("status")) == to_multiset(
        *(
            (table, *failure, 1)
            for table in ("stg_recordings", "fact_recording")
            for failure in failures
        ),
        ("stg_studios", "user_sk", "relationships", 1),
        ("stg_participants", "participant_role", "accepted_values", 1),
        ("stg_subscriptions", "mrr_usd_normalised", "no_zero_paid_mrr", 1),
        ("fact_recording", "studio_sk", "relationships", 1),
        ("fact_recording", "date_key", "relationships", 1),
        ("fact_recording", "duration_seconds", "no_negative_duration", 1),
        ("fact_recording", "studio_sk", "no_orphaned_recordings", 1),
    )
