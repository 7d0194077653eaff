"""Test analytics and reconciliation queries against hand-calculated results, including boundary cases.

All accounts are synthetic. The reporting date is 2026-07-01.
"""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5
from itertools import count

import pytest

from sessionmart.analytics.engagement import TierThresholds
from sessionmart.queries import analytics, learning, quality
from tests.support import to_multiset, rows_of, version, write_source

_ids = map(str, count())


def sk(raw_id: str) -> str:
    return md5(raw_id.encode()).hexdigest()


def make_recording(
    host_user_id: str | None,
    started_at: str | None,
    raw_id: str | None = None,
    **values: str | None,
) -> dict:
    values = {"status": "completed", "duration_seconds": "60", **values}
    return version(
        raw_id or next(_ids), host_user_id=host_user_id, started_at=started_at, **values
    )


def term(
    user_id: str, price: str, start: str, end: str | None = None, **values: str
) -> dict:
    return version(
        next(_ids),
        user_id=user_id,
        mrr_usd=price,
        start_date=start,
        end_date=end,
        **values,
    )


def make_participant(recording_id: str, **values: str) -> dict:
    return version(next(_ids), recording_id=recording_id, **values)


@pytest.fixture
def feeds(tmp_path):
    return lambda **rows: write_source(tmp_path, **rows)


def test_recent_activity_includes_day_30_and_today_but_not_day_31_or_tomorrow(
    spark, feeds
):
    start_times = [
        "2026-05-31T23:59:59",
        "2026-06-01T00:00",
        "2026-07-01T23:59:59",
        "2026-07-02T00:00",
        None,
    ]
    recordings = [
        make_recording("ann", start, studio_id="busy") for start in start_times
    ]
    recordings += [
        make_recording("bo", "2026-06-15", studio_id="gone", duration_seconds="-90"),
        make_recording("cy", "2025-01-01"),
    ]
    source = feeds(
        recordings=recordings,
        studios=[version("busy", studio_name="Busy"), version("idle")],
    )
    assert rows_of(analytics.host_activity(spark, source)) == to_multiset(
        (sk("ann"), 2, 2), (sk("bo"), 1, Decimal("-1.5")), (sk("cy"), 0, 0)
    )
    assert rows_of(analytics.studio_activity(spark, source)) == to_multiset(
        (sk("busy"), "Busy", 5, 1, 2, 2), (sk("idle"), None, 0, 2, 0, 0)
    )


def test_engagement_tiers_change_exactly_at_thresholds(spark, feeds):
    session_counts = [0, 1, 2, 3, 7, 8]
    recordings = [
        make_recording(f"u{sessions}", "2026-06-01")
        for sessions in session_counts
        for _ in range(sessions)
    ]
    source = feeds(
        users=[version(f"u{n}") for n in session_counts],
        recordings=[*recordings, make_recording("u0", "2026-05-31")],
    )

    def get_tiers(**options) -> list[str]:
        rows = rows_of(
            analytics.engagement_tiers(spark, source, **options),
            "sessions_30d",
            "engagement_tier",
        )
        assert sorted(sessions for sessions, _ in rows) == session_counts
        return [tier for _, tier in sorted(rows)]

    assert get_tiers() == [
        "Dormant",
        "Casual",
        "Casual",
        "Active",
        "Active",
        "Power User",
    ]
    assert get_tiers(cuts=TierThresholds(7, 4, 2)) == [
        "Dormant",
        "Dormant",
        "Casual",
        "Casual",
        "Power User",
        "Power User",
    ]


def test_pre_churn_window_covers_churn_date_and_previous_30_days(spark, feeds):
    start_times = [
        "2026-03-31T23:59",
        "2026-04-01",
        "2026-04-15",
        "2026-05-01T23:59",
        "2026-05-02",
    ]
    end_dates = ["2026-04-01", "2026-04-02", "2026-05-01", "2026-06-02", "2026-07-01"]
    source = feeds(
        users=[version("ann")],
        recordings=[make_recording("ann", start) for start in start_times],
        subscriptions=[
            term("ann", "10", "2025-01-01", end, cancellation_reason="price")
            for end in end_dates
        ],
    )
    assert rows_of(
        analytics.pre_churn_tiers(spark, source).drop("subscription_sk", "user_sk")
    ) == to_multiset(
        (date(2026, 4, 2), 10, 2, "Casual"),
        (date(2026, 5, 1), 10, 3, "Active"),
        (date(2026, 6, 2), 10, 0, "Dormant"),
    )


def test_cohort_retention_uses_calendar_months(spark, feeds):
    signups = {
        "ann": "2026-01-31T23:59",
        "bo": "2026-01-01",
        "cy": "2026-01-15",
        "di": "2026-02-01",
        "ed": None,
    }
    included = [
        ("ann", "2026-02-01"),
        ("ann", "2026-02-28"),
        ("bo", "2026-02-10"),
        ("bo", "2026-07-01T23:00"),
    ]
    excluded = [("cy", "2026-07-02"), ("di", "2026-01-31"), ("ed", "2026-03-01")]
    source = feeds(
        users=[
            version(name, created_at=created_at) for name, created_at in signups.items()
        ],
        recordings=[make_recording(*row) for row in included + excluded],
    )
    assert rows_of(analytics.signup_cohort_retention(spark, source)) == to_multiset(
        ("2026-01", 1, 3, 2, Decimal("0.6667")), ("2026-01", 6, 3, 1, Decimal("0.3333"))
    )


def test_mrr_movements_compare_month_ends(spark, feeds):
    terms = [
        term("ann", "10", "2026-03-31"),
        term("ann", "60", "2026-04-01", "2026-05-30", billing_cycle="annual"),
        term("bo", "20", "2026-03-01", "2026-04-30"),
        term("bo", "99", "2026-05-02", "2026-05-30"),
        term("bo", "7", "2026-06-30"),
        term("stranger", "50", "2025-01-01"),
    ]
    source = feeds(users=[version("ann"), version("bo")], subscriptions=terms)
    assert rows_of(analytics.mrr_monthly_movements(spark, source)) == to_multiset(
        ("2026-03", 0, 30, 0, 0, 0, 30, 2, 0),
        ("2026-04", 30, 0, 5, 0, 0, 35, 2, 0),
        ("2026-05", 35, 0, 0, 5, 20, 10, 1, 1),
        ("2026-06", 10, 7, 0, 0, 0, 17, 2, 0),
    )


def test_revenue_retention_tracks_customers_paying_365_days_ago(spark, feeds):
    terms = [
        term("grew", "10", "2025-07-01", plan_type="pro"),
        term("grew", "15", "2026-07-01", plan_type="business"),
        term("left", "20", "2025-01-01", "2026-06-30", plan_type="pro"),
        term("newer", "99", "2025-07-02", plan_type="pro"),
    ]
    source = feeds(
        users=[version("grew"), version("left"), version("newer")], subscriptions=terms
    )
    assert rows_of(analytics.revenue_retention(spark, source)) == to_multiset(
        ("pro", 2, 1, 30, 25, Decimal("0.8333"), Decimal("0.3333"))
    )


def test_winback_excludes_users_with_active_subscriptions(spark, feeds):
    cancelled = [
        ("ann", "10", "b"),
        ("ann", "10", "a"),
        ("bo", "20", "c"),
        ("cy", "5", "d"),
        ("di", "0", "e"),
    ]
    terms = [
        term(name, price, "2025-01-01", "2026-06-30", cancellation_reason=reason)
        for name, price, reason in cancelled
    ]
    terms += [
        term("ed", "50", "2025-01-01", "2026-06-30", cancellation_reason="f"),
        term("ed", "0", "2026-07-01"),
    ]
    source = feeds(
        users=[version(name, email=name) for name in ("ann", "bo", "cy", "di", "ed")],
        subscriptions=terms,
    )
    columns = [
        "email",
        "cancelled_subscriptions",
        "lost_mrr_usd",
        "last_reason",
        "country_rank",
    ]
    assert rows_of(
        analytics.winback_candidates(spark, source), *columns
    ) == to_multiset(
        ("ann", 2, 20, "a", 1), ("bo", 1, 20, "c", 1), ("cy", 1, 5, "d", 3)
    )


def test_usage_cube_has_all_grouping_sets_and_reserves_null_for_totals(spark, feeds):
    recordings = [
        make_recording("ann", "2026-06-01", storage_mb="5"),
        make_recording("ann", "2026-06-30"),
    ]
    recordings += [make_recording("bo", "2019-12-31")]
    cube = rows_of(
        analytics.usage_cube(
            spark, feeds(users=[version("ann", plan_type="pro")], recordings=recordings)
        )
    )
    totals = {
        (None, None): (3, 2, 3, 5),
        **dict.fromkeys(
            [("2026-06", None), (None, "Tier 3"), ("2026-06", "Tier 3")], (2, 1, 2, 5)
        ),
        **dict.fromkeys(
            [("unknown", None), (None, "unknown"), ("unknown", "unknown")], (1, 1, 1, 0)
        ),
    }
    assert cube == {
        (month, recording_type, bucket, tier, *metrics): 1
        for (month, tier), metrics in totals.items()
        for recording_type in ("unknown", None)
        for bucket in ("short", None)
    }


def test_plan_validity_includes_start_timestamp(spark, feeds):
    plans = {
        "01-10": "free",
        "01-15": "free",
        "01-20": "pro",
        "02-01": "standard",
        "02-02": "vip",
    }
    start_times = [
        "2026-01-09T23:59:59",
        "2026-01-10",
        "2026-01-19T23:59:59.999999",
        "2026-01-20",
        None,
    ]
    source = feeds(
        users=[
            version("ann", updated_at=f"2026-{day}", plan_type=plan)
            for day, plan in plans.items()
        ],
        recordings=[make_recording("ann", start) for start in start_times],
    )
    assert rows_of(analytics.usage_by_plan_at_time(spark, source)) == to_multiset(
        ("2026-01", None, "vip", 1, 1, 0),
        ("2026-01", "free", "vip", 2, 2, 0),
        ("2026-01", "pro", "vip", 1, 1, 0),
        (None, None, "vip", 1, 1, 0),
    )
    assert rows_of(analytics.plan_transitions(spark, source)) == to_multiset(
        ("2026-01", "free", "pro", "upgrade", 1, 1),
        ("2026-02", "pro", "standard", "downgrade", 1, 1),
        ("2026-02", "standard", "vip", "unranked", 1, 1),
    )


def test_peak_concurrency_handles_midnight_and_adjacent_intervals(spark, feeds):
    intervals = [
        ("01T22:00", "02T00:00"),
        ("01T23:00", "02T01:00"),
        ("02T01:00", "02T02:00"),
        ("04T00:00", "05T00:00"),
    ]
    intervals += [("06T00:00", "07T00:00:01"), ("08T10:00", "08T10:00")]
    source = feeds(
        recordings=[
            make_recording(None, f"2026-06-{start}", ended_at=f"2026-06-{end}")
            for start, end in intervals
        ]
    )
    assert rows_of(analytics.peak_concurrent_recordings(spark, source)) == to_multiset(
        (date(2026, 6, 1), 2, 2, datetime(2026, 6, 1, 23)),
        (date(2026, 6, 2), 2, 1, datetime(2026, 6, 2)),
        (date(2026, 6, 4), 1, 1, datetime(2026, 6, 4)),
    )


def test_failure_rates_match_latest_status_case_sensitively(spark, feeds):
    statuses = ["completed", "failed", "in_progress", "Completed", None]
    recordings = [
        make_recording(None, "2026-06-30T23:59", status=status, recording_type="Audio")
        for status in statuses
    ]
    recordings += [
        make_recording(
            None, "2026-06-01", "r", ended_at="2026-06-01", recording_type="audio"
        ),
        make_recording(
            None,
            "2026-06-01",
            "r",
            ended_at="2026-06-02",
            recording_type="audio",
            status="failed",
        ),
        make_recording(None, "n/a", status="in_progress"),
    ]
    assert rows_of(
        analytics.recording_failure_rates(spark, feeds(recordings=recordings))
    ) == to_multiset(
        ("2026-06", "audio", 6, 1, 2, 1, 2, Decimal("0.6667")),
        (None, "unknown", 1, 0, 0, 1, 0, None),
    )


def test_attendance_counts_distinct_recordings_and_sums_valid_durations(spark, feeds):
    common_fields = {"user_id": "ann", "joined_at": "2026-06-01"}
    source = feeds(
        users=[version("ann"), version("idle")],
        recordings=[
            make_recording(
                None, None, raw_id, studio_id="s", participant_count=participant_count
            )
            for raw_id, participant_count in {
                "a": "2",
                "b": "3",
                "c": None,
                "d": "1",
            }.items()
        ],
        participants=[
            make_participant("a", role="host", left_at="2026-06-02", **common_fields),
            make_participant("a", left_at="2026-06-02T00:00:01", **common_fields),
            make_participant("b", role="GUEST", left_at="2026-05-31", **common_fields),
            make_participant("c"),
            make_participant(
                "failed", user_id="ann", role="producer", joined_at="2026-06-20"
            ),
        ],
    )
    assert rows_of(analytics.user_attendance(spark, source)) == to_multiset(
        (sk("ann"), 2, 1, 2, 0, 1, 86400, datetime(2026, 6, 1)),
        (sk("idle"), 0, 0, 0, 0, 0, 0, None),
    )
    assert rows_of(quality.attendance_reconciliation(spark, source)) == to_multiset(
        (sk("a"), 2, 2, 1, 0, "match"),
        (sk("b"), 3, 1, 0, 0, "mismatch"),
        (sk("c"), None, 1, 0, 1, "not_reported"),
        (sk("d"), 1, 0, 0, 0, "no_participants"),
        (sk("failed"), None, 1, 0, 0, "no_recording"),
    )


def test_guest_conversions_form_referral_chains(spark, feeds):
    signups = {
        "ann": "2026-01-01",
        "bo": "2026-02-01",
        "cy": "2026-03-01",
        "di": "2026-04-01",
    }
    guest_visits = [
        ("ann", " BO ", "2026-01-31T23:59"),
        ("bo", "cy", "2026-02-10"),
        ("ann", "cy", "2026-02-20"),
    ]
    guest_visits += [("ann", "di", "2026-04-01"), ("cy", "ann", "2025-12-30")]
    source = feeds(
        users=[
            version(name, email=name, created_at=created_at)
            for name, created_at in signups.items()
        ],
        recordings=[make_recording(name, None, f"by {name}") for name in signups],
        participants=[
            make_participant(f"by {host}", guest_email=email, joined_at=joined_at)
            for host, email, joined_at in guest_visits
        ],
    )
    assert rows_of(analytics.guest_conversion(spark, source)) == to_multiset(
        (sk("bo"), 1, datetime(2026, 1, 31, 23, 59), sk("by ann"), sk("ann"), 1),
        (sk("cy"), 2, datetime(2026, 2, 10), sk("by bo"), sk("bo"), 19),
        (sk("ann"), 1, datetime(2025, 12, 30), sk("by cy"), sk("cy"), 2),
    )
    assert rows_of(analytics.referral_chains(spark, source)) == to_multiset(
        (sk("ann"), None, sk("ann"), 0, 1, 2),
        (sk("bo"), sk("ann"), sk("ann"), 1, 1, 1),
        (sk("cy"), sk("bo"), sk("ann"), 2, 0, 0),
        (sk("di"), None, sk("di"), 0, 0, 0),
    )


def test_late_arrival_requires_delay_over_one_day(spark, feeds):
    users = [
        version("ann", "2026-05-31T23:59:59.900000", updated_at="2026-05-30T23:59:59"),
        version("ann", "2026-06-01", updated_at="2026-05-30T23:59:59"),
        version("ann", "2026-06-01", updated_at="2026-05-30"),
        version("ann", "2026-06-01", updated_at="2026-06-02"),
        version("ann", "2026-06-01", updated_at="n/a"),
    ]
    assert rows_of(
        quality.late_arrival_report(spark, feeds(users=users))
    ) == to_multiset(
        ("raw_users", "2026-05", 1, 0, 86400, 0),
        ("raw_users", "2026-06", 3, 2, 172800, 1),
    )


def test_storage_is_estimated_from_the_median_rate(spark, feeds):
    def make_sized_recording(
        raw_id: str | None,
        recording_type: str,
        participant_count: str,
        storage_mb: str | None,
    ) -> dict:
        return make_recording(
            None,
            None,
            raw_id,
            recording_type=recording_type,
            participant_count=participant_count,
            storage_mb=storage_mb,
        )

    with_storage = [
        make_sized_recording(None, "audio", "2", storage_mb)
        for storage_mb in ("0", "4", "6", "1000000", "1000001", "-1")
    ]
    missing_storage = [
        make_sized_recording("a", "audio", "500", None),
        make_sized_recording("b", "video", "1", None),
        make_sized_recording("c", "audio", "501", None),
    ]
    assert rows_of(
        learning.storage_estimates(
            spark, feeds(recordings=with_storage + missing_storage)
        )
    ) == to_multiset(
        (sk("a"), "audio", 4, 2.5, 1250), (sk("b"), "video", 0, None, None)
    )


def test_kpi_reconciliation_reports_dropped_sessions_per_view(spark, feeds):
    recordings = [
        make_recording("ann", "2020-01-01", studio_id="s", storage_mb="1"),
        make_recording("ann", "2019-12-31T23:59", studio_id="s", storage_mb="2"),
        make_recording("nobody", None, studio_id="s", storage_mb="4"),
        make_recording("ann", "2030-12-31", storage_mb="8"),
    ]
    source = feeds(
        users=[version("ann")], studios=[version("s")], recordings=recordings
    )
    assert rows_of(quality.kpi_reconciliation(spark, source)) == to_multiset(
        ("kpi_monthly_recording_activity", 4, 2, 2, 6),
        ("kpi_user_engagement", 4, 3, 1, 4),
        ("kpi_studio_leaderboard", 4, 3, 1, 8),
    )


def test_mrr_reconciliation_accounts_for_all_active_revenue(spark, feeds):
    statuses = {"ann": "active", "bo": "trial", "cy": "active"}
    users = [version(name, plan_status=status) for name, status in statuses.items()]
    terms = [
        term(name, price, "2026-01-01")
        for name, price in {"ann": "2", "bo": "4", "cy": "0", "di": "8"}.items()
    ]
    terms += [
        term("ann", "1", "2026-02-01", "2026-07-01"),
        term("ann", "16", "2026-03-01", "2026-06-30"),
    ]
    assert rows_of(
        quality.mrr_reconciliation(spark, feeds(users=users, subscriptions=terms))
    ) == to_multiset(
        ("counted", 1, 1),
        ("not_latest", 1, 2),
        ("account_not_active", 1, 4),
        ("no_positive_price", 1, 0),
        ("unknown_user", 1, 8),
    )
