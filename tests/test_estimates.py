"""Test results that have no direct SQL equivalent.

Compare sketches with exact aggregates, check connected components against a graph search,
and evaluate models on held-out data.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionmart import Clock
from sessionmart.analytics import revenue, usage
from sessionmart.clock import REPORTING_CLOCK
from sessionmart.learning import churn, forecast, segments
from sessionmart.models.calendar import generate_calendar
from sessionmart.queries import analytics, learning
from sessionmart.queries.inputs import derive_relations
from sessionmart.queries.specs import render_sql
from sessionmart.sources.seeds import literal_table
from tests.support import assert_matches_sql, to_multiset, rows_of, run_sql

SUBSCRIPTION_TERMS_SCHEMA = "user_sk string, plan_type string, billing_cycle string, mrr_usd decimal(10,2), start_date date, stop_date date"
SESSIONS_SCHEMA = "host_user_sk string, started_at timestamp_ntz"


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request, data_dir, messy_source, empty_source) -> str:
    return {
        "sample": str(data_dir / "sf0.01"),
        "messy": messy_source,
        "empty": empty_source,
    }[request.param]


def run_spec_sql(source: str, name: str) -> list[dict]:
    return run_sql(source, render_sql(name)).to_pylist()


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_monthly_sketches_are_close_to_exact_aggregates(spark, source):
    activity = run_spec_sql(source, "kpi_monthly_recording_activity")
    exact = {(row["year_month"], row["recording_type"]): row for row in activity}
    durations = defaultdict(list)
    for row in run_spec_sql(source, "fact_recording"):
        if row["started_at"] and row["duration_minutes"] is not None:
            durations[f"{row['started_at']:%Y-%m}", row["recording_type"]].append(
                row["duration_minutes"]
            )

    estimates = analytics.approx_monthly_activity(spark, source).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        expected, values = exact[row[:2]], sorted(durations[row[:2]])
        assert row.total_sessions == expected["total_sessions"]
        assert is_close_count(row.unique_hosts, expected["unique_hosts"])
        assert is_close_count(row.active_studios, expected["active_studios"])
        for quantile, value in [
            (0.5, row.median_duration_minutes),
            (0.95, row.p95_duration_minutes),
        ]:
            assert (value is None) == (not values)
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert not values or any(
                abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    fact_df = spark.range(300_000).selectExpr(
        "20260101 AS date_key",
        "'audio' AS recording_type",
        "string(id) AS host_user_sk",
        "string(id div 3) AS studio_sk",
        "id * 60 AS duration_seconds",
    )
    (row,) = usage.approximate_monthly_activity(
        fact_df, generate_calendar(spark)
    ).collect()
    assert is_close_count(row.unique_hosts, 300_000) and is_close_count(
        row.active_studios, 100_000
    )
    assert (
        abs(row.median_duration_minutes - 150_000) <= 3000
        and abs(row.p95_duration_minutes - 285_000) <= 3000
    )


def test_rolling_attendees_are_close_to_exact_counts(spark, source):
    exact = {
        row["date_value"]: row for row in run_spec_sql(source, "rolling_attendees")
    }
    estimates = analytics.approx_rolling_attendees(spark, source).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, row["attendances_30d"]) for day, row in exact.items()
    )
    assert all(
        is_close_count(row.people_30d, exact[row.date_value]["people_30d"])
        for row in estimates
    )


def test_collaboration_groups_match_breadth_first_search(spark, source):
    users_by_recording = defaultdict(set)
    recordings_by_user = defaultdict(set)
    for row in run_spec_sql(source, "attendances"):
        if row["user_sk"]:
            users_by_recording[row["recording_sk"]].add(row["user_sk"])
            recordings_by_user[row["user_sk"]].add(row["recording_sk"])
    expected = Counter()
    unvisited = set(recordings_by_user)
    while unvisited:
        component, reachable = set(), {unvisited.pop()}
        while reachable != component:
            component = reachable
            recordings = set().union(*(recordings_by_user[user] for user in component))
            reachable = set().union(
                *(users_by_recording[recording] for recording in recordings)
            )
        expected.update(
            (user, min(component), len(component), len(recordings))
            for user in component
        )
        unvisited -= component
    assert rows_of(analytics.collaboration_groups(spark, source)) == expected


def test_churn_backtest_scores_every_holdout_customer(spark, source):
    scored_df = learning.churn_risk(spark, source)
    assert_matches_sql(
        scored_df.drop("churn_score"), source, render_sql("churn_outcomes")
    )
    assert all(0 <= row.churn_score <= 1 for row in scored_df.collect())


def test_churn_scores_meet_minimum_auc_and_are_deterministic(spark, data_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    first, second = (
        learning.churn_risk(session, str(data_dir / "sf0.1")).collect()
        for session in (spark, other_session)
    )
    churned_scores, retained_scores = (
        [row.churn_score for row in first if row.churned == outcome]
        for outcome in (True, False)
    )
    area_under_curve = (
        1 + np.sign(np.subtract.outer(churned_scores, retained_scores)).mean()
    ) / 2
    assert area_under_curve >= 0.65
    assert sorted(first) == sorted(second)


def test_churn_features_do_not_leak_future_data(spark):
    as_of_date = date(2026, 1, 1)
    common_fields = ("pro", "annual", Decimal(10), date(2025, 3, 1))
    terms = [
        ("stays", *common_fields, None),
        ("leaves", *common_fields, date(2026, 1, 2)),
    ]
    terms.append(
        ("leaves", "pro", "monthly", Decimal(99), date(2026, 1, 2), date(2026, 2, 1))
    )
    sessions = [
        ("stays", datetime(2025, 12, 1)),
        ("leaves", datetime(2025, 12, 1)),
        ("stays", datetime(2026, 1, 2)),
    ]
    features_df = churn.build_churn_features(
        literal_table(spark, terms, SUBSCRIPTION_TERMS_SCHEMA),
        literal_table(spark, sessions, SESSIONS_SCHEMA),
        as_of_date,
    )
    assert rows_of(features_df, "user_sk", "churned") == to_multiset(
        ("stays", False), ("leaves", True)
    )
    assert len(rows_of(features_df, *churn.FEATURE_BINS)) == 1
    assert churn.ChurnModel.fit(features_df.filter("churned")).weights == {}


def test_segments_are_compact_ordered_and_deterministic(spark, data_dir):
    source = str(data_dir / "sf0.01")
    hosts = learning.usage_segments(spark, source).collect()
    recent_sessions = {
        row["user_sk"]: row["sessions_30d"]
        for row in run_spec_sql(source, "engagement_tiers")
    }
    expected = {
        row["user_sk"]: (
            recent_sessions[row["user_sk"]],
            row["lifetime_sessions"],
            max(row["total_minutes_recorded"], 0),
        )
        for row in run_spec_sql(source, "kpi_user_engagement")
        if row["lifetime_sessions"]
    }
    assert sorted(host.user_sk for host in hosts) == sorted(expected)
    points = np.array([host[1:4] for host in hosts])
    labels = np.array([host.segment for host in hosts])
    assert np.allclose(
        points,
        [[math.log1p(value) for value in expected[host.user_sk]] for host in hosts],
    )

    clusters = [points[labels == segment] for segment in (1, 2, 3, 4)]
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        <= 0.3 * len(points) * points.var(axis=0).sum()
    )
    assert np.all(np.diff([cluster[:, 1].mean() for cluster in clusters]) > 0)
    assert sorted(learning.usage_segments(spark, source).collect()) == sorted(hosts)


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 4, 9])
def test_near_duplicate_points_use_as_many_segments_as_possible(spark, distinct_points):
    points = [(0.0, 1 + i / 1e6, 2.0) for i in range(distinct_points)] * 2
    scores_df = literal_table(
        spark, points, ", ".join(f"{name} double" for name in segments.SCORE_COLUMNS)
    )
    assignments = rows_of(segments.with_segments(scores_df))
    assert len(assignments) == distinct_points
    assert {row[-1] for row in assignments} == set(
        range(1, min(distinct_points, 4) + 1)
    )


def test_small_outlier_cluster_gets_own_segment_regardless_of_partitioning(spark):
    inliers = [
        (x / 4, y / 4, z / 4) for x in range(17) for y in range(17) for z in range(17)
    ] * 2
    outliers = [(60.0, 60.0 + offset, 60.0) for offset in range(3)]
    scores_df = literal_table(
        spark,
        inliers + outliers,
        ", ".join(f"{name} double" for name in segments.SCORE_COLUMNS),
    )
    first, second = (
        rows_of(segments.with_segments(scores_df.repartition(num_partitions)))
        for num_partitions in (1, 7)
    )
    assert first == second
    assert sorted(row[:3] for row in first if row[3] == 4) == outliers


def test_linear_growth_is_forecast_exactly(spark):
    start_dates = [date(2025 + month // 12, month % 12 + 1, 5) for month in range(24)]
    terms_df = literal_table(
        spark,
        [("u", "pro", "monthly", Decimal(10), start, None) for start in start_dates],
        SUBSCRIPTION_TERMS_SCHEMA,
    )
    users_df = literal_table(
        spark, [("u", None)], "user_sk string, country_code string"
    )
    assert rows_of(
        forecast.forecast_mrr(terms_df, users_df, REPORTING_CLOCK, months=2)
    ) == to_multiset(
        ("pro", None, "2026-07", 1, 180, 190, 190, 190),
        ("pro", None, "2026-08", 2, 180, 200, 200, 200),
    )


def test_12_month_forecast_beats_naive_baseline(spark, data_dir):
    source = str(data_dir / "sf0.1")
    tables = derive_relations(spark, source)
    terms_df = revenue.get_paid_terms(tables["stg_subscriptions"], tables["stg_users"])
    actual_df = (
        terms_df.filter(revenue.is_active_on(date(2026, 6, 30)))
        .join(tables["stg_users"].select("user_sk", "country_code"), "user_sk")
        .groupBy(*forecast.SERIES_KEYS)
        .agg(F.sum("mrr_usd"))
    )
    actual = defaultdict(Decimal, {row[:2]: row[2] for row in actual_df.collect()})
    forecasts = (
        learning.mrr_forecast(spark, source, Clock.on(date(2025, 7, 1)))
        .filter("months_ahead = 12")
        .collect()
    )

    def sum_absolute_errors(column: str) -> Decimal:
        return sum(abs(row[column] - actual[row[:2]]) for row in forecasts)

    assert sum_absolute_errors("forecast_mrr_usd") < sum_absolute_errors(
        "current_mrr_usd"
    )
    assert (
        np.mean(
            [
                row.lower_mrr_usd <= actual[row[:2]] <= row.upper_mrr_usd
                for row in forecasts
            ]
        )
        >= 0.75
    )
