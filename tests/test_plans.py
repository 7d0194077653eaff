"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from sessionmart import Bronze, Warehouse
from sessionmart.clock import REPORTING_CLOCK
from sessionmart.models import kpis
from sessionmart.plans.lineage import ALL_RELATIONS, TABLES
from sessionmart.quality.report import aggregate_check_metrics
from sessionmart.quality.suite import get_checks
from sessionmart.queries import analytics
from sessionmart.queries.inputs import derive_relations
from tests.support import get_final_plan

SLOW_OPERATORS = re.compile("Python|Pandas|CartesianProduct|BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def stored(spark, messy_source):
    return Warehouse(spark).run(Bronze(spark, messy_source), REPORTING_CLOCK)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_RELATIONS)
def test_models_avoid_python_udfs_and_non_equi_joins(spark, messy_source, name):
    assert not SLOW_OPERATORS.search(
        get_physical_plan(derive_relations(spark, messy_source)[name])
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.pre_churn_tiers,
        analytics.mrr_monthly_movements,
        analytics.usage_by_plan_at_time,
        analytics.peak_concurrent_recordings,
        analytics.approx_rolling_attendees,
        analytics.guest_conversion,
    ],
)
def test_time_range_queries_avoid_range_joins(spark, messy_source, query):
    plan = get_physical_plan(query(spark, messy_source))
    assert not SLOW_OPERATORS.search(plan)
    assert not re.search(r"Join .* [<>]=? ", plan)


def test_models_do_not_broadcast_when_auto_broadcast_is_disabled(spark, messy_source):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    relations = derive_relations(session, messy_source)
    assert not any(
        "Broadcast" in get_physical_plan(relations[name]) for name in ALL_RELATIONS
    )


def test_silver_table_shuffles_once_after_partial_aggregation(spark, messy_source):
    _, before_shuffle = get_physical_plan(
        derive_relations(spark, messy_source)["stg_recordings"]
    ).split("Exchange")
    assert "partial_max" in before_shuffle


def test_kpi_reuses_bronze_shuffle_across_branches(spark, messy_source):
    plan = get_final_plan(
        derive_relations(spark, messy_source)["kpi_monthly_recording_activity"]
    )
    assert plan.count("FileScan parquet [raw_id") == 1


def test_date_dimension_join_does_not_shuffle_fact_table(stored):
    plan = get_physical_plan(
        kpis.with_month(stored["fact_recording"], stored["dim_date"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_kpi_views_prune_long_text_column_from_fact_table(stored):
    for name in (
        "kpi_monthly_recording_activity",
        "kpi_user_engagement",
        "kpi_studio_leaderboard",
    ):
        assert "session_title" not in get_physical_plan(stored[name])


def test_all_table_checks_share_one_scan_per_table_and_two_shuffles(stored):
    plan = get_physical_plan(aggregate_check_metrics(stored, get_checks(*TABLES)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        len(TABLES),
        2,
        0,
    )
