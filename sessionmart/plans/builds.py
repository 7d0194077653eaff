"""Warehouse builds with data quality checks, run either after the build or as gates between stages."""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.functions.numbers import sum_amount
from sessionmart.operators.merge import count_differences
from sessionmart.plans.lineage import (
    ALL_RELATIONS,
    SILVER,
    VIEWS,
    Relations,
    get_layer,
    upstream_of,
)
from sessionmart.plans.warehouse import Warehouse
from sessionmart.quality.report import Report, ControlTotal, run_checks
from sessionmart.quality.suite import get_checks
from sessionmart.session import run_in_parallel
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.seeds import literal_table

CHECK_RESULTS = "check_results"
AUDIT_COLUMNS = ("silver_loaded_at", "gold_loaded_at", "dwh_updated_at")

# The column summed as a control total, for quickly reconciling two copies of a relation.
CONTROL_COLUMNS = {
    "stg_recordings": "storage_mb",
    "stg_subscriptions": "mrr_usd_normalised",
    "dim_user": "current_mrr_usd",
    "fact_recording": "storage_mb",
    "kpi_mrr_summary": "total_mrr_usd",
    "kpi_churned_users": "lost_mrr_usd",
}

# Each relation is built after its upstream dependencies, and no earlier than the tables its checks reference.
_GATE_STAGES = (
    (*SILVER, "dim_date"),
    ("dim_user",),
    ("dim_studio", "fact_recording", "kpi_mrr_summary"),
    ("kpi_monthly_recording_activity", "kpi_user_engagement", "kpi_studio_leaderboard"),
    ("kpi_churned_users",),
)
_INVENTORY_SCHEMA = "table_name string, layer string, kind string, row_count bigint, control_total decimal(38,2)"
_COMPARISON_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"
_GATE_REPORT_SCHEMA = "table_name string, status string, row_count bigint, checks_run bigint, failed_checks bigint, blocked_by string"


class RelationStats(NamedTuple):
    """Summary statistics for a table or view."""

    table_name: str
    layer: str
    kind: str
    row_count: int
    control_total: Decimal | None


def collect_relation_stats(
    spark: SparkSession, relations: Relations, names: Collection[str] = ALL_RELATIONS
) -> list[RelationStats]:
    """Collect row counts and control totals for the named relations in parallel."""

    def collect_stats(name: str) -> RelationStats:
        total_expr = (
            sum_amount(CONTROL_COLUMNS[name])
            if name in CONTROL_COLUMNS
            else F.lit(None)
        )
        ((row_count, control_total),) = (
            relations[name].select(F.count("*"), total_expr).collect()
        )
        return _make_relation_stats(name, row_count, control_total)

    return run_in_parallel(spark, collect_stats, names)


def build_inventory(
    spark: SparkSession, relations: Relations, names: Collection[str] = ALL_RELATIONS
) -> DataFrame:
    """Return a DataFrame with one `RelationStats` row per relation."""
    return literal_table(
        spark, collect_relation_stats(spark, relations, names), _INVENTORY_SCHEMA
    )


def compare_relations(
    spark: SparkSession, before: Mapping[str, DataFrame], after: Relations
) -> DataFrame:
    """Return the before, after, added and removed row counts for each relation in `before`, ignoring audit columns."""

    def compare_relation(name: str) -> tuple:
        return (
            name,
            *count_differences(
                before[name].drop(*AUDIT_COLUMNS), after[name].drop(*AUDIT_COLUMNS)
            ).first(),
        )

    return literal_table(
        spark, run_in_parallel(spark, compare_relation, before), _COMPARISON_SCHEMA
    )


@dataclass(frozen=True)
class BuildResult:
    """The relations and data quality report produced by a completed build."""

    relations: Relations
    checks: Report

    def summary(self) -> DataFrame:
        """Return the `build_inventory` columns plus each relation's number of failed checks."""
        spark = self.checks.rows.sparkSession
        failure_counts = Counter(
            result.table_name
            for result in self.checks.rows.collect()
            if result.failures
        )
        rows = [
            (*_make_relation_stats(name, *totals), failure_counts[name])
            for name, totals in self.checks.totals.items()
        ]
        return literal_table(spark, rows, f"{_INVENTORY_SCHEMA}, failed_checks bigint")


def build(
    warehouse: Warehouse,
    bronze: Bronze,
    clock: Clock,
    *,
    retract: bool = False,
    full: bool = False,
) -> BuildResult:
    """Build the whole warehouse, run all checks and persist their results. Failed checks do not stop the build."""
    relations = warehouse.run(bronze, clock, retract=retract, full=full)
    totals = [ControlTotal(name, CONTROL_COLUMNS.get(name)) for name in ALL_RELATIONS]
    report = run_checks(warehouse.spark, relations, totals=totals)
    warehouse.table(CHECK_RESULTS).replace(report.rows.coalesce(1))
    return BuildResult(relations, report)


def gated_build(warehouse: Warehouse, bronze: Bronze, clock: Clock) -> Report:
    """Build and validate one stage at a time, skipping everything downstream of a failed check.

    A failed relation is not rolled back, and branches that do not depend on it continue. Checks that reference a
    skipped table are not run.
    """
    report_rows = []
    failed: set[str] = set()
    built: set[str] = set()
    for stage in _GATE_STAGES:
        blockers = {name: sorted(upstream_of(name) & failed) for name in stage}
        report_rows += [
            (name, "skipped", None, 0, 0, ",".join(blockers[name]))
            for name in stage
            if blockers[name]
        ]
        runnable = [name for name in stage if not blockers[name]]
        if not runnable:
            continue
        relations = warehouse.run(bronze, clock, runnable)
        built.update(runnable)
        checks = [
            check for check in get_checks(*runnable) if built.issuperset(check.tables)
        ]
        report = run_checks(
            warehouse.spark,
            relations,
            checks,
            [ControlTotal(name) for name in runnable],
        )
        results = report.rows.collect()
        check_counts = Counter(result.table_name for result in results)
        failure_counts = Counter(
            result.table_name for result in results if result.failures
        )
        failed.update(failure_counts)
        for name, (row_count, _) in report.totals.items():
            report_rows.append(
                (
                    name,
                    "failed" if name in failed else "ok",
                    row_count,
                    check_counts[name],
                    failure_counts[name],
                    None,
                )
            )
    return Report(
        literal_table(warehouse.spark, report_rows, _GATE_REPORT_SCHEMA),
        passed=not failed,
    )


def _make_relation_stats(
    name: str, row_count: int, control_total: Decimal | None
) -> RelationStats:
    return RelationStats(
        name,
        get_layer(name),
        "view" if name in VIEWS else "table",
        row_count,
        control_total,
    )
