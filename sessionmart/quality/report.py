"""Run data quality checks in batches, scanning each table only once."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sessionmart.quality.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowCheck,
    Tables,
    Unique,
)
from sessionmart.quality.suite import ALL_CHECKS, ROW_KEYS
from sessionmart.session import run_in_parallel
from sessionmart.sources.seeds import literal_table

_RESULT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, status string"


@dataclass(frozen=True)
class ControlTotal:
    """A row count and optional decimal column sum to compute in the same scan as a table's checks."""

    table: str
    column: str | None = None

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)

    def evidence(self) -> str:
        return f"coalesce(string(`{self.column}`), '')" if self.column else "''"


@dataclass(frozen=True)
class Report:
    """A small DataFrame of check results with an overall pass/fail flag.

    `totals` maps each table with a `ControlTotal` to its row count and column sum.
    """

    rows: DataFrame
    passed: bool
    totals: dict[str, tuple[int, Decimal | None]] = field(default_factory=dict)


def run_checks(
    spark: SparkSession,
    tables: Tables,
    checks: Sequence[Check] = ALL_CHECKS,
    totals: Sequence[ControlTotal] = (),
) -> Report:
    """Run the checks and report a failure count for each, including those that pass. No table is modified."""
    metrics = defaultdict(Counter)
    for group_metrics in run_in_parallel(
        spark,
        partial(_collect_check_metrics, tables),
        _group_checks_by_shared_tables([*checks, *totals]),
    ):
        metrics.update(group_metrics)
    failure_counts = [metrics[check][check.counts] for check in checks]
    results = [
        (
            check.table,
            check.column,
            check.name,
            failure_count,
            "fail" if failure_count else "pass",
        )
        for check, failure_count in zip(checks, failure_counts, strict=True)
    ]
    totals_by_table = {
        total.table: (
            metrics[total]["rows"],
            Decimal(metrics[total]["total"] or 0) if total.column else None,
        )
        for total in totals
    }
    return Report(
        literal_table(spark, results, _RESULT_SCHEMA),
        not any(failure_counts),
        totals_by_table,
    )


def aggregate_check_metrics(
    tables: Tables, checks: Sequence[Check | ControlTotal]
) -> DataFrame:
    """Aggregate each check's `evidence()` expression into `rows`, distinct `values`, `repeats` and `total`.

    Returns at most one row per check, keyed by its index. All checks share one aggregation. Parent keys are unioned
    into it to eliminate matching child keys without a join, and map-side partial aggregation prevents skew from hot
    keys.
    """
    exprs_by_table = defaultdict(list)
    for index, check in enumerate(checks):
        exprs_by_table[check.table].append(f"{index}, false, {check.evidence()}")
        if isinstance(check, Relationship):
            exprs_by_table[check.parent].append(
                f"{index}, true, {check.parent_evidence()}"
            )
    control_total_indices = [
        index for index, check in enumerate(checks) if isinstance(check, ControlTotal)
    ]
    subtotal = F.expr(
        "CAST(times AS decimal(15, 0)) * try_cast(value AS decimal(22, 2))"
    )
    return (
        _unpivot_tables(tables, exprs_by_table, "check, from_parent, value")
        .filter("value IS NOT NULL")
        .groupBy("check", "value")
        .agg(F.expr("count(*) AS times"), F.expr("bool_or(from_parent) AS cleared"))
        .filter("NOT cleared")
        .groupBy("check")
        .agg(
            F.expr("sum(times) AS rows"),
            F.expr("count(*) AS values"),
            F.expr("count_if(times > 1) AS repeats"),
            F.sum(F.when(F.col("check").isin(control_total_indices), subtotal)).alias(
                "total"
            ),
        )
    )


def find_failing_rows(
    tables: Tables, checks: Sequence[RowCheck], value_type: str = "string"
) -> DataFrame:
    """Return one row per check and failing table row, with the row key and the invalid value."""
    exprs_by_table = defaultdict(list)
    for check in checks:
        value_expr = f"CAST(`{check.column}` AS {value_type})"
        exprs_by_table[check.table].append(
            f"'{check.table}', '{check.column}', {ROW_KEYS[check.table]}, {value_expr}, {check.broken}"
        )
    return (
        _unpivot_tables(
            tables,
            exprs_by_table,
            "table_name, column_name, row_key, bad_value, broken",
        )
        .filter("broken")
        .drop("broken")
    )


def find_invalid_values(
    tables: Tables, checks: Sequence[AcceptedValues | Unique]
) -> DataFrame:
    """Return each value that fails an accepted-values or uniqueness check, with its row count."""
    exprs_by_table = defaultdict(list)
    for check in checks:
        max_occurrences = 1 if check.counts == "repeats" else 0
        exprs_by_table[check.table].append(
            f"'{check.table}', '{check.column}', {check.evidence()}, {max_occurrences}"
        )
    values = _unpivot_tables(
        tables, exprs_by_table, "table_name, column_name, bad_value, allowed"
    ).filter("bad_value IS NOT NULL")
    value_counts = values.groupBy(*values.columns).agg(F.count("*").alias("row_count"))
    return value_counts.filter("row_count > allowed").drop("allowed")


def find_orphaned_rows(tables: Tables, checks: Sequence[Relationship]) -> DataFrame:
    """Return one row per relationship check and child row whose foreign key is missing from the parent table."""
    orphan_dfs = [
        check.violations(tables).selectExpr(
            f"'{check.table}' AS table_name",
            f"'{check.column}' AS column_name",
            f"{ROW_KEYS[check.table]} AS row_key",
            f"string(`{check.column}`) AS missing_value",
        )
        for check in checks
    ]
    return reduce(DataFrame.union, orphan_dfs)


def _group_checks_by_shared_tables(
    checks: Sequence[Check | ControlTotal],
) -> list[list[Check | ControlTotal]]:
    """Split checks into as many groups as possible such that no two groups read the same table."""
    groups: dict[frozenset[str], list[Check | ControlTotal]] = {}
    for check in checks:
        overlapping = [
            table_names
            for table_names in groups
            if not table_names.isdisjoint(check.tables)
        ]
        merged_checks = [
            member for table_names in overlapping for member in groups.pop(table_names)
        ]
        groups[frozenset(check.tables).union(*overlapping)] = [*merged_checks, check]
    return list(groups.values())


def _collect_check_metrics(
    tables: Tables, checks: Sequence[Check | ControlTotal]
) -> dict[Check | ControlTotal, Row]:
    return {
        checks[row.check]: row
        for row in aggregate_check_metrics(tables, checks).collect()
    }


def _unpivot_tables(
    tables: Tables, exprs_by_table: dict[str, list[str]], columns: str
) -> DataFrame:
    """Unpivot and union the tables, emitting one row per input row and entry in `exprs_by_table`.

    Each entry is a comma-separated list of SQL expressions matching `columns`.
    """
    unpivoted_dfs = [
        tables[name].selectExpr(
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({columns})"
        )
        for name, row_exprs in exprs_by_table.items()
    ]
    return reduce(DataFrame.union, unpivoted_dfs)
