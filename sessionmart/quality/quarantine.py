"""Quarantine rows that fail data quality checks, separating them from valid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sessionmart.quality.checks import Check, Relationship, RowCheck, Tables
from sessionmart.quality.suite import COLUMN_CHECKS, ROW_KEYS, get_checks
from sessionmart.sources.table import Table


def get_failure_reasons(
    tables: Tables, name: str, checks: Sequence[Check]
) -> DataFrame:
    """Return the key of each failing row with its failed check count and a sorted list of `column:check` reasons.

    Uniqueness checks are skipped because their failures cannot be attributed to a single row.
    """
    df = tables[name]
    conditions = {}
    for index, check in enumerate(checks):
        reason = f"{check.column}:{check.name}"
        if isinstance(check, RowCheck):
            conditions[reason] = check.broken
        elif isinstance(check, Relationship):
            conditions[reason] = f"_orphaned_{index}"
            df = check.flag_orphans(df, tables, conditions[reason])
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in sorted(conditions.items())
    )
    failure_count_expr = " + ".join(
        f"IF({condition}, 1, 0)" for condition in conditions.values()
    )
    flagged_df = df.selectExpr(
        ROW_KEYS[name],
        f"{failure_count_expr} AS failed_checks",
        f"concat_ws(',', {reason_exprs}) AS reasons",
    )
    return flagged_df.filter("failed_checks > 0")


def quarantine_rows(
    tables: Tables, name: str, valid_table: Table, quarantine_table: Table
) -> None:
    """Write each row unchanged to either `valid_table` or, with its failure reasons, `quarantine_table`.

    Only the checked columns pass through the parent table lookups; full rows are joined only to the failing keys.
    """
    df, key = tables[name], ROW_KEYS[name]
    quarantine_table.replace(
        df.join(
            get_failure_reasons(tables, name, get_checks(name, among=COLUMN_CHECKS)),
            key,
        )
    )
    valid_table.replace(df.join(quarantine_table.read(), key, "left_anti"))
