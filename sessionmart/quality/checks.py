"""Generic data quality check types. The checks specific to this warehouse are declared in `suite`.

A check can list its `violations`. For counting, it instead provides a per-row `evidence` expression, which lets a
report run any number of checks in a single pass over each table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.operators.lookup import join_lookup

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about one column of one table. Nulls pass unless a subclass specifies otherwise."""

    table: str
    column: str

    # How failures are counted: rows with non-null `evidence`, its distinct values, or its duplicated values.
    counts: ClassVar[Literal["rows", "values", "repeats"]] = "rows"

    @property
    @abstractmethod
    def name(self) -> str:
        """The check name shown in reports."""

    @property
    def tables(self) -> tuple[str, ...]:
        """The tables that the check reads."""
        return (self.table,)

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per failure. An empty result means the check passes."""

    @abstractmethod
    def evidence(self) -> str:
        """Return a SQL expression for the per-row string used to count failures. Rows that yield null are ignored."""


class RowCheck(Check):
    """A check evaluated independently on each row."""

    @property
    @abstractmethod
    def broken(self) -> str:
        """The SQL predicate that matches failing rows."""

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.broken)

    def evidence(self) -> str:
        return f"IF({self.broken}, '', NULL)"


class NotNull(RowCheck):
    """Checks that the column is not null."""

    name = "not_null"

    @property
    def broken(self) -> str:
        return f"`{self.column}` IS NULL"


@dataclass(frozen=True)
class Between(RowCheck):
    """Checks that values are within an inclusive range, for rows matching the SQL predicate `where`."""

    low: float
    high: float
    where: str = "true"
    name = "between"

    @property
    def broken(self) -> str:
        return f"({self.where}) AND (`{self.column}` < {self.low} OR `{self.column}` > {self.high})"


@dataclass(frozen=True)
class Forbidden(RowCheck):
    """Checks that no row matches a SQL predicate."""

    label: str
    condition: str

    @property
    def name(self) -> str:
        return self.label

    @property
    def broken(self) -> str:
        return self.condition


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Checks that each string exactly matches one of `values`. Each distinct invalid value is one failure."""

    values: tuple[str, ...]
    name = "accepted_values"
    counts = "values"

    @property
    def broken(self) -> str:
        quoted_values = ", ".join(
            "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
            for value in self.values
        )
        return f"`{self.column}` NOT IN ({quoted_values})"

    def violations(self, tables: Tables) -> DataFrame:
        return _value_counts(super().violations(tables), self.column)

    def evidence(self) -> str:
        return f"IF({self.broken}, string(`{self.column}`), NULL)"


class Unique(Check):
    """Checks that the column has no duplicates. Each duplicated value is one failure."""

    name = "unique"
    counts = "repeats"

    def violations(self, tables: Tables) -> DataFrame:
        return _value_counts(
            tables[self.table].filter(F.isnotnull(self.column)), self.column
        ).filter("row_count > 1")

    def evidence(self) -> str:
        return f"string(`{self.column}`)"


@dataclass(frozen=True)
class Relationship(Check):
    """Checks referential integrity against a parent column of the same type. Nulls fail if `required` is set."""

    parent: str
    parent_column: str
    required: bool = False
    label: str = "relationships"

    @property
    def name(self) -> str:
        return self.label

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.parent)

    def flag_orphans(
        self, child_df: DataFrame, tables: Tables, flag_column: str
    ) -> DataFrame:
        """Add a boolean column marking the child rows that fail the check."""
        parent_keys_df = tables[self.parent].selectExpr(
            f"`{self.parent_column}` AS `{self.column}`", "true AS _has_parent"
        )
        is_orphan = F.expr(
            f"_has_parent IS NULL AND ({self.required} OR `{self.column}` IS NOT NULL)"
        )
        return join_lookup(child_df, parent_keys_df.distinct(), [self.column]).select(
            *child_df.columns, is_orphan.alias(flag_column)
        )

    def violations(self, tables: Tables) -> DataFrame:
        return (
            self.flag_orphans(tables[self.table], tables, "_orphaned")
            .filter("_orphaned")
            .drop("_orphaned")
        )

    def evidence(self) -> str:
        return f"coalesce('=' || `{self.column}`, IF({self.required}, 'null', NULL))"

    def parent_evidence(self) -> str:
        """Return a SQL expression over the parent table that matches the `evidence` of valid child rows."""
        return f"'=' || `{self.parent_column}`"


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("row_count"))
