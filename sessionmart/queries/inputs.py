"""Provide warehouse relations to the predefined queries, either derived lazily or materialized."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from sessionmart.clock import REPORTING_CLOCK, Clock
from sessionmart.plans.lineage import Relations, with_upstream
from sessionmart.plans.warehouse import Warehouse
from sessionmart.sources.bronze import Bronze


def derive_relations(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> Relations:
    """Return the relations as one lazy plan over bronze, so that column pruning avoids casting unused columns."""
    return Relations.from_bronze(Bronze(spark, source), clock)


def build_relations(
    spark: SparkSession,
    source: str,
    names: Iterable[str],
    clock: Clock,
    location: str | None,
) -> Relations:
    """Create or upsert the named relations and their upstream dependencies in a persisted warehouse."""
    return Warehouse(spark, location).run(
        Bronze(spark, source), clock, with_upstream(names)
    )
