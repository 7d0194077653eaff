"""Incrementally update silver and downstream tables from streams of raw record versions."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionmart.clock import Clock
from sessionmart.models.history import (
    PLAN_VERSION_KEY,
    build_plan_history,
    extract_plan_versions,
    preferred_versions,
)
from sessionmart.operators.lookup import join_lookup
from sessionmart.plans import live_dimensions, live_kpis
from sessionmart.plans.history import PLAN_HISTORY
from sessionmart.plans.lineage import SILVER
from sessionmart.plans.silver_table import MicroBatch, SilverTable
from sessionmart.plans.warehouse import Warehouse
from sessionmart.session import run_in_parallel, write_scratch_table
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.feeds import USERS
from sessionmart.streaming.runner import AVAILABLE_NOW, TriggerConfig, get_current_batch

PLAN_VERSIONS = "user_plan_versions"


class DownstreamTable(NamedTuple):
    """A table that `update` refreshes from its inputs: silver tables, or downstream tables that depend only on silver."""

    inputs: tuple[str, ...]
    update: Callable[[Warehouse, Clock], None]


DOWNSTREAM_TABLES = {
    "dim_user": DownstreamTable(
        live_dimensions.ACCOUNT_TABLES, live_dimensions.update_users
    ),
    "dim_studio": DownstreamTable(
        ("stg_studios", "dim_user"), live_dimensions.update_studios
    ),
    "fact_recording": DownstreamTable(("stg_recordings",), Warehouse.merge_fact),
    live_kpis.LIVE_MONTHLY_ACTIVITY: DownstreamTable(
        ("stg_recordings",), live_kpis.update_monthly_activity
    ),
    live_kpis.LIVE_MRR_SUMMARY: DownstreamTable(
        live_dimensions.ACCOUNT_TABLES, live_kpis.update_mrr_summary
    ),
}
LIVE_TABLES = (*SILVER, *DOWNSTREAM_TABLES)


def stream_tables(
    warehouse: Warehouse,
    bronze: Bronze,
    table_names: Collection[str],
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the given `LIVE_TABLES` so they match a full rebuild over all rows seen, regardless of arrival order.

    Upstream dependencies are maintained too, and recordings that turn out not to be completed are retracted. The feeds
    advance independently but run in one query, so every table has a single writer. On startup, downstream tables are
    refreshed from the existing silver tables. After that, tables and published views update only when a micro-batch
    arrives, so that is also when subscriptions expire.
    """
    if unknown_tables := sorted(set(table_names) - set(LIVE_TABLES)):
        raise ValueError(
            f"These cannot be kept by this stream: {', '.join(unknown_tables)}."
        )
    required_tables = _with_dependencies(table_names)
    downstream_tables = [
        table for name, table in DOWNSTREAM_TABLES.items() if name in required_tables
    ]
    first_stage = [
        table for table in downstream_tables if set(table.inputs) <= set(SILVER)
    ]
    silver_tables = [
        warehouse.silver(name) for name in SILVER if name in required_tables
    ]
    feeds = [silver.model.feed for silver in silver_tables]
    paths_by_feed = {feed.name: bronze.watched_paths(feed) for feed in feeds}

    def refresh_downstream(clock: Clock) -> None:
        for stage in (
            first_stage,
            [table for table in downstream_tables if table not in first_stage],
        ):
            run_in_parallel(
                warehouse.spark, lambda table: table.update(warehouse, clock), stage
            )
        warehouse.refresh_views(clock)

    def process_batch(batch_df: DataFrame, clock: Clock) -> None:
        query_id, batch_id = get_current_batch(warehouse.spark)

        def merge_into_silver(silver: SilverTable) -> None:
            feed = silver.model.feed
            raw_df = batch_df.filter(F.col("table_name") == feed.table).select(
                *feed.schema.names
            )
            silver.absorb(
                raw_df, clock, MicroBatch(query_id, batch_id, paths_by_feed[feed.name])
            )

        run_in_parallel(warehouse.spark, merge_into_silver, silver_tables)
        refresh_downstream(clock)

    if all(silver.table.exists() for silver in silver_tables):
        refresh_downstream(pace.clock or Clock.now())
    job_name = "-".join(feed.name for feed in feeds)
    return pace.start(
        pace.read_together(bronze, feeds), warehouse.root, job_name, process_batch
    )


def stream_plan_history(
    warehouse: Warehouse, bronze: Bronze, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update the user plan history.

    A late-arriving version can split, shift or merge closed periods, so all versions are retained and the history is
    recomputed for each user in the micro-batch.
    """
    versions_table = warehouse.table(PLAN_VERSIONS)
    history_table = warehouse.table(PLAN_HISTORY)

    def process_batch(batch_df: DataFrame, _clock: Clock) -> None:
        new_versions_df = write_scratch_table(
            extract_plan_versions(batch_df), "versions"
        )
        versions_table.merge(new_versions_df, PLAN_VERSION_KEY, preferred_versions)
        users_df = new_versions_df.select("user_sk").distinct()
        history_table.replace_keys(
            users_df,
            build_plan_history(
                join_lookup(versions_table.read(), users_df, ["user_sk"], "left_semi")
            ),
        )
        warehouse.refresh_views()

    return pace.start(
        pace.read(bronze, USERS), warehouse.root, PLAN_HISTORY, process_batch
    )


def _with_dependencies(names: Collection[str]) -> set[str]:
    return set(names).union(
        *(
            _with_dependencies(DOWNSTREAM_TABLES[name].inputs)
            for name in names
            if name in DOWNSTREAM_TABLES
        )
    )
