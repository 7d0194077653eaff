"""Access to the stored warehouse tables and orchestration of their updates."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionmart.clock import Clock
from sessionmart.models import gold
from sessionmart.models.silver import SILVER_MODELS
from sessionmart.plans import views
from sessionmart.plans.lineage import (
    ALL_RELATIONS,
    MODELS,
    SILVER,
    VIEWS,
    Relations,
    get_layer,
    tables_behind,
)
from sessionmart.plans.silver_table import SilverTable
from sessionmart.session import run_in_parallel, new_scratch_path
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.folders import Folder
from sessionmart.sources.table import Table

# Build order. Branches run in parallel, as do the tables within each step of a branch.
_BUILD_BRANCHES = (
    (["stg_users", "stg_subscriptions", "stg_studios"], ["dim_user"], ["dim_studio"]),
    (["stg_recordings"], ["fact_recording"]),
    (["stg_participants", "dim_date"],),
)

# Most queries on recordings filter by session date.
_SORT_BY = {"stg_recordings": "date_key", "fact_recording": "date_key"}


class Warehouse:
    """Silver and gold tables under `root`, which defaults to a new directory in the shared scratch space.

    Each table commits atomically and records how much of its input it has processed, so a run that is interrupted at
    any point is safe to rerun.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

    def table(self, name: str) -> Table:
        """Return the stored table for a relation, history or log."""
        return Table(
            self.spark, f"{self.root}/{get_layer(name)}/{name}", _SORT_BY.get(name)
        )

    def silver(self, name: str) -> SilverTable:
        """Return a silver table with merge and change-tracking operations."""
        return SilverTable(self.table(name), SILVER_MODELS[name])

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a stored table."""
        return self.silver(name).read() if name in SILVER else self.table(name).read()

    def versions(self, *names: str) -> dict[str, int]:
        """Return the tables' current versions, which downstream tables record as checkpoints."""
        return {name: self.table(name).revision().version for name in names}

    def relations(self, clock: Clock) -> Relations:
        """Return the stored tables and the KPI views over them as of `clock`."""
        return Relations(lambda name: None if name in VIEWS else self.read(name), clock)

    def run(
        self,
        bronze: Bronze,
        clock: Clock,
        select: Collection[str] = ALL_RELATIONS,
        *,
        retract: bool = False,
        full: bool = False,
    ) -> Relations:
        """Update the selected relations, reading the others as currently stored.

        Silver and fact tables are merged, dimensions are rebuilt and views are published. By default a merge never
        deletes, so a recording is retained even if its latest version is no longer completed. With `retract` it is
        removed, and the warehouse always matches a rebuild. `full` rebuilds the merged tables from scratch. Previously
        published views are refreshed whether or not they are selected.
        """
        if unknown := sorted(set(select) - set(MODELS)):
            raise ValueError(f"Unknown relations: {', '.join(unknown)}.")

        def build_branch(branch: Sequence[list[str]]) -> None:
            for step in branch:
                names = [name for name in step if name in select]
                run_in_parallel(
                    self.spark,
                    lambda name: self._update(name, bronze, clock, retract, full),
                    names,
                )

        try:
            run_in_parallel(self.spark, build_branch, _BUILD_BRANCHES)
            return self.publish(clock, [name for name in VIEWS if name in select])
        finally:
            self.refresh_views(clock)

    def publish(
        self, clock: Clock, names: Collection[str] = VIEWS, shared: bool = False
    ) -> Relations:
        """Register relations as temp views so that `spark.sql` can query them by name.

        `shared` views are available to every session of the application as `global_temp.<name>`, and replace those of
        any other warehouse. Both kinds are refreshed by this application's later runs, streams and maintenance jobs.
        """
        tables = {table for name in names for table in tables_behind(name)}
        revisions = self._revisions(tables)
        relations = self.relations(clock)

        def define_view(name: str) -> None:
            base_revisions = {table: revisions[table] for table in tables_behind(name)}
            views.define(
                self.spark,
                views.View(name, shared, self.root, clock, base_revisions),
                relations[name],
            )

        run_in_parallel(self.spark, define_view, names)
        return relations

    def refresh_views(self, clock: Clock | None = None) -> None:
        """Republish every view whose base tables have a new revision or whose as-of date differs from `clock`."""
        outdated_views = defaultdict(list)
        for session, view in views.list_published_views(self.spark, self.root):
            as_of = clock or view.clock
            if (
                as_of.today != view.clock.today
                or self._revisions(view.revisions) != view.revisions
            ):
                outdated_views[session, as_of, view.shared].append(view.name)
        for (session, as_of, shared), names in outdated_views.items():
            Warehouse(session, self.root).publish(as_of, names, shared)

    def stored(self) -> list[str]:
        """List the tables that exist in storage, including history and log tables."""
        names = [
            name
            for layer in ("silver", "gold")
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        ]
        return [name for name in names if self.table(name).exists()]

    def merge_fact(self, clock: Clock, full: bool = False) -> None:
        """Merge unprocessed `stg_recordings` changes into the fact table, creating it if needed.

        If the model's columns have changed, the table schema evolves without recomputing the stored rows.
        """
        recordings_table = self.silver("stg_recordings")
        fact_table = self.table("fact_recording")
        last_versions = fact_table.revision().notes
        current_versions = self.versions("stg_recordings")
        if full or not last_versions:
            fact_table.replace(
                gold.fact_recording(recordings_table.read(), clock), current_versions
            )
            return
        changes = recordings_table.changes_since(last_versions["stg_recordings"])
        upserts_df = gold.fact_recording(changes.after, clock)
        if last_versions == current_versions:
            fact_table.adopt_layout(upserts_df.schema)
        else:
            fact_table.replace_keys(changes.keys, upserts_df, current_versions)

    def rebuild_dimension(self, name: str, clock: Clock) -> None:
        """Overwrite `dim_user` or `dim_studio` from the stored tables, recording the silver versions it reflects."""
        source_versions = {}
        for source in MODELS[name].inputs:
            source_versions |= (
                self.versions(source)
                if source in SILVER
                else self.table(source).revision().notes
            )
        self.table(name).replace(self.relations(clock).derive(name), source_versions)

    def _update(
        self, name: str, bronze: Bronze, clock: Clock, retract: bool, full: bool
    ) -> None:
        if name in SILVER and full:
            self.silver(name).rebuild(bronze, clock)
        elif name in SILVER:
            self.silver(name).load(bronze, clock, retract)
        elif name == "fact_recording":
            self.merge_fact(clock, full)
        elif name == "dim_date":
            self.table(name).replace(Relations.from_bronze(bronze, clock)[name])
        else:
            self.rebuild_dimension(name, clock)

    def _revisions(self, tables: Iterable[str]) -> dict[str, int]:
        return {name: self.table(name).revision().number for name in tables}
