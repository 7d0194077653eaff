"""Jobs that maintain user history, since the user dimension is overwritten with the current state."""

from pyspark.sql import DataFrame

from sessionmart.models.history import build_plan_history, extract_plan_versions
from sessionmart.operators.history import to_open_scd2_rows, get_snapshot_changes
from sessionmart.operators.lookup import join_lookup
from sessionmart.plans.warehouse import Warehouse
from sessionmart.session import write_scratch_table
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.feeds import USERS

USER_SNAPSHOTS = "user_snapshots"
PLAN_HISTORY = "user_plan_history"


def snapshot_users(warehouse: Warehouse) -> DataFrame:
    """Snapshot the stored `stg_users` table into the SCD Type 2 history and return the updated history.

    Only users that changed since the last snapshot are read, so the job is idempotent.
    """
    users_table = warehouse.silver("stg_users")
    history_table = warehouse.table(USER_SNAPSHOTS)
    source_versions = warehouse.versions("stg_users")
    changed_df = users_table.changes_since(
        history_table.revision().notes.get("stg_users", 0)
    ).after
    updates_df = to_open_scd2_rows(changed_df.drop("silver_loaded_at"), "updated_at")
    if history_table.adopt_layout(updates_df.schema).number:
        snapshot_df = write_scratch_table(updates_df, "snapshot")
        existing_df = join_lookup(
            history_table.read(),
            snapshot_df.select("user_sk"),
            ["user_sk"],
            "left_semi",
        )
        updates_df = get_snapshot_changes(existing_df, snapshot_df, ["user_sk"])
    history_table.upsert(updates_df, ["user_sk", "valid_from"], source_versions)
    warehouse.refresh_views()
    return history_table.read()


def backfill_plan_history(warehouse: Warehouse, bronze: Bronze) -> DataFrame:
    """Rebuild every user's plan history from all bronze data, including changes that no snapshot captured."""
    history_table = warehouse.table(PLAN_HISTORY)
    history_table.replace(build_plan_history(extract_plan_versions(bronze.read(USERS))))
    warehouse.refresh_views()
    return history_table.read()
