"""Incremental dimension updates between rebuilds, recomputing only the rows affected by changes in silver.

Both sides of each join grow with the batch, so sort-merge joins are used instead of broadcasts.
"""

from pyspark.sql import DataFrame

from sessionmart.clock import Clock
from sessionmart.models import gold
from sessionmart.operators.sieve import bloom_semi_join
from sessionmart.plans.warehouse import Warehouse
from sessionmart.session import write_scratch_table
from sessionmart.sources.table import TableMetadata

ACCOUNT_TABLES = ("stg_users", "stg_subscriptions")


def get_affected_user_keys(
    warehouse: Warehouse, last_versions: TableMetadata
) -> DataFrame:
    """Return the keys of users whose account or subscriptions have changed since `last_versions`."""
    subscription_changes = warehouse.silver("stg_subscriptions").changes_since(
        last_versions["stg_subscriptions"]
    )
    user_changes = warehouse.silver("stg_users").changes_since(
        last_versions["stg_users"]
    )
    return write_scratch_table(
        subscription_changes.before.union(subscription_changes.after)
        .select("user_sk")
        .union(user_changes.keys)
        .distinct(),
        "users",
    )


def build_dim_user_rows(
    warehouse: Warehouse, user_keys_df: DataFrame, versions: TableMetadata, clock: Clock
) -> DataFrame:
    """Build the `dim_user` rows for the given user keys from the specified silver versions."""
    inputs = (warehouse.silver(name).read(versions[name]) for name in ACCOUNT_TABLES)
    return gold.dim_user(
        *(
            bloom_semi_join(df, user_keys_df, ["user_sk"]).hint("merge")
            for df in inputs
        ),
        clock
    )


def update_users(warehouse: Warehouse, clock: Clock) -> None:
    """Incrementally update `dim_user` to match a full rebuild from stored silver."""
    table = warehouse.table("dim_user")
    current_versions = warehouse.versions(*ACCOUNT_TABLES)
    last_versions = table.revision().notes
    if not last_versions:
        warehouse.rebuild_dimension("dim_user", clock)
    elif last_versions != current_versions:
        table.upsert(
            build_dim_user_rows(
                warehouse,
                get_affected_user_keys(warehouse, last_versions),
                current_versions,
                clock,
            ),
            ["user_sk"],
            current_versions,
        )


def update_studios(warehouse: Warehouse, clock: Clock) -> None:
    """Update `dim_studio` to match a rebuild. Requires a current `dim_user`; owner details originate in `stg_users`."""
    table = warehouse.table("dim_studio")
    current_versions = warehouse.versions("stg_studios", "stg_users")
    last_versions = table.revision().notes
    if not current_versions.keys() <= last_versions.keys():
        warehouse.rebuild_dimension("dim_studio", clock)
    elif last_versions | current_versions != last_versions:
        studios_table = warehouse.silver("stg_studios")
        owner_keys_df = write_scratch_table(
            warehouse.silver("stg_users")
            .changes_since(last_versions["stg_users"])
            .keys,
            "owners",
        )
        owner_changed_df = bloom_semi_join(
            studios_table.read(), owner_keys_df, ["user_sk"]
        )
        changed_df = studios_table.changes_since(last_versions["stg_studios"]).after
        affected_df = write_scratch_table(
            changed_df.unionByName(owner_changed_df).distinct(), "studios"
        )
        users_df = bloom_semi_join(
            warehouse.read("dim_user"),
            affected_df.select("user_sk").distinct(),
            ["user_sk"],
        )
        table.upsert(
            gold.dim_studio(affected_df, users_df.hint("merge"), clock),
            ["studio_sk"],
            current_versions,
        )
