"""SCD Type 2 operators: snapshots, validity periods and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.operators.merge import upsert
from sessionmart.operators.running import (
    time_slices,
    with_earlier_aggregate,
    with_later_aggregate,
    with_preceding_aggregate,
)


def to_open_scd2_rows(current_df: DataFrame, updated_at_column: str) -> DataFrame:
    """Convert current rows to open-ended SCD2 rows, valid from their update time."""
    return current_df.withColumns(
        {
            "valid_from": F.col(updated_at_column),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )


def get_snapshot_changes(
    history_df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the SCD2 rows opened or closed by a snapshot built with `to_open_scd2_rows`.

    Rows are identified by key and `valid_from`. A new key opens a row. A strictly later `valid_from` closes the key's
    open row and opens a new one. Anything else is a no-op: closed rows never change, and keys missing from the
    snapshot stay open.
    """
    row_struct = F.struct(*snapshot_df.columns)
    open_df = history_df.filter("valid_to IS NULL").select(
        *keys, row_struct.alias("stored")
    )
    closed_row = F.col("stored").withField("valid_to", F.col("seen.valid_from"))
    changes = F.when(F.isnull("stored"), F.array("seen")).when(
        F.expr("seen.valid_from > stored.valid_from"), F.array(closed_row, "seen")
    )
    return (
        snapshot_df.select(*keys, row_struct.alias("seen"))
        .join(open_df, list(keys), "left")
        .select(F.inline(changes))
    )


def apply_snapshot(
    history_df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge a snapshot into `history_df` and return the full updated history."""
    return upsert(
        history_df,
        get_snapshot_changes(history_df, snapshot_df, keys),
        [*keys, "valid_from"],
    )


def build_validity_periods(
    versions_df: DataFrame, key: str, time_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse consecutive versions with unchanged attributes into contiguous validity periods.

    Expects one row per key and time. Returns the key, `valid_from`, `valid_to` (null for the last period), the
    attributes, and `previous`, a struct of the previous period's attributes.
    """
    states_df = versions_df.select(
        key,
        F.col(time_column).alias("valid_from"),
        F.struct(time_column, F.struct(*attributes).alias("state")).alias("version"),
    )
    changes_df = (
        with_earlier_aggregate(
            states_df, "before", F.max, "version", keys=[key], time="valid_from"
        )
        .filter("version.state IS DISTINCT FROM before.state")
        .selectExpr(key, "valid_from", "version.state", "before.state AS previous")
    )
    periods_df = with_later_aggregate(
        changes_df, "valid_to", F.min, "valid_from", keys=[key], time="valid_from"
    )
    return periods_df.select(key, "valid_from", "valid_to", "state.*", "previous")


def join_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
) -> DataFrame:
    """Join each event to its key's latest version at or before the event time, with null attributes if there is none.

    Both sides must have one row per key and time. They are unioned into a single timeline to avoid a range join, which
    would pair every event with every version of the same key.
    """
    attributes = [
        name for name in versions_df.columns if name not in (key, version_time)
    ]
    version_events_df = versions_df.select(
        key,
        F.col(version_time).alias(event_time),
        F.struct(version_time, *attributes).alias("_version"),
    )
    timeline_df = with_preceding_aggregate(
        events_df.unionByName(version_events_df, allowMissingColumns=True),
        "_in_force",
        F.max,
        "_version",
        keys=[key],
        order=[event_time, F.isnull("_version")],
        slices=time_slices(event_time),
    )
    return timeline_df.filter("_version IS NULL").select(
        *events_df.columns, *(f"_in_force.{name}" for name in attributes)
    )
