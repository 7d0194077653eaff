"""Incremental load operators: high-water marks, upserts, change sets, schema evolution and change detection."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    IntegerType,
    StructField,
    StructType,
)

from sessionmart.functions.columns import ColumnOrName
from sessionmart.functions.dates import timestamp_literal
from sessionmart.operators.sieve import split_by_bloom_filter

# Change set entry metadata: the set's number, whether it is a data row, and whether it replaces its key's older rows.
CHANGE_FIELDS = [
    StructField("_change", IntegerType()),
    StructField("_is_row", BooleanType()),
    StructField("_replaces", BooleanType()),
]


def get_high_water_mark(
    target_df: DataFrame, loaded_at_column: ColumnOrName
) -> datetime | None:
    """Return the latest load time in `target_df`, or None if it is empty."""
    return target_df.agg(F.max(loaded_at_column)).first()[0]


def filter_incremental_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    loaded_at_column: str,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Return the source rows loaded after the target's high-water mark, flagged by `past_mark`.

    Returns all rows if the target is empty. `lookback` also includes rows loaded within that interval before the mark,
    to catch loads that became visible late.
    """
    high_water_mark = get_high_water_mark(target_df, loaded_at_column)
    if high_water_mark is None:
        return source_df.withColumn("past_mark", F.lit(True))
    is_past_mark = F.col(loaded_at_column) > timestamp_literal(high_water_mark)
    predicate = (
        is_past_mark
        if lookback is None
        else F.col(loaded_at_column) >= timestamp_literal(high_water_mark - lookback)
    )
    return source_df.filter(predicate).withColumn("past_mark", is_past_mark)


def upsert(target_df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite matched rows and insert the rest, without deletes. Batch keys must be unique; matching is null-safe."""
    return apply_changes(target_df, build_change_set(1, batch), keys)


def changed_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch rows that are new or differ from the stored row with the same key."""
    existing_df = stored.select(*keys, F.struct(*batch.columns).alias("_stored"))
    is_unchanged = F.col("_stored").eqNullSafe(F.struct(*batch.columns))
    return (
        batch.join(existing_df.hint("merge"), list(keys), "left")
        .filter(~is_unchanged)
        .select(*batch.columns)
    )


def build_change_set(
    change_number: int, df: DataFrame, replaced_keys_df: DataFrame | None = None
) -> DataFrame:
    """Build a change set that inserts `df` and deletes older rows matching `replaced_keys_df` (default: `df`'s keys)."""

    def with_metadata(entries_df: DataFrame, is_row: bool, replaces: bool) -> DataFrame:
        return entries_df.selectExpr(
            "*",
            f"{change_number} AS _change",
            f"{is_row} AS _is_row",
            f"{replaces} AS _replaces",
        )

    if replaced_keys_df is None:
        return with_metadata(df, True, True)
    return with_metadata(df, True, False).unionByName(
        with_metadata(replaced_keys_df, False, True), allowMissingColumns=True
    )


def apply_changes(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply any number of change sets to `base_df`, using one anti join to drop rows replaced by a later set."""
    combined_df = base_df.selectExpr("*", "0 AS _change").union(
        changes_df.filter("_is_row").select(*base_df.columns, "_change")
    )
    tombstone_keys = [f"`{key}` AS `_ended_{key}`" for key in keys]
    tombstones_df = changes_df.filter("_replaces").selectExpr(
        *tombstone_keys, "_change AS _ended_in"
    )
    is_replaced = " AND ".join(
        [*(f"`{key}` <=> `_ended_{key}`" for key in keys), "_ended_in > _change"]
    )
    return combined_df.join(tombstones_df, F.expr(is_replaced), "left_anti").drop(
        "_change"
    )


def get_replaced_rows(
    stored: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that a new change set replaces or deletes.

    Key matching is null-safe. Only the Bloom filter is broadcast, never the keys.
    """
    tombstones_df = changes_df.filter("_replaces")
    candidates_df, _ = split_by_bloom_filter(
        stored, tombstones_df, keys, tombstones_df.count()
    )
    replaced_keys_df = tombstones_df.selectExpr(
        *(f"`{key}` AS `_ended_{key}`" for key in keys)
    )
    is_replaced = " AND ".join(f"`{key}` <=> `_ended_{key}`" for key in keys)
    return candidates_df.join(
        replaced_keys_df.hint("merge"), F.expr(is_replaced), "left_semi"
    )


def schemas_match(left: StructType, right: StructType) -> bool:
    """Return whether two schemas have the same column names, types and order, ignoring nullability."""
    return left.simpleString() == right.simpleString()


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to `schema`: add missing columns as nulls, drop extra columns and cast changed types.

    Column names are matched case-insensitively.
    """
    if schemas_match(df.schema, schema):
        return df
    existing_columns = {name.lower(): df[f"`{name}`"] for name in df.columns}
    return df.select(
        *(
            existing_columns.get(field.name.lower(), F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def with_existence_flags(df: DataFrame, key: str, **tables: DataFrame) -> DataFrame:
    """Add a flag per named table indicating whether it contains the row's key. The key must be unique in every input."""
    flagged_df = df
    for name, table_df in tables.items():
        flagged_df = flagged_df.join(
            table_df.select(key, F.lit(True).alias(name)), key, "left"
        )
    return flagged_df.fillna(False, list(tables))


def with_change_type(after_df: DataFrame, before_df: DataFrame, key: str) -> DataFrame:
    """Add `outcome` (`new`, `changed` or `same`) to `after_df`, based on a null-safe comparison with `before_df`."""
    values = F.struct(*(name for name in after_df.columns if name != key))
    change_type = (
        F.when(F.isnull("_before"), "new")
        .when(values == F.col("_before"), "same")
        .otherwise("changed")
    )
    joined_df = after_df.join(
        before_df.select(key, values.alias("_before")), key, "left"
    )
    return joined_df.select(*after_df.columns, change_type.alias("outcome"))


def count_differences(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row with `rows_before`, `rows_after`, `rows_added` and `rows_removed`, matching duplicates one to one.

    Atomic columns are shuffled and compared as two 64-bit hashes with different seeds. Spark's hash skips nulls, so
    each column's null indicator is hashed too. Nested columns are compared directly.
    """
    combined_df = before_df.selectExpr("*", "false AS _is_after").unionByName(
        after_df.selectExpr("*", "true AS _is_after")
    )
    atomic_columns = [
        F.col(field.name)
        for field in before_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    nested_columns = [
        field.name
        for field in before_df.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    hashes = [
        F.xxhash64(F.lit(seed), *map(F.isnull, atomic_columns), *atomic_columns).alias(
            f"_hash_{seed}"
        )
        for seed in (1, 2)
    ]
    counts_df = combined_df.groupBy(*hashes, *nested_columns).agg(
        F.expr("count_if(NOT _is_after) AS _before"),
        F.expr("count_if(_is_after) AS _after"),
    )
    return counts_df.selectExpr(
        "coalesce(sum(_before), 0) AS rows_before",
        "coalesce(sum(_after), 0) AS rows_after",
        "coalesce(sum(greatest(_after - _before, 0)), 0) AS rows_added",
        "coalesce(sum(greatest(_before - _after, 0)), 0) AS rows_removed",
    )
