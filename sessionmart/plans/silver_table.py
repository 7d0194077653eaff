"""A stored silver table that incrementally merges new raw versions without rereading old ones.

Each stored row has three metadata columns in addition to its visible columns:

- `_version` is the ordering key of the id's latest raw version, used to reject older versions that arrive late.
- `_state` is the row's last merge outcome: `inserted`, `updated`, `stale` (its latest version no longer qualifies, but
  the row is still visible) or `withdrawn` (a hidden tombstone that prevents an old version from reinserting the id).
- `_revision` is the table revision of the row's last visible change. Downstream tables use it to detect changes.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.functions.dates import timestamp_literal
from sessionmart.models.silver import SilverModel
from sessionmart.models.versions import (
    BUSINESS_TIME,
    get_latest_versions,
    get_tie_breaker_columns,
)
from sessionmart.operators.latest import latest_per_key
from sessionmart.operators.merge import align_to_schema
from sessionmart.operators.sieve import bloom_semi_join
from sessionmart.session import run_in_parallel
from sessionmart.sources.bronze import Bronze, count_rows_per_load_date
from sessionmart.sources.table import TableMetadata, Table

_METADATA_COLUMNS = ("_version", "_state", "_revision")
_ROWS_READ_KEY = "rows_read_per_load_day"
_STREAM_PROGRESS_KEY = "streamed"
_AS_OF_KEY = "as_of"
_MAY_BE_STALE_KEY = "may_hold_stale_rows"


class Changes(NamedTuple):
    """The `keys` changed since the `earlier` snapshot, with their visible rows `before` and `after` the change."""

    keys: DataFrame
    earlier: DataFrame
    after: DataFrame

    @property
    def before(self) -> DataFrame:
        return bloom_semi_join(self.earlier, self.keys, self.keys.columns)


class MicroBatch(NamedTuple):
    """A micro-batch of a `stream`. Each row at `paths` belongs to one batch `number`, but batches may be replayed."""

    stream: str
    number: int
    paths: list[str]


class SilverTable:
    """A materialized silver model, populated by batch runs with `load` or by a stream with `absorb`."""

    def __init__(self, table: Table, model: SilverModel):
        self.table = table
        self.model = model

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table without tombstones or metadata columns."""
        return _filter_visible_rows(self.table.read(version))

    def changes_since(self, version: int) -> Changes:
        """Return the rows inserted, updated or withdrawn after `version`. File statistics prune older files."""
        changed_df = self.table.read().filter(f"_revision > {version}")
        keys_df = changed_df.select(self.model.key)
        after_df = _filter_visible_rows(changed_df)
        snapshot_df = self.read(version) if version else after_df.filter("false")
        return Changes(keys_df, align_to_schema(snapshot_df, after_df.schema), after_df)

    def stale_rows(self) -> DataFrame:
        """Return the rows that are still visible but would be dropped by a rebuild."""
        return _filter_visible_rows(self.table.read().filter("_state = 'stale'"))

    def rebuild(self, bronze: Bronze, clock: Clock) -> None:
        """Rebuild the table from all of bronze, counting the rows of the same files in parallel."""
        raw_df = bronze.read(self.model.feed)

        def write() -> None:
            candidates_df = self._candidates(raw_df, clock, whole_loads=True)
            notes = {
                _ROWS_READ_KEY: {},
                _STREAM_PROGRESS_KEY: None,
                _AS_OF_KEY: str(clock.today),
                _MAY_BE_STALE_KEY: False,
            }
            self.table.replace(
                candidates_df.withColumn(
                    "_revision", F.lit(self.table.revision().number + 1)
                ),
                notes,
            )

        _, counts = run_in_parallel(
            raw_df.sparkSession,
            lambda job: job(),
            [write, lambda: count_rows_per_load_date(raw_df)],
        )
        self.table.note({_ROWS_READ_KEY: counts})

    def load(self, bronze: Bronze, clock: Clock, retract: bool) -> None:
        """Merge the bronze rows added since the last run, and refresh date-dependent columns as of `clock`.

        The table metadata tracks the rows read per load date. Bronze is append-only, so a date of any age is reread if
        and only if its count has changed. Rows are counted before they are read, so concurrent appends are not missed.
        """
        last_revision = self.table.revision()
        if not last_revision.number:
            self.rebuild(bronze, clock)
            return
        read_counts = last_revision.notes.get(_ROWS_READ_KEY, {})
        bronze_counts = count_rows_per_load_date(bronze.read(self.model.feed))
        streamed_counts = self._streamed_from(
            bronze, last_revision.notes.get(_STREAM_PROGRESS_KEY)
        )
        pending_dates = [
            date
            for date, count in bronze_counts.items()
            if count not in (read_counts.get(date), streamed_counts.get(date))
        ]
        raw_df = bronze.read(self.model.feed, pending_dates)
        candidates_df = self._candidates(raw_df, clock, whole_loads=True)
        self._merge(
            raw_df,
            candidates_df,
            bool(pending_dates),
            clock,
            retract,
            {_ROWS_READ_KEY: bronze_counts},
        )

    def absorb(self, raw_df: DataFrame, clock: Clock, batch: MicroBatch) -> None:
        """Merge a micro-batch of raw rows, soft-deleting the ids that no longer qualify.

        The rows are recorded as read, so a later `load` from the same bronze skips fully streamed load dates.
        """
        last_revision = self.table.revision()
        batch_counts = count_rows_per_load_date(raw_df)
        notes = (
            {
                _STREAM_PROGRESS_KEY: _stream_progress(
                    last_revision.notes.get(_STREAM_PROGRESS_KEY), batch, batch_counts
                )
            }
            if batch_counts
            else {}
        )
        candidates_df = self._candidates(raw_df, clock, whole_loads=False)
        self._merge(
            raw_df,
            candidates_df,
            bool(batch_counts) or not last_revision.number,
            clock,
            retract=True,
            notes=notes,
        )

    def merge_report(self, since_version: int) -> DataFrame:
        """Return a single row of key counts by merge outcome since `since_version`."""
        return self.table.read().selectExpr(
            f"'{self.model.name}' AS table_name",
            f"count_if(_state = 'inserted' AND _revision > {since_version}) AS inserted",
            f"count_if(_state = 'updated' AND _revision > {since_version}) AS updated",
            f"count_if(_state IN ('inserted', 'updated') AND _revision <= {since_version}) AS unchanged",
            "count_if(_state = 'stale') AS kept",
            "count_if(_state != 'withdrawn') AS row_count",
        )

    def _streamed_from(
        self, bronze: Bronze, progress: TableMetadata | None
    ) -> dict[str, int]:
        """Return streamed row counts per load date. Empty if the paths differ or bronze has a load cutoff."""
        is_applicable = (
            progress
            and not bronze.loaded_before
            and progress["paths"] == bronze.watched_paths(self.model.feed)
        )
        return progress["after"] if is_applicable else {}

    def _candidates(
        self, raw_df: DataFrame, clock: Clock, whole_loads: bool
    ) -> DataFrame:
        """Return the latest version of each id as an initial load would store it, with a placeholder `_revision`.

        With `whole_loads`, `raw_df` has every row of each load time it covers, so a stored version that ties with a
        candidate was already compared during deduplication. Otherwise the raw text is kept as a cross-batch tie-breaker.
        """
        model = self.model
        raw_text_expr = (
            "CAST(NULL AS array<string>)"
            if whole_loads
            else f"array({', '.join(get_tie_breaker_columns(model.feed))})"
        )
        metadata_exprs = [
            f"struct({BUSINESS_TIME} AS business_time, _loaded_at AS loaded_at, {raw_text_expr} AS raw_text) AS _version",
            f"IF({model.admits or 'true'}, 'inserted', 'withdrawn') AS _state",
            "0 AS _revision",
        ]
        return model.clean(
            get_latest_versions(raw_df, model.feed),
            clock,
            [F.expr(expr) for expr in metadata_exprs],
        )

    def _merge(
        self,
        raw_df: DataFrame,
        candidates_df: DataFrame,
        has_new_rows: bool,
        clock: Clock,
        retract: bool,
        notes: TableMetadata,
    ) -> None:
        last_revision = self.table.adopt_layout(candidates_df.schema)
        pending_updates = self._due_changes(last_revision.notes, clock, retract)
        if not has_new_rows and not pending_updates:
            return
        revision_column = {"_revision": F.lit(last_revision.number + 1)}
        audit_columns = revision_column | {
            "silver_loaded_at": timestamp_literal(clock.run_time)
        }

        def resolve_upserts(
            stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
        ) -> DataFrame:
            upserts_df = _get_rows_to_upsert(
                stored_df, batch_df, keys, self.model.natural_key, retract
            )
            return (
                self._with_due_changes(upserts_df, pending_updates, audit_columns)
                if pending_updates
                else upserts_df
            )

        notes = {
            **notes,
            _AS_OF_KEY: str(clock.today),
            _MAY_BE_STALE_KEY: bool(self.model.admits) and not retract,
        }
        batch_keys_df = raw_df.select(self.model.columns[self.model.key])
        self.table.merge(
            candidates_df.withColumns(revision_column),
            [self.model.key],
            resolve_upserts,
            notes,
            batch_keys=batch_keys_df,
        )

    def _due_changes(
        self, notes: TableMetadata, clock: Clock, retract: bool
    ) -> dict[str, Column]:
        """Return update expressions for columns that can become outdated without a new version of the row."""
        is_new_day = self.model.as_of and notes.get(_AS_OF_KEY) != str(clock.today)
        updates = self.model.as_of(clock.today) if is_new_day else {}
        if retract and notes.get(_MAY_BE_STALE_KEY):
            updates["_state"] = F.expr("IF(_state = 'stale', 'withdrawn', _state)")
        return updates

    def _with_due_changes(
        self,
        upserts_df: DataFrame,
        pending_updates: dict[str, Column],
        audit_columns: dict[str, Column],
    ) -> DataFrame:
        """Add the outdated stored rows missing from `upserts_df`, then apply `pending_updates` to all outdated rows."""
        is_outdated = F.struct(*pending_updates) != F.struct(
            *(value.alias(name) for name, value in pending_updates.items())
        )
        outdated_df = (
            self.table.read()
            .filter(is_outdated)
            .replace("inserted", "updated", "_state")
        )
        combined_df = outdated_df.selectExpr("*", "false AS _is_news").unionByName(
            upserts_df.selectExpr("*", "true AS _is_news")
        )
        audit_updates = {
            name: F.when(is_outdated, value).otherwise(F.col(name))
            for name, value in audit_columns.items()
        }
        return (
            latest_per_key(combined_df, [self.model.key], ["_is_news"])
            .drop("_is_news")
            .withColumns(pending_updates | audit_updates)
        )


def _stream_progress(
    last_progress: TableMetadata | None, batch: MicroBatch, batch_counts: dict[str, int]
) -> TableMetadata:
    """Return a stream's cumulative row counts per load date before and after a batch. A replayed batch counts once.

    Batch runs and other streams may have read the same rows, so their counts are never added to these.
    """
    counts_before = {}
    if (
        last_progress
        and last_progress["stream"] == batch.stream
        and last_progress["paths"] == batch.paths
        and last_progress["number"] <= batch.number
    ):
        counts_before = last_progress[
            "before" if last_progress["number"] == batch.number else "after"
        ]
    return {
        **batch._asdict(),
        "before": counts_before,
        "after": dict(Counter(counts_before) + Counter(batch_counts)),
    }


def _filter_visible_rows(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter("_state != 'withdrawn'").drop(*_METADATA_COLUMNS)


def _get_rows_to_upsert(
    stored_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    natural_key: str,
    retract: bool,
) -> DataFrame:
    """Return the rows to upsert for candidates that change a key's values, state or version, dropping the rest.

    Deduplication leaves the candidates partitioned and sorted by `natural_key`, so joining on it does not shuffle them.
    """
    value_columns = [
        name
        for name in candidates_df.columns
        if name not in {*keys, *_METADATA_COLUMNS}
    ]
    same_values = " AND ".join(
        f"old.{name} <=> new.{name}"
        for name in value_columns
        if name != "silver_loaded_at"
    )
    same_times = " AND ".join(
        f"old._version.{field} <=> new._version.{field}"
        for field in ("business_time", "loaded_at")
    )
    action_expr = f"""
        CASE
            WHEN old._state IS NULL THEN new._state
            WHEN new._version < old._version AND NOT ({same_times} AND new._version.raw_text IS NULL) THEN NULL
            WHEN new._state = 'withdrawn' AND old._state = 'withdrawn' THEN NULL
            WHEN new._state = 'withdrawn' THEN nullif(IF({retract}, 'withdrawn', 'stale'), old._state)
            WHEN old._state = 'withdrawn' THEN 'inserted'
            WHEN old._state = 'stale' OR NOT ({same_values}) THEN 'updated'
        END
    """
    old_df = stored_df.selectExpr(natural_key, "struct(*) AS old").hint("merge")
    joined_df = candidates_df.selectExpr(natural_key, *keys, "struct(*) AS new").join(
        old_df, natural_key, "left"
    )
    actions_df = joined_df.selectExpr(
        "*", f"{action_expr} AS action", "action != 'stale' AS take_new"
    )
    return actions_df.filter(
        "action IS NOT NULL OR new._version > old._version"
    ).selectExpr(
        *keys,
        *(f"IF(take_new, new.{name}, old.{name}) AS {name}" for name in value_columns),
        "new._version AS _version",
        "coalesce(action, old._state) AS _state",
        "IF(take_new, new._revision, old._revision) AS _revision",
    )
