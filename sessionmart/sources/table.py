"""Versioned Parquet tables with snapshot isolation for readers.

Overwriting a Parquet directory in place exposes partial writes to readers and loses data if the job fails. Instead,
every write goes to a new directory and then commits a small log file listing the directories in the new revision.
Merges are merge-on-read: they write only a change set of the modified rows and a deletion mask for the rows they
replace. `Table.compact` rewrites these into the base files on demand.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Collection, Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionmart.operators.masks import (
    MASK_SCHEMA,
    POSITION_COLUMNS,
    build_deletion_mask,
    apply_deletion_masks,
    with_row_position,
)
from sessionmart.operators.merge import (
    CHANGE_FIELDS,
    apply_changes,
    build_change_set,
    changed_rows,
    get_replaced_rows,
    schemas_match,
    align_to_schema,
)
from sessionmart.operators.sieve import split_by_bloom_filter
from sessionmart.session import write_scratch_table
from sessionmart.sources.folders import Folder

COMPACTED_FILE_BYTES = 128 * 1024**2
# Rows consist mostly of hexadecimal keys, which Snappy does not compress and Zstandard halves in size.
COMPRESSION = "zstd"
# Always broadcast deletion masks up to this size. They cover tens of millions of rows that a read would otherwise shuffle.
MASK_BROADCAST_BYTES = 16 * 1024**2

_PARTITION_COLUMN = "_part"
_UNPARTITIONED = ""

# Unique IDs of the writes made by this process. Only their directories are ever deleted.
_own_write_ids: set[str] = set()

MergeResolver = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
TableMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Revision:
    """A table snapshot. Revision 0 represents a table that has never been written.

    `version` is the number of the last revision that changed data; metadata updates and compaction do not advance it.
    `changes` lists the directories of the change sets, which replace rows by `keys`. `masks` lists one deletion mask
    directory per change set, holding the positions of the rows it replaced.
    """

    number: int = 0
    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    masks: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    is_compact: bool = False
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def all_folders(self) -> list[str]:
        return (
            [folder for folders in self.folders.values() for folder in folders]
            + self.changes
            + self.masks
        )

    @property
    def lacks_masks(self) -> bool:
        """Whether any change set predates deletion masks. If so, changes are applied by key until the next compaction."""
        return len(self.masks) < len(self.changes)


class Table:
    """A single-writer, multi-reader table, maintained by either merges or appends.

    Files are sorted by `sort_by` so that filters on that column can skip most pages. Each write can include metadata in
    `notes`, such as source offsets. It is committed atomically with the data, which makes reruns idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, sort_by: str | None = None):
        self.spark = spark
        self.path = path
        self._sort_by = sort_by
        self._log = Folder(spark, f"{path}/_revisions")

    def revision(self, number: int | None = None) -> Revision:
        """Return the given revision, or the latest by default."""
        if number is None:
            number = self._newest_number()
        if not number:
            return Revision()
        return Revision(
            **{
                "version": number,
                **json.loads(self._log.read_text(_log_file_name(number))),
            }
        )

    def exists(self) -> bool:
        return self._log.has(_log_file_name(1))

    def read(
        self, version: int | None = None, partitions: Container[str] | None = None
    ) -> DataFrame:
        """Read a table version, optionally limited to `partitions`. Later writes do not affect the result."""
        return self._read(
            self.revision() if version is None else self._last_with(version), partitions
        )

    def partition_pattern(self, name_pattern: str) -> str:
        """Return a glob for all directories of the partitions matching `name_pattern`, including unreferenced ones."""
        return f"{self.path}/*/{_PARTITION_COLUMN}={name_pattern}"

    def replace(self, df: DataFrame, notes: TableMetadata | None = None) -> None:
        """Overwrite the table with `df`."""
        self._add_rows(self.revision(), df, {}, notes)

    def append(
        self,
        df: DataFrame,
        partition_expr: Column | None = None,
        notes: TableMetadata | None = None,
    ) -> None:
        """Append rows, optionally partitioned by `partition_expr`."""
        last = self.revision()
        if last.changes:
            raise ValueError(f"The table at {self.path} is kept by merges.")
        self._add_rows(
            last,
            (
                df
                if partition_expr is None
                else df.withColumn(_PARTITION_COLUMN, partition_expr)
            ),
            last.folders,
            notes,
        )

    def note(self, notes: TableMetadata) -> None:
        """Update table metadata without changing any data."""
        last = self.revision()
        if last.notes | dict(notes) != last.notes:
            self._commit(last, notes)

    def adopt_layout(self, target_schema: StructType) -> Revision:
        """Add, drop and cast columns to match `target_schema`, preserving all rows. Return the latest revision."""
        last = self.revision()
        if not last.number or schemas_match(
            StructType.fromJson(last.schema), target_schema
        ):
            return last
        self._add_rows(
            last, align_to_schema(self._read(last), target_schema), {}, notes=None
        )
        return self.revision()

    def merge(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        resolver: MergeResolver = changed_rows,
        notes: TableMetadata | None = None,
        *,
        batch_keys: DataFrame | None = None,
    ) -> None:
        """Upsert the rows that `resolver` derives from the batch and the existing rows that may match its keys.

        Only the batch and those candidates are shuffled. The batch must have one row per key. A missing table is
        created, and an existing one is evolved to the batch's schema. The batch is first materialized in scratch
        storage. If it is deterministic, skip that copy by passing `batch_keys`, any DataFrame containing all its keys.
        """
        last = self.adopt_layout(batch_df.schema)
        if not last.number:
            self._add_rows(last, batch_df, {}, notes)
            return
        if batch_keys is None:
            batch_df = batch_keys = write_scratch_table(batch_df, "batch")
        candidates_df, _ = split_by_bloom_filter(
            self._read(last), batch_keys, keys, batch_keys.count()
        )
        self._add_changes(
            last,
            build_change_set(last.number + 1, resolver(candidates_df, batch_df, keys)),
            keys,
            notes,
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], notes: TableMetadata | None = None
    ) -> None:
        """Insert or replace rows by key, without comparing their values."""
        last = self.adopt_layout(df.schema)
        if last.number:
            self._add_changes(last, build_change_set(last.number + 1, df), keys, notes)
        else:
            self._add_rows(last, df, {}, notes)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, notes: TableMetadata | None = None
    ) -> None:
        """Atomically delete the rows matching `keys_df` and insert `df`. The rows of `keys_df` must be distinct."""
        last = self.adopt_layout(df.schema)
        if last.number:
            self._add_changes(
                last,
                build_change_set(last.number + 1, df, keys_df),
                keys_df.columns,
                notes,
            )
        else:
            self._add_rows(last, df, {}, notes)

    def compact(self) -> None:
        """Apply change sets to the base files and combine small files, skipping partitions that hold a single write.

        Data and `notes` are unchanged, and a second call is a no-op.
        """
        for partition in self.revision().folders:
            last = self.revision()
            folders = last.folders[partition] + last.changes
            if last.is_compact or (partition != _UNPARTITIONED and len(folders) == 1):
                continue
            num_files = (
                1
                + sum(self._folder(folder).size() for folder in folders)
                // COMPACTED_FILE_BYTES
            )
            df = self._read(last, {partition})
            df = (
                df.repartitionByRange(num_files, self._sort_by, *last.keys)
                if self._sort_by
                else df.coalesce(num_files)
            )
            new_folders = self._write(
                last,
                (
                    df
                    if partition == _UNPARTITIONED
                    else df.withColumn(_PARTITION_COLUMN, F.lit(partition))
                ),
            )
            updated_folders = last.folders | {partition: [new_folders[partition]]}
            self._commit(
                last,
                None,
                folders=updated_folders,
                changes=[],
                masks=[],
                is_compact=partition == _UNPARTITIONED,
            )

    def unused_folders(self, keep_versions: Collection[int] = ()) -> list[str]:
        """List directories not referenced by the latest version or `keep_versions`. Do not call during a write."""
        retained_revisions = [self.revision(), *map(self._last_with, keep_versions)]
        referenced_folders = {
            folder for revision in retained_revisions for folder in revision.all_folders
        }
        write_ids = [
            name
            for name in Folder(self.spark, self.path).names()
            if not name.startswith(("_", "."))
        ]
        existing_folders = [
            folder
            for write_id in write_ids
            for folder in self._partition_folders(write_id).values() or [write_id]
        ]
        return [
            folder for folder in existing_folders if folder not in referenced_folders
        ]

    def free_space(self, keep_versions: Collection[int] = ()) -> list[str]:
        """Delete unreferenced directories written by this process. Return the other unreferenced paths for a retention job."""
        remaining_paths = []
        for folder in self.unused_folders(keep_versions):
            if folder.partition("/")[0] in _own_write_ids:
                self._folder(folder).remove()
            else:
                remaining_paths.append(f"{self.path}/{folder}")
        return remaining_paths

    def _newest_number(self) -> int:
        """Binary search the contiguous revision numbers for the latest, to avoid listing a long-running stream's log."""
        upper_bound = 1
        while self._log.has(_log_file_name(upper_bound)):
            upper_bound *= 2
        return (
            bisect(
                range(upper_bound),
                False,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._log.has(_log_file_name(n)),
            )
            - 1
        )

    def _last_with(self, version: int) -> Revision:
        """Return the latest revision of a data version, which has its most compacted files."""
        revision_numbers = range(self._newest_number() + 1)
        return self.revision(
            bisect(
                revision_numbers,
                version,
                lo=version,
                key=lambda n: self.revision(n).version,
            )
            - 1
        )

    def _read(
        self, revision: Revision, partitions: Container[str] | None = None
    ) -> DataFrame:
        if not revision.number:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        if not revision.changes:
            return self._scan_base(revision, partitions)
        if revision.lacks_masks:
            changes_df = self._scan_changes(revision, revision.changes)
            return apply_changes(
                self._scan_base(revision, partitions), changes_df, revision.keys
            )
        return self._read_with_position(revision, partitions).drop(*POSITION_COLUMNS)

    def _read_with_position(
        self, revision: Revision, partitions: Container[str] | None = None
    ) -> DataFrame:
        base_df = with_row_position(self._scan_base(revision, partitions))
        if not revision.changes:
            return base_df
        upserts_df = (
            with_row_position(self._scan_changes(revision, revision.changes))
            .filter("_is_row")
            .select(*base_df.columns)
        )
        return apply_deletion_masks(
            base_df.union(upserts_df), self._scan_masks(revision)
        )

    def _scan_masks(self, revision: Revision) -> DataFrame:
        masks_df = self._scan(revision.masks, MASK_SCHEMA)
        size_bytes = sum(self._folder(folder).size() for folder in revision.masks)
        return F.broadcast(masks_df) if size_bytes <= MASK_BROADCAST_BYTES else masks_df

    def _scan_base(
        self, revision: Revision, partitions: Container[str] | None
    ) -> DataFrame:
        selected_folders = [
            folders
            for name, folders in revision.folders.items()
            if partitions is None or name in partitions
        ]
        return self._scan(
            [folder for folders in selected_folders for folder in folders],
            StructType.fromJson(revision.schema),
        )

    def _scan_changes(self, revision: Revision, folders: list[str]) -> DataFrame:
        return self._scan(
            folders, StructType([*StructType.fromJson(revision.schema), *CHANGE_FIELDS])
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _add_rows(
        self,
        last: Revision,
        df: DataFrame,
        retained_folders: dict[str, list[str]],
        notes: TableMetadata | None,
    ) -> None:
        """Write `df` and commit it together with `retained_folders` as the next revision."""
        folders = retained_folders | {
            name: [*retained_folders.get(name, []), folder]
            for name, folder in self._write(last, df).items()
        }
        schema = StructType(
            [column for column in df.schema if column.name != _PARTITION_COLUMN]
        ).jsonValue()
        manifest = {"folders": folders, "changes": [], "masks": []}
        self._commit(
            last,
            notes,
            version=last.number + 1,
            schema=schema,
            is_compact=False,
            **manifest,
        )

    def _add_changes(
        self,
        last: Revision,
        changes_df: DataFrame,
        keys: Sequence[str],
        notes: TableMetadata | None,
    ) -> None:
        """Write and commit a change set. If it is empty, discard it and update only the metadata."""
        if last.changes and last.keys != list(keys):
            raise ValueError(
                f"The table at {self.path} has changes by {', '.join(last.keys)}; compact it first."
            )
        folder = self._write(last, changes_df)[_UNPARTITIONED]
        written_df = self._scan_changes(last, [folder])
        if not written_df.isEmpty():
            masks = (
                []
                if last.lacks_masks
                else [*last.masks, self._write_mask(last, written_df, keys)]
            )
            manifest = {"changes": [*last.changes, folder], "masks": masks}
            self._commit(
                last,
                notes,
                version=last.number + 1,
                keys=list(keys),
                is_compact=False,
                **manifest,
            )
            return
        self._folder(folder).remove()
        self.note(notes or {})

    def _write(self, last: Revision, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new directory, partitioned if it has the partition column. Return each partition's directory."""
        write_id = _new_write_id(last)
        sorted_df = df.sortWithinPartitions(self._sort_by) if self._sort_by else df
        writer = sorted_df.write.option("compression", COMPRESSION)
        if _PARTITION_COLUMN not in df.columns:
            writer.parquet(f"{self.path}/{write_id}")
            return {_UNPARTITIONED: write_id}
        writer.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{write_id}")
        return self._partition_folders(write_id)

    def _write_mask(
        self, last: Revision, changes_df: DataFrame, keys: Sequence[str]
    ) -> str:
        """Write a change set's deletion mask so that readers avoid a join on the keys. Return its directory."""
        write_id = _new_write_id(last)
        build_deletion_mask(
            get_replaced_rows(self._read_with_position(last), changes_df, keys)
        ).write.parquet(f"{self.path}/{write_id}")
        return write_id

    def _commit(
        self, last: Revision, notes: TableMetadata | None, **updates: Any
    ) -> None:
        revision = replace(
            last,
            number=last.number + 1,
            notes=last.notes | dict(notes or {}),
            **updates,
        )
        self._log.create_text(
            _log_file_name(revision.number), json.dumps(asdict(revision))
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _partition_folders(self, write_id: str) -> dict[str, str]:
        names = self._folder(write_id).names()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{write_id}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }


def _new_write_id(last: Revision) -> str:
    write_id = f"{last.number + 1:08d}-{uuid.uuid4().hex[:12]}"
    _own_write_ids.add(write_id)
    return write_id


def _log_file_name(revision_number: int) -> str:
    return f"{revision_number:08d}.json"
