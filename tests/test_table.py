"""Tests that table commits are atomic and write only changed rows."""

import json
import random
import shutil
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sessionmart.operators.merge import upsert
from sessionmart.sources.seeds import literal_table
from sessionmart.sources.table import Table
from tests.support import (
    to_multiset,
    get_final_plan,
    sum_plan_metric,
    rows_of,
    capture_write_metrics,
)


def rows(spark, *values: tuple[int, int | None, str]):
    """Build a DataFrame from `(id, month, value)` tuples."""
    records = [
        (key, month and datetime(2026, month, 1), value) for key, month, value in values
    ]
    return literal_table(spark, records, "id int, at timestamp_ntz, value string")


def make_keyed_df(spark, start: int, end: int, value: str):
    return spark.range(start, end, numPartitions=2).selectExpr(
        "md5(string(id)) AS id", f"'{value}' AS value"
    )


def test_reading_missing_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshots = []
    for number in range(1, 7):
        table.replace(rows(spark, (number, 1, "x")))
        snapshots.append(table.read())
        assert table.revision().number == number
    assert [snapshot.first().id for snapshot in snapshots] == [1, 2, 3, 4, 5, 6]
    assert table.read(version=3).first().id == 3


def test_failed_write_preserves_existing_rows_and_metadata(spark, tmp_path):
    table = Table(spark, str(tmp_path), sort_by="at")
    table.replace(rows(spark, (1, 1, "old")), {"read_up_to": 1})
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", F.raise_error("lost").cast("string")),
            {"read_up_to": 2},
        )
    assert rows_of(table.read(), "id", "value") == to_multiset((1, "old"))
    assert table.revision().notes == {"read_up_to": 1}


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, 1, "first")))

    def upsert_after_concurrent_write(target_df, batch_df, keys):
        table.replace(rows(spark, (1, 1, "faster")))
        return upsert(target_df, batch_df, keys)

    with pytest.raises(FileExistsError):
        table.merge(
            rows(spark, (1, 1, "slower")), ["id"], upsert_after_concurrent_write
        )
    assert rows_of(table.read(), "value") == to_multiset(("faster",))


def test_merge_and_delete(spark, tmp_path):
    table = Table(spark, str(tmp_path), sort_by="at")
    table.merge(rows(spark), ["id"])
    table.merge(rows(spark, (1, 1, "a"), (2, 2, "b"), (3, None, "c")), ["id"])
    table.merge(rows(spark, (2, 3, "moved"), (4, 3, "d")), ["id"])
    table.replace_keys(
        literal_table(spark, [(3,), (4,), (9,)], "id int"), rows(spark, (4, 1, "again"))
    )
    assert rows_of(table.read(), "id", "value") == to_multiset(
        (1, "a"), (2, "moved"), (4, "again")
    )


def test_merge_writes_only_changed_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), sort_by="at")
    table.replace(rows(spark, (1, 1, "a"), (2, 2, "b"), (3, None, "c"), (4, 3, "d")))
    base_revision = table.revision()
    batch_df = rows(spark, (2, 4, "moved"), (3, None, "c"), (5, 1, "new"))
    table.merge(batch_df, ["id"])
    merged_revision = table.revision()
    files = sorted(tmp_path.rglob("*"))
    assert merged_revision.folders == base_revision.folders
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/{merged_revision.changes[0]}"), "id"
    ) == to_multiset((2,), (5,))
    table.merge(batch_df, ["id"])
    assert sorted(tmp_path.rglob("*")) == files
    table.merge(batch_df, ["id"], notes={"read_up_to": 2})
    assert (table.revision().version, table.revision().notes) == (
        merged_revision.version,
        {"read_up_to": 2},
    )


def test_random_key_replacements_match_reference_dict(spark, tmp_path):
    rng, table, expected = (
        random.Random(0),
        Table(spark, str(tmp_path), sort_by="at"),
        {},
    )
    for step in range(7):
        keys = rng.sample([None, *range(6)], 4)
        expected |= {
            key: [(key, month, str(step)) for month in range(1, rng.randint(1, 3))]
            for key in keys
        }
        keys_df = literal_table(spark, [(key,) for key in keys], "id int")
        table.replace_keys(
            keys_df, rows(spark, *(row for key in keys for row in expected[key]))
        )
        if step == 3:
            table.compact()
        assert rows_of(table.read()) == rows_of(
            rows(spark, *(row for group in expected.values() for row in group))
        )


def test_free_space_deletes_only_owned_folders_unreferenced_by_retained_versions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    for value in ("first", "second"):
        table.replace(rows(spark, (1, 1, value)))
    table.merge(rows(spark, (1, 1, "third")), ["id"])
    table.compact()
    (tmp_path / "00000009-from-another-run").mkdir()
    assert table.free_space(keep_versions=[1]) == [
        f"{tmp_path}/00000009-from-another-run"
    ]
    assert sorted(folder.name[:8] for folder in tmp_path.glob("0*")) == [
        "00000001",
        "00000004",
        "00000009",
    ]
    table.merge(rows(spark, (1, 1, "fourth")), ["id"])
    assert [table.read(version).first().value for version in (1, 3, None)] == [
        "first",
        "third",
        "fourth",
    ]


def test_merge_applies_schema_evolution_to_all_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), sort_by="at")
    table.replace(
        rows(spark, (1, 1, "a"), (2, 2, "b")).selectExpr(
            "id AS ID", "date(at) AS at", "value AS legacy"
        )
    )
    table.merge(rows(spark, (2, 2, "new")), ["id"])
    assert rows_of(table.read()) == to_multiset(
        (1, datetime(2026, 1, 1), None), (2, datetime(2026, 2, 1), "new")
    )


@pytest.mark.parametrize("by_value", [False, True])
def test_compaction_preserves_appended_rows(spark, tmp_path, by_value):
    table = Table(spark, str(tmp_path))
    for key, value in enumerate("aab"):
        table.append(rows(spark, (key, 1, value)), F.col("value") if by_value else None)
    table.compact()
    assert {len(folders) for folders in table.revision().folders.values()} == {1}
    assert rows_of(table.read(), "id", "value") == to_multiset(
        (0, "a"), (1, "a"), (2, "b")
    )


def test_read_avoids_shuffle_when_merged_keys_exceed_broadcast_threshold(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    table = Table(session, str(tmp_path))
    table.replace(make_keyed_df(session, 0, 20_000, "old"))
    table.merge(make_keyed_df(session, 10_000, 30_000, "new"), ["id"])
    assert "hashpartitioning" not in get_final_plan(table.read())
    assert rows_of(table.read()) == rows_of(
        make_keyed_df(spark, 0, 10_000, "old").union(
            make_keyed_df(spark, 10_000, 30_000, "new")
        )
    )


def test_read_avoids_shuffle_when_masks_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    table = Table(session, str(tmp_path))
    table.replace(make_keyed_df(session, 0, 2000, "old"))
    table.upsert(make_keyed_df(session, 1000, 3000, "new"), ["id"])
    assert "hashpartitioning" not in get_final_plan(table.read())
    assert rows_of(table.read(), "value") == {("old",): 1000, ("new",): 2000}
    monkeypatch.setattr("sessionmart.sources.table.MASK_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_final_plan(table.read())
    assert rows_of(table.read(), "value") == {("old",): 1000, ("new",): 2000}


def test_small_mask_uses_little_broadcast_memory(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, 1, "old")))
    table.upsert(rows(spark, (1, 1, "new")), ["id"])
    assert (
        0 < sum_plan_metric(table.read(), "BroadcastExchange", "dataSize") < 2 * 1024**2
    )


def test_large_merge_broadcasts_fewer_rows_than_merge_keys(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    table.replace(make_keyed_df(spark, 0, 1000, "old"))
    broadcast_row_counts = capture_write_metrics(
        monkeypatch, "BroadcastExchange", "numOutputRows"
    )
    table.merge(make_keyed_df(spark, 500, 70_500, "new"), ["id"])
    assert 0 < max(broadcast_row_counts) <= 70_000 / 4
    assert rows_of(table.read(), "value") == {("old",): 500, ("new",): 70_000}


def test_mask_excludes_only_replaced_row_in_copied_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "first"))
    # A single write task uses the same file name in every partition.
    table.append(rows(spark, (1, 1, "a"), (2, 1, "b")).coalesce(1), F.col("value"))
    table.upsert(rows(spark, (2, 1, "new")), ["id"])
    copied_table = Table(spark, str(shutil.copytree(table.path, tmp_path / "second")))
    assert rows_of(copied_table.read(), "id", "value") == to_multiset(
        (1, "a"), (2, "new")
    )


def test_change_sets_without_masks_support_read_merge_and_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, 1, "old"), (2, 1, "old")))
    table.upsert(rows(spark, (1, 1, "new")), ["id"])
    unmasked_revision = json.loads(
        (tmp_path / "_revisions/00000002.json").read_text()
    ) | {"number": 3}
    del unmasked_revision["masks"]
    (tmp_path / "_revisions/00000003.json").write_text(json.dumps(unmasked_revision))
    table.merge(rows(spark, (2, 1, "newer")), ["id"])
    assert rows_of(table.read(), "id", "value") == to_multiset((1, "new"), (2, "newer"))
    table.compact()
    assert rows_of(table.read(), "id", "value") == to_multiset((1, "new"), (2, "newer"))
