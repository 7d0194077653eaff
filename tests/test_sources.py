"""Tests for file ingestion, bronze reads, seeds and scratch directories."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from sessionmart import Bronze, Clock, Landing
from sessionmart.clock import REPORTING_CLOCK
from sessionmart.models.calendar import dim_date, generate_calendar
from sessionmart.queries.specs import render_sql
from sessionmart.session import new_scratch_path, get_scratch_root
from sessionmart.sources.bronze import count_rows_per_load_date
from sessionmart.sources.deliveries import read_delivery_folder, read_line_table
from sessionmart.sources.feeds import STUDIOS, USERS
from sessionmart.sources.folders import Folder
from sessionmart.sources.seeds import read_seed, with_declared_types
from tests.support import (
    append_lines,
    assert_matches_sql,
    to_multiset,
    make_delivery,
    rows_of,
    version,
    write_source,
)

HEADER = ",".join(STUDIOS.columns)


def make_lines_df(spark, folder: Path, *deliveries: list[dict]):
    append_lines(folder, [line for lines in deliveries for line in lines])
    return read_line_table(spark, f"{folder}/landing_lines.parquet")


def test_landing_ingests_each_file_once_and_stores_rejected_lines(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "bronze"))
    # The truncated line is synthetic test data.
    first_delivery = make_delivery(
        "studios/a", [HEADER, "s1,,,,,", "", 's2,"cut', "s1,,,,,", ",,,,,"]
    )
    landing.land(
        make_lines_df(
            spark,
            tmp_path,
            first_delivery,
            first_delivery,
            make_delivery("studios/empty", [HEADER]),
        ),
        REPORTING_CLOCK,
    )
    redelivery = make_delivery("studios/a", [HEADER, "s9,,,,,"], "2026-07-01T11:00")
    for _ in range(2):
        landing.land(
            make_lines_df(
                spark,
                tmp_path,
                redelivery,
                make_delivery("users/b", ['{"raw_id":"u1"}']),
            ),
            REPORTING_CLOCK,
        )

    assert rows_of(landing.rows(STUDIOS), "raw_id") == to_multiset(
        ("s1",), ("s1",), (None,)
    )
    assert rows_of(landing.rejected(STUDIOS)) == to_multiset(
        ("studios/a", 4, 's2,"cut', REPORTING_CLOCK.run_time)
    )
    assert rows_of(landing.report()) == to_multiset(
        ("studios", "studios/a", 3, 1, 1),
        ("studios", "studios/empty", 0, 0, 0),
        ("users", "users/b", 1, 0, 0),
    )


def test_interrupted_landing_is_fully_reprocessed_on_retry(
    spark, tmp_path, monkeypatch
):
    landing = Landing(spark, str(tmp_path / "bronze"))
    lines_df = make_lines_df(
        spark, tmp_path, make_delivery("studios/a", [HEADER, "s1,,,,,"])
    )

    def raise_connection_error(*_args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create_text", raise_connection_error)
        landing.land(lines_df, REPORTING_CLOCK, [STUDIOS])
    assert landing.rows(STUDIOS).isEmpty()
    landing.land(lines_df, REPORTING_CLOCK, [STUDIOS])
    assert rows_of(landing.rows(STUDIOS), "raw_id") == to_multiset(("s1",))


def test_line_numbers_follow_file_order_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    inbox = tmp_path / "in box"
    (inbox / "studios/2026").mkdir(parents=True)
    (inbox / "studios/2026/a+b %é.csv").write_text(
        "".join(f"line {line_no}\r\n" for line_no in range(1, 401))
    )
    lines_df = read_delivery_folder(session, str(inbox))
    assert rows_of(
        lines_df, "feed", "object_key", "line_no", "line_text"
    ) == to_multiset(
        *(
            ("studios", "studios/2026/a+b %é.csv", line_no, f"line {line_no}")
            for line_no in range(1, 401)
        )
    )


def test_bronze_unions_source_and_landed_rows_and_filters_by_load_time(spark, tmp_path):
    source = write_source(
        tmp_path, users=[version("old", "2026-01-01"), version("new", "2026-06-01")]
    )
    landing = Landing(spark, str(tmp_path / "bronze"))
    landing.land(
        make_lines_df(
            spark, tmp_path, make_delivery("users/a", ['{"raw_id":"landed"}'])
        ),
        REPORTING_CLOCK,
        [USERS],
    )
    bronze = Bronze(spark, source, landing)
    assert count_rows_per_load_date(bronze.read(USERS)) == {
        "2026-01-01": 1,
        "2026-06-01": 1,
        "2026-07-01": 1,
    }
    assert rows_of(
        bronze.read(USERS, ["2026-06-01", "2026-07-01"]), "raw_id"
    ) == to_multiset(("new",), ("landed",))
    assert rows_of(
        bronze.before(date(2026, 6, 1)).read(USERS), "raw_id"
    ) == to_multiset(("old",))
    assert rows_of(
        Bronze(spark, str(tmp_path / "none"), landing).read(USERS), "raw_id"
    ) == to_multiset(("landed",))


def test_bronze_read_prunes_load_date_partitions(spark, tmp_path):
    raw_df = Bronze(
        spark,
        write_source(tmp_path / "flat", users=[version("new", "2026-06-01T08:00")]),
    ).read(USERS)
    table_dir = tmp_path / "raw_users.parquet"
    raw_df.selectExpr("*", "date(_loaded_at) AS load_date").write.partitionBy(
        "load_date"
    ).parquet(str(table_dir))
    # Deliberately corrupt file: the query fails unless this partition is pruned.
    (table_dir / "load_date=2026-05-31").mkdir()
    (table_dir / "load_date=2026-05-31/part-0.parquet").write_text("not Parquet")
    recent_df = Bronze(spark, str(tmp_path)).read(USERS, ["2026-06-01"])
    assert rows_of(recent_df) == rows_of(raw_df)


def test_seed_types_are_declared_not_inferred(spark, tmp_path):
    (tmp_path / "seed.csv").write_text(
        "MONTH,Key,FLAG,day\n2024-01,7, TRUE ,2024-01-31\n007,3000000000,maybe,2024\n"
    )
    raw_df = read_seed(spark, str(tmp_path / "seed.csv"))
    typed_df = with_declared_types(
        raw_df, {"key": "int", "flag": "boolean", "day": "date", "month": "string"}
    )
    assert rows_of(typed_df) == to_multiset(
        (7, True, date(2024, 1, 31), "2024-01"), (None, None, None, "007")
    )
    assert rows_of(with_declared_types(raw_df, {"key": "decimal(5,1)"})) == to_multiset(
        (7,), (None,)
    )
    with pytest.raises(ValueError, match="year"):
        with_declared_types(raw_df, {"year": "int"})


def test_read_seed_preserves_string_values(spark, tmp_path):
    (tmp_path / "seed.csv").write_bytes(
        b'key,name\n1,""\n2,\n3,"two\nlines"\n4," a ""b"" "\n5,"c\r\nd"\n'
    )
    assert rows_of(read_seed(spark, str(tmp_path / "seed.csv"))) == to_multiset(
        ("1", ""), ("2", None), ("3", "two\nlines"), ("4", ' a "b" '), ("5", "c\r\nd")
    )


def test_loaded_and_generated_calendars_match_seed(spark, data_dir):
    source = data_dir / "sf0.001"
    assert_matches_sql(
        dim_date(Bronze(spark, str(source)).calendar()), source, render_sql("dim_date")
    )
    assert_matches_sql(generate_calendar(spark), source, render_sql("dim_date"))


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_root_creates_checkpoint_dir_when_unset_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    root = get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    assert checkpoint_dirs == [root] and Path(root).is_dir()


def test_clock_converts_to_utc():
    clock = Clock.at(datetime.fromisoformat("2026-07-01T01:00+02:00"))
    assert clock == Clock(date(2026, 6, 30), datetime(2026, 6, 30, 23))
