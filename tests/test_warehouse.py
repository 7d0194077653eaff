"""Tests for incremental runs, restarts and builds gated on data quality checks."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sessionmart import Bronze, Clock, Warehouse, gated_build
from sessionmart.clock import REPORTING_CLOCK
from sessionmart.models import gold
from sessionmart.models.silver import SILVER_MODELS, stg_recordings
from sessionmart.plans.lineage import (
    ALL_RELATIONS,
    SILVER,
    VIEWS,
    Relations,
    with_upstream,
)
from sessionmart.plans.upkeep import compact_and_vacuum
from sessionmart.queries.specs import render_sql
from sessionmart.session import run_in_parallel
from sessionmart.sources.feeds import RECORDINGS, USERS
from sessionmart.sources.folders import Folder
from sessionmart.streaming.runner import TriggerConfig
from sessionmart.streaming.tables import stream_tables
from tests.support import (
    append_feed,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    sum_plan_metric,
    rows_of,
    version,
    capture_write_metrics,
    write_source,
)

FACT_AND_SILVER = with_upstream(["fact_recording"])
# One synthetic row per feed; together they pass every data quality check.
VALID_FEEDS = {
    "users": version(
        "u",
        email="u@example.test",
        plan_type="pro",
        plan_status="active",
        created_at="2026-01-01",
    ),
    "studios": version("s", user_id="u"),
    "recordings": version(
        "r",
        studio_id="s",
        host_user_id="u",
        started_at="2026-06-01",
        duration_seconds="60",
        participant_count="1",
        status="completed",
    ),
    "participants": version("p", recording_id="r"),
    "subscriptions": version("b", user_id="u", plan_type="pro", mrr_usd="10"),
}


def make_recording_version(
    status: str, end_time: str, load_day: str, **values: str
) -> dict:
    return version(
        "r",
        f"2026-06-{load_day}",
        ended_at=f"2026-06-01T{end_time}",
        status=status,
        **values,
    )


def test_incremental_refreshes_match_full_rebuild(spark, messy_source):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, messy_source)
    warehouse.run(bronze.before(date(2026, 1, 1)), Clock.on(date(2026, 1, 1)))
    warehouse.run(bronze.before(date(2026, 6, 1)), Clock.on(date(2026, 6, 1)), SILVER)
    refreshed = warehouse.run(bronze, REPORTING_CLOCK, retract=True)
    rebuilt = Relations.from_bronze(bronze, REPORTING_CLOCK)
    run_in_parallel(
        spark,
        lambda name: assert_same_rows(refreshed[name], rebuilt[name]),
        ALL_RELATIONS,
    )


@pytest.mark.parametrize(
    ("retract", "while_failed"), [(True, []), (False, [("first",)])]
)
def test_out_of_order_version_does_not_restore_failed_recording(
    spark, tmp_path, retract, while_failed
):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))

    def ingest_and_get_titles(event: dict):
        append_feed(tmp_path, RECORDINGS, [event])
        fact_df = warehouse.run(
            bronze, REPORTING_CLOCK, FACT_AND_SILVER, retract=retract
        )["fact_recording"]
        return rows_of(fact_df, "session_title")

    assert ingest_and_get_titles(
        make_recording_version("completed", "10:00", "01", session_title="first")
    ) == to_multiset(("first",))
    assert ingest_and_get_titles(
        make_recording_version("failed", "12:00", "05")
    ) == to_multiset(*while_failed)
    assert ingest_and_get_titles(
        version("other", "2026-06-10", status="failed")
    ) == to_multiset(*while_failed)
    assert ingest_and_get_titles(
        make_recording_version("completed", "11:00", "15", session_title="late")
    ) == to_multiset(*while_failed)
    assert ingest_and_get_titles(
        make_recording_version("completed", "13:00", "20", session_title="recovered")
    ) == to_multiset(("recovered",))


@pytest.mark.parametrize("mode", ["retract", "full"])
def test_retract_or_full_refresh_deletes_stale_rows_from_earlier_runs(
    spark, tmp_path, mode
):
    events = [
        make_recording_version("completed", "10:00", "01"),
        make_recording_version("failed", "12:00", "05"),
    ]
    append_feed(
        tmp_path,
        RECORDINGS,
        [*events, version("later", "2026-06-20", status="completed")],
    )
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    warehouse.run(bronze.before(date(2026, 6, 2)), REPORTING_CLOCK, FACT_AND_SILVER)
    assert (
        warehouse.run(bronze, REPORTING_CLOCK, FACT_AND_SILVER)[
            "fact_recording"
        ].count()
        == 2
    )
    refreshed = warehouse.run(bronze, REPORTING_CLOCK, FACT_AND_SILVER, **{mode: True})
    assert rows_of(refreshed["fact_recording"], "recording_nk") == to_multiset(
        ("later",)
    )


def test_late_arriving_rows_are_ingested_regardless_of_load_time(spark, tmp_path):
    append_feed(
        tmp_path,
        USERS,
        [version("known", "2026-06-10", email="a"), version("still", "2026-06-10")],
    )
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    initial_clock = Clock.on(date(2026, 6, 10))
    warehouse.run(bronze, initial_clock, ["stg_users"])
    late_rows = [
        version("slow", "2026-06-09T23:59:59.999999"),
        version("months late", "2025-11-08"),
    ]
    append_feed(
        tmp_path, USERS, [version("known", "2026-06-10", email="b"), *late_rows]
    )
    users_df = warehouse.run(bronze, REPORTING_CLOCK, ["stg_users"])["stg_users"]
    assert rows_of(users_df, "user_nk", "email", "silver_loaded_at") == to_multiset(
        ("known", "b", REPORTING_CLOCK.run_time),
        ("slow", None, REPORTING_CLOCK.run_time),
        ("months late", None, REPORTING_CLOCK.run_time),
        ("still", None, initial_clock.run_time),
    )


def test_incremental_run_writes_only_changed_rows(spark, tmp_path):
    append_feed(
        tmp_path, RECORDINGS, [version(f"r{i}", status="completed") for i in range(200)]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    bronze = Bronze(spark, str(tmp_path))

    def run_and_count_written_rows() -> int:
        old_files = set(tmp_path.glob("warehouse/**/*.parquet"))
        warehouse.run(bronze, REPORTING_CLOCK, FACT_AND_SILVER, retract=True)
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.glob("warehouse/**/*.parquet")) - old_files
        )

    assert [run_and_count_written_rows(), run_and_count_written_rows()] == [400, 0]
    append_feed(
        tmp_path,
        RECORDINGS,
        [
            version("r7", status="completed"),
            version("r8", "2026-01-01", status="failed"),
        ],
    )
    assert run_and_count_written_rows() == 0
    append_feed(
        tmp_path, RECORDINGS, [version("months late", "2025-01-01", status="completed")]
    )
    # Silver writes one row; the fact table writes the row and the key it replaces.
    assert run_and_count_written_rows() == 3
    assert warehouse.read("fact_recording").count() == 201


def test_incremental_run_shuffles_and_writes_inserted_rows_once(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(session)
    bronze = Bronze(session, str(tmp_path))
    append_feed(
        tmp_path,
        USERS,
        [version(f"u{i}", "2026-01-01", email="old") for i in range(1000)],
    )
    warehouse.run(bronze, REPORTING_CLOCK, ["stg_users"])
    long_text = "new" * 1000
    append_feed(
        tmp_path, USERS, [version(f"u{i}", email=long_text) for i in range(990, 1990)]
    )
    shuffle_sizes = capture_write_metrics(monkeypatch, "Exchange", "dataSize")
    users_df = warehouse.run(bronze, REPORTING_CLOCK, ["stg_users"])["stg_users"]
    row_shuffle_bytes, _mask_shuffle_bytes = shuffle_sizes
    assert 1000 <= row_shuffle_bytes / len(long_text) < 1100
    assert rows_of(users_df, "email") == {("old",): 990, (long_text,): 1000}


def test_future_load_timestamp_does_not_block_subsequent_loads(spark, tmp_path):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    for row in (
        version("future", "2031-01-01"),
        version("present", "2026-07-01T13:00"),
    ):
        append_feed(tmp_path, USERS, [row])
        warehouse.run(bronze, REPORTING_CLOCK, ["stg_users"])
    assert rows_of(warehouse.read("stg_users"), "user_nk") == to_multiset(
        ("future",), ("present",)
    )


def test_schema_evolution_preserves_existing_rows_until_full_refresh(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    events = [
        make_recording_version("completed", "10:00", "01", participant_count="2"),
        make_recording_version("failed", "12:00", "05"),
    ]
    for event in events:
        append_feed(
            tmp_path,
            RECORDINGS,
            [event, version("old", "2026-01-01", status="completed")],
        )
        warehouse.run(bronze, REPORTING_CLOCK, FACT_AND_SILVER)

    def define_new_columns():
        columns = stg_recordings.define()
        del columns["session_title"]
        return columns | {
            "participant_count": columns["participant_count"].cast("string"),
            "file": F.col("_filename"),
        }

    monkeypatch.setitem(
        SILVER_MODELS,
        "stg_recordings",
        replace(stg_recordings, define=define_new_columns),
    )
    monkeypatch.setattr(
        gold, "fact_recording", lambda recordings_df, _clock: recordings_df
    )
    append_feed(
        tmp_path,
        RECORDINGS,
        [version("new", "2026-06-20", status="completed", participant_count="3")],
    )
    merged = warehouse.run(bronze, REPORTING_CLOCK, FACT_AND_SILVER)
    for name in FACT_AND_SILVER:
        assert "session_title" not in merged[name].columns
        assert rows_of(
            merged[name], "recording_nk", "participant_count", "file"
        ) == to_multiset(("r", "2", None), ("old", None, None), ("new", "3", "a"))
    rebuilt = warehouse.run(bronze, REPORTING_CLOCK, FACT_AND_SILVER, full=True)
    assert rows_of(rebuilt["fact_recording"], "recording_nk", "file") == to_multiset(
        ("old", "a"), ("new", "a")
    )


def test_views_refresh_across_sessions_after_partial_runs_streaming_and_maintenance(
    spark, tmp_path
):
    session = spark.newSession()
    recording = VALID_FEEDS["recordings"]
    warehouse = Warehouse(session)
    bronze = Bronze(session, write_source(tmp_path, recordings=[recording]))
    view = "kpi_monthly_recording_activity"
    warehouse.run(bronze, REPORTING_CLOCK, with_upstream([view]))
    warehouse.publish(REPORTING_CLOCK, [view], shared=True)

    def query_total_sessions() -> list[int]:
        readers = {session: view, spark.newSession(): f"global_temp.{view}"}
        return [
            reader.sql(f"SELECT total_sessions FROM {name}").first()[0]
            for reader, name in readers.items()
        ]

    append_feed(tmp_path, RECORDINGS, [recording | {"raw_id": "second"}])
    Warehouse(spark, warehouse.root).run(
        Bronze(spark, bronze.root), REPORTING_CLOCK, FACT_AND_SILVER
    )
    assert query_total_sessions() == [2, 2]
    append_feed(tmp_path, RECORDINGS, [recording | {"raw_id": "third"}])
    stream_tables(
        warehouse, bronze, ["fact_recording"], TriggerConfig(clock=REPORTING_CLOCK)
    ).awaitTermination()
    assert query_total_sessions() == [3, 3]
    assert compact_and_vacuum(warehouse) == []
    assert query_total_sessions() == [3, 3]


def test_published_view_does_not_broadcast_merged_keys(spark, tmp_path):
    view = "kpi_user_engagement"
    recording = VALID_FEEDS["recordings"]
    source = write_source(
        tmp_path, users=[VALID_FEEDS["users"]], recordings=[recording]
    )
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, source)
    warehouse.run(bronze, REPORTING_CLOCK, with_upstream([view]))
    warehouse.publish(REPORTING_CLOCK, [view], shared=True)
    append_feed(
        tmp_path, RECORDINGS, [recording | {"raw_id": f"r{i}"} for i in range(2000)]
    )
    warehouse.run(bronze, REPORTING_CLOCK, FACT_AND_SILVER, retract=True)
    sessions_df = spark.newSession().sql(
        f"SELECT lifetime_sessions FROM global_temp.{view}"
    )
    assert sum_plan_metric(sessions_df, "BroadcastExchange", "numOutputRows") < 10
    assert rows_of(sessions_df) == to_multiset((2001,))


def test_merge_and_maintenance_broadcast_only_bitmaps(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    for day in ("2026-01-01", "2026-06-01"):
        append_feed(
            tmp_path, USERS, [version(f"u{i}", day, email=day) for i in range(6400)]
        )
    warehouse.run(bronze.before(date(2026, 2, 1)), REPORTING_CLOCK, ["stg_users"])
    monkeypatch.setattr("sessionmart.operators.sieve.SIEVE_WORDS", 16)
    broadcast_row_counts = capture_write_metrics(
        monkeypatch, "BroadcastExchange", "numOutputRows"
    )
    warehouse.run(bronze, REPORTING_CLOCK, ["stg_users"])
    compact_and_vacuum(warehouse)
    assert 0 < sum(broadcast_row_counts) < 300
    assert rows_of(warehouse.read("stg_users"), "email") == {("2026-06-01",): 6400}


def test_maintenance_preserves_data_and_is_restartable_and_idempotent(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    bronze = Bronze(spark, str(tmp_path))
    for day, event in enumerate(
        [
            make_recording_version("completed", "10:00", "01"),
            make_recording_version("failed", "12:00", "05"),
        ],
        1,
    ):
        append_feed(
            tmp_path, RECORDINGS, [event, version(f"day {day}", status="completed")]
        )
        warehouse.run(
            bronze, Clock.on(date(2026, 7, day)), FACT_AND_SILVER, retract=True
        )
    expected_rows = [rows_of(warehouse.read(name)) for name in FACT_AND_SILVER]

    def raise_connection_error(*_args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create_text", raise_connection_error)
        compact_and_vacuum(warehouse)
    compact_and_vacuum(warehouse)
    files = sorted(tmp_path.glob("warehouse/**/*.parquet"))
    compact_and_vacuum(warehouse)
    assert len(files) == 2 and sorted(tmp_path.glob("warehouse/**/*.parquet")) == files
    append_feed(
        tmp_path, RECORDINGS, [make_recording_version("completed", "11:00", "15")]
    )
    warehouse.run(bronze, REPORTING_CLOCK, FACT_AND_SILVER, retract=True)
    assert [rows_of(warehouse.read(name)) for name in FACT_AND_SILVER] == expected_rows


def test_run_writes_only_selected_tables(spark, messy_source):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, messy_source)
    warehouse.run(bronze, REPORTING_CLOCK, FACT_AND_SILVER)
    assert warehouse.stored() == ["stg_recordings", "fact_recording"]
    with pytest.raises(ValueError, match="stg_user"):
        warehouse.run(bronze, REPORTING_CLOCK, ["stg_user"])


@pytest.mark.parametrize(
    ("feed", "fault", "failed"),
    [
        ("users", {}, []),
        ("users", {"email": None}, ["stg_users"]),
        ("studios", {"user_id": "nobody"}, ["stg_studios"]),
        ("recordings", {"host_user_id": "nobody"}, ["fact_recording"]),
    ],
)
def test_gated_build_skips_only_relations_downstream_of_failures(
    spark, tmp_path, feed, fault, failed
):
    feeds = {
        name: [row | fault if name == feed else row]
        for name, row in VALID_FEEDS.items()
    }
    session = spark.newSession()
    source = write_source(tmp_path, **feeds)
    warehouse = Warehouse(session)
    report = gated_build(warehouse, Bronze(session, source), REPORTING_CLOCK)

    statuses = dict(report.rows.select("table_name", "status").collect())
    created = {*warehouse.stored(), *filter(session.catalog.tableExists, VIEWS)}
    assert [name for name, status in statuses.items() if status == "failed"] == failed
    assert report.passed == (not failed)
    assert created == {name for name, status in statuses.items() if status != "skipped"}
    assert_matches_sql(report.rows, source, render_sql("warehouse_gated_build"))
