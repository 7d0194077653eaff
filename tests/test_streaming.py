"""Tests that streaming results match batch results regardless of batching, ordering, duplicates or interruptions."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from sessionmart import Bronze, Landing, Warehouse
from sessionmart.clock import REPORTING_CLOCK
from sessionmart.plans.history import PLAN_HISTORY
from sessionmart.plans.live_kpis import (
    LIVE_MONTHLY_ACTIVITY,
    LIVE_MRR_SUMMARY,
    update_monthly_activity,
)
from sessionmart.plans.silver_table import MicroBatch
from sessionmart.queries.specs import render_sql
from sessionmart.sources.feeds import FEEDS, RECORDINGS, STUDIOS, SUBSCRIPTIONS, USERS
from sessionmart.sources.table import Table
from sessionmart.streaming import monitoring, tables
from sessionmart.streaming.landing import land_delivery_folder, land_line_table
from sessionmart.streaming.runner import TriggerConfig
from tests import messy_feeds
from tests.support import (
    append_feed,
    append_lines,
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    rows_of,
    version,
    capture_write_metrics,
)

TRIGGER_CONFIG = TriggerConfig(clock=REPORTING_CLOCK)


def run_available_now(warehouse: Warehouse, bronze: Bronze, *table_names: str) -> None:
    tables.stream_tables(
        warehouse, bronze, table_names, TRIGGER_CONFIG
    ).awaitTermination()


def shuffled_batches(rows: list[dict]) -> list[list[dict]]:
    """Randomly split rows into three batches: a large one, a tiny one, and the remainder plus a replay of the first."""
    shuffled = random.Random(0).sample(rows, len(rows))
    half = len(rows) // 2
    return [
        shuffled[:half],
        shuffled[half : half + 3],
        shuffled[half + 3 :] + shuffled[:half],
    ]


def test_restarted_streams_match_batch_results(spark, messy_source, tmp_path):
    rows_by_feed = messy_feeds.generate_feeds()
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    warehouse.run(Bronze(spark, messy_source), REPORTING_CLOCK, ["dim_date"])
    for batches in zip(
        *(shuffled_batches(rows_by_feed[feed.name]) for feed in FEEDS), strict=True
    ):
        for feed, batch in zip(FEEDS, batches, strict=True):
            append_feed(tmp_path, feed, batch)
        history_query = tables.stream_plan_history(warehouse, bronze, TRIGGER_CONFIG)
        run_available_now(warehouse, bronze, *tables.LIVE_TABLES)
        history_query.awaitTermination()

    spec_by_table = {
        PLAN_HISTORY: "user_plan_history",
        LIVE_MONTHLY_ACTIVITY: "kpi_monthly_recording_activity",
        LIVE_MRR_SUMMARY: "kpi_mrr_summary",
    }
    for name in (*tables.LIVE_TABLES, PLAN_HISTORY):
        assert_matches_sql(
            warehouse.read(name),
            messy_source,
            render_sql(spec_by_table.get(name, name)),
        )


def test_correction_moves_session_to_new_month_and_deletes_empty_month(
    spark, empty_source, tmp_path
):
    warehouse = Warehouse(spark)
    warehouse.run(Bronze(spark, empty_source), REPORTING_CLOCK, ["dim_date"])

    def ingest_and_read_activity(filename: str, started_at: str):
        append_feed(
            tmp_path,
            RECORDINGS,
            [version("r", file=filename, started_at=started_at, status="completed")],
        )
        run_available_now(
            warehouse, Bronze(spark, str(tmp_path)), LIVE_MONTHLY_ACTIVITY
        )
        return rows_of(
            warehouse.read(LIVE_MONTHLY_ACTIVITY), "year_month", "total_sessions"
        )

    assert ingest_and_read_activity("b", "2021-01-05") == to_multiset(("2021-01", 1))
    assert ingest_and_read_activity("a", "2022-01-05") == to_multiset(("2021-01", 1))
    assert ingest_and_read_activity("c", "2026-06-05") == to_multiset(("2026-06", 1))


def test_small_micro_batch_does_not_shuffle_existing_rows(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    warehouse = Warehouse(session)
    bronze = Bronze(session, str(tmp_path))
    for id_range in (range(100), range(100, 10_000)):
        append_feed(
            tmp_path,
            RECORDINGS,
            [version(f"r{i}", status="completed") for i in id_range],
        )
        run_available_now(warehouse, bronze, "fact_recording")
    append_feed(tmp_path, RECORDINGS, [version("r700", "2026-07-01", status="failed")])
    shuffle_row_counts = capture_write_metrics(
        monkeypatch, "Exchange", "shuffleRecordsWritten"
    )
    run_available_now(warehouse, bronze, "fact_recording")
    assert 0 < sum(shuffle_row_counts) < 100
    assert warehouse.read("fact_recording").count() == 9999


def test_updates_to_existing_recordings_are_shuffled_once(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    long_title = "new" * 3000

    def ingest_batch(load_date: str, title: str) -> None:
        events = [
            version(f"r{i}", load_date, status="completed", session_title=title)
            for i in range(200)
        ]
        append_feed(tmp_path, RECORDINGS, events)
        run_available_now(warehouse, bronze, "fact_recording")

    ingest_batch("2026-01-01", "old")
    shuffle_bytes = capture_write_metrics(monkeypatch, "Exchange", "dataSize")
    ingest_batch("2026-06-01", long_title)
    assert 200 <= sum(shuffle_bytes) / len(long_title) < 250
    assert rows_of(warehouse.read("fact_recording"), "session_title") == {
        (long_title,): 200
    }


def test_dimension_updates_do_not_broadcast_micro_batch_keys_or_rows(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    user_ids = [f"u{i}" for i in range(2000)]

    def ingest_batch(load_date: str, mrr: str) -> None:
        append_feed(
            tmp_path,
            USERS,
            [version(user_id, load_date, email=load_date) for user_id in user_ids],
        )
        append_feed(
            tmp_path,
            STUDIOS,
            [version(user_id, user_id=user_id) for user_id in user_ids],
        )
        append_feed(
            tmp_path,
            SUBSCRIPTIONS,
            [
                version(user_id, load_date, user_id=user_id, mrr_usd=mrr)
                for user_id in user_ids
            ],
        )
        run_available_now(warehouse, bronze, "dim_user", "dim_studio")

    ingest_batch("2026-01-01", "10")
    monkeypatch.setattr("sessionmart.operators.sieve.SIEVE_WORDS", 16)
    broadcast_row_counts = capture_write_metrics(
        monkeypatch, "BroadcastExchange", "numOutputRows"
    )
    ingest_batch("2026-06-01", "20")
    assert 0 < sum(broadcast_row_counts) < len(user_ids) / 2
    assert rows_of(warehouse.read("dim_user"), "email", "current_mrr_usd") == {
        ("2026-06-01", 20): len(user_ids)
    }
    assert rows_of(warehouse.read("dim_studio"), "owner_email") == {
        ("2026-06-01",): len(user_ids)
    }


def test_crash_between_silver_and_fact_writes_loses_no_data(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    append_feed(tmp_path, RECORDINGS, [version("a", status="completed")])
    run_available_now(warehouse, bronze, "fact_recording")
    append_feed(
        tmp_path,
        RECORDINGS,
        [version("a", file="b", status="failed"), version("b", status="completed")],
    )

    def raise_connection_error(*_args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace_keys", raise_connection_error)
        run_available_now(warehouse, bronze, "fact_recording")
    assert rows_of(warehouse.read("fact_recording"), "recording_nk") == to_multiset(
        ("a",)
    )
    run_available_now(warehouse, bronze, "fact_recording")
    assert rows_of(warehouse.read("fact_recording"), "recording_nk") == to_multiset(
        ("b",)
    )


def test_batch_run_loads_old_rows_left_unprocessed_by_stream(spark, tmp_path):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    append_feed(tmp_path, USERS, [version("recent", "2026-06-30")])
    run_available_now(warehouse, bronze, "stg_users")
    append_feed(tmp_path, USERS, [version("old", "2025-01-01")])
    users_df = warehouse.run(bronze, REPORTING_CLOCK, ["stg_users"])["stg_users"]
    assert rows_of(users_df, "user_nk") == to_multiset(("recent",), ("old",))


def test_batch_run_reads_only_load_dates_not_fully_processed_by_stream(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    original_read = Bronze.read
    requested_days = []
    for rows in [version("a", "2026-06-01"), version("b", "2026-06-02")], [
        version("c", "2026-06-01")
    ]:
        append_feed(tmp_path, USERS, rows)
        run_available_now(warehouse, bronze, "stg_users")
    append_feed(tmp_path, USERS, [version("d", "2026-06-02")])

    def spy_read(source, feed, days=None):
        requested_days.extend(days or [])
        return original_read(source, feed, days)

    monkeypatch.setattr(Bronze, "read", spy_read)
    assert (
        warehouse.run(bronze, REPORTING_CLOCK, ["stg_users"])["stg_users"].count() == 4
    )
    assert requested_days == ["2026-06-02"]


@pytest.mark.parametrize("again", [("first", 1), ("first", 0), ("second", 2)])
def test_replayed_row_does_not_mask_unprocessed_row(spark, tmp_path, again):
    silver = Warehouse(spark).silver("stg_users")
    bronze = Bronze(spark, str(tmp_path))
    append_feed(tmp_path, USERS, [version("streamed", "2026-06-01")])
    for stream_id, batch_id in [("first", 1), again]:
        silver.absorb(
            bronze.read(USERS),
            REPORTING_CLOCK,
            MicroBatch(stream_id, batch_id, bronze.watched_paths(USERS)),
        )
    append_feed(tmp_path, USERS, [version("unread", "2026-06-01")])
    silver.load(bronze, REPORTING_CLOCK, retract=True)
    assert rows_of(silver.read(), "user_nk") == to_multiset(("streamed",), ("unread",))


def test_streaming_from_another_folder_does_not_mark_source_rows_as_processed(
    spark, tmp_path_factory
):
    warehouse = Warehouse(spark)
    inbox = tmp_path_factory.mktemp("inbox")
    source = tmp_path_factory.mktemp("source")
    append_feed(inbox, USERS, [version("streamed", "2026-06-01")])
    append_feed(source, USERS, [version("loaded", "2026-06-01")])
    run_available_now(warehouse, Bronze(spark, str(inbox)), "stg_users")
    users_df = warehouse.run(
        Bronze(spark, str(source)), REPORTING_CLOCK, ["stg_users"]
    )["stg_users"]
    assert rows_of(users_df, "user_nk") == to_multiset(("streamed",), ("loaded",))


def test_tie_breaking_is_consistent_across_batch_and_streaming_runs(spark, tmp_path):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    for use_streaming, filename, expected_email in [
        (True, "b", "b"),
        (False, "d", "d"),
        (True, "c", "d"),
        (False, "a", "d"),
    ]:
        append_feed(tmp_path, USERS, [version("u", file=filename, email=filename)])
        if use_streaming:
            run_available_now(warehouse, bronze, "stg_users")
        else:
            warehouse.run(bronze, REPORTING_CLOCK, ["stg_users"])
        assert rows_of(warehouse.read("stg_users"), "email") == to_multiset(
            (expected_email,)
        )


def test_downstream_table_added_later_is_backfilled_without_new_files(spark, tmp_path):
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, str(tmp_path))
    append_feed(tmp_path, RECORDINGS, [version("a", status="completed")])
    run_available_now(warehouse, bronze, "stg_recordings")
    run_available_now(warehouse, bronze, "fact_recording")
    assert rows_of(warehouse.read("fact_recording"), "recording_nk") == to_multiset(
        ("a",)
    )


def test_live_activity_scans_only_changed_months(
    spark, empty_source, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark.newSession())
    bronze = Bronze(spark, str(tmp_path))
    plans = []
    warehouse.spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    warehouse.run(Bronze(spark, empty_source), REPORTING_CLOCK, ["dim_date"])
    monkeypatch.setattr(
        Table,
        "replace_keys",
        lambda _table, _keys, df, _metadata: plans.append(get_final_plan(df)),
    )
    for day in ("2021-01-05", "2026-06-05"):
        append_feed(
            tmp_path, RECORDINGS, [version(day, started_at=day, status="completed")]
        )
        Warehouse(spark, warehouse.root).run(
            bronze, REPORTING_CLOCK, ["stg_recordings"]
        )
        update_monthly_activity(warehouse, REPORTING_CLOCK)
    (plan,) = plans
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "recording_type" in line
    ]
    june_filter = (
        "GreaterThanOrEqual(date_key,20260601), LessThanOrEqual(date_key,20260630)"
    )
    assert scans and all(june_filter in scan for scan in scans)


def test_live_mrr_updates_from_either_feed_while_stream_runs(spark, tmp_path):
    warehouse = Warehouse(spark)
    append_feed(tmp_path, USERS, [])
    append_feed(tmp_path, SUBSCRIPTIONS, [version("b", user_id="ann", mrr_usd="10")])
    processing_time_trigger = TriggerConfig("0 seconds", clock=REPORTING_CLOCK)
    query = tables.stream_tables(
        warehouse,
        Bronze(spark, str(tmp_path)),
        [LIVE_MRR_SUMMARY],
        processing_time_trigger,
    )

    def process_and_read_mrr():
        query.processAllAvailable()
        return rows_of(
            warehouse.read(LIVE_MRR_SUMMARY), "country_code", "total_mrr_usd"
        )

    try:
        assert process_and_read_mrr() == to_multiset()
        append_feed(
            tmp_path, USERS, [version("ann", plan_status="active", country_code="DE")]
        )
        append_feed(tmp_path, USERS, [version("bo", plan_status="active")])
        assert process_and_read_mrr() == to_multiset(("DE", 10))
        append_feed(
            tmp_path,
            SUBSCRIPTIONS,
            [version("b", file="b", user_id="bo", mrr_usd="12")],
        )
        assert process_and_read_mrr() == to_multiset((None, 12))
    finally:
        query.stop()


def test_load_gaps_across_micro_batches_are_logged_once(spark, messy_source, tmp_path):
    warehouse = Warehouse(spark)
    rows_by_feed = messy_feeds.generate_feeds()
    for fraction in (0.3, 0.65, 1):
        for feed in FEEDS:
            sorted_rows = sorted(
                rows_by_feed[feed.name], key=lambda row: row["_loaded_at"]
            )
            append_feed(tmp_path, feed, sorted_rows[: int(fraction * len(sorted_rows))])
        monitoring.stream_load_gaps(
            warehouse, Bronze(spark, str(tmp_path)), TRIGGER_CONFIG
        ).awaitTermination()
    assert_matches_sql(
        warehouse.read(monitoring.LOAD_GAP_LOG), messy_source, render_sql("load_gaps")
    )


def test_streaming_landing_matches_batch_landing(spark, messy_source, tmp_path):
    landing = Landing(spark, str(tmp_path / "bronze"))
    lines = messy_feeds.generate_feeds()["lines"]
    for cutoff in sorted({line["delivered_at"] for line in lines}):
        append_lines(
            tmp_path, [line for line in lines if line["delivered_at"] <= cutoff]
        )
        land_line_table(
            landing, f"{tmp_path}/landing_lines.parquet", TRIGGER_CONFIG
        ).awaitTermination()
    assert_matches_sql(landing.report(), messy_source, render_sql("bronze_landing"))


def test_files_are_ingested_from_delivery_folder_into_silver(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "bronze"))
    warehouse = Warehouse(spark)
    (tmp_path / "inbox/users").mkdir(parents=True)
    for filename, raw_id in [
        ("1.jsonl", "first"),
        ("1.jsonl", "sent again"),
        ("2.jsonl", "second"),
    ]:
        (tmp_path / "inbox/users" / filename).write_text(
            f'{{"raw_id":"{raw_id}"}}\nnot a record\n'
        )
        land_delivery_folder(
            landing, str(tmp_path / "inbox"), TRIGGER_CONFIG
        ).awaitTermination()
        run_available_now(warehouse, Bronze(spark, str(tmp_path), landing), "stg_users")
    assert rows_of(warehouse.read("stg_users"), "user_nk") == to_multiset(
        ("first",), ("second",)
    )
    assert rows_of(landing.rejected(USERS), "_filename", "line_no") == to_multiset(
        ("users/1.jsonl", 2), ("users/2.jsonl", 2)
    )
