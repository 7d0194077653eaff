"""End-to-end CLI tests, from file ingestion to dashboard SQL queries."""

import json

from sessionmart.cli import main
from sessionmart.queries.specs import render_sql
from tests.support import assert_matches_sql

# A synthetic account and its input files.
USER = {
    "raw_id": "u",
    "email": "u@example.test",
    "plan_status": "active",
    "created_at": "2026-01-01",
}
FILES = {
    "users/1.jsonl": json.dumps(USER),
    "studios/1.csv": "HEADER\ns,u,Main,pro,,",
    "recordings/1.csv": "HEADER\nr,s,u,Pilot,2026-06-01,,600,1,audio,completed,5",
    "participants/1.jsonl": '{"raw_id":"p","recording_id":"r","role":"host"}',
    "subscriptions/1.csv": "HEADER\nb,u,pro,annual,120,2026-01-01,,",
}


def test_daily_pipeline_end_to_end(spark, tmp_path, capsys):
    source_args = ["--source", f"{tmp_path}/source", "--landing", f"{tmp_path}/bronze"]
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]

    def run_cli(*args: str, at: str = "2026-07-01T12:00") -> int:
        return main([*args, "--at", at])

    def ingest_files(files: dict[str, str]) -> None:
        for name, text in files.items():
            (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "inbox" / name).write_text(text)
        assert (
            run_cli(
                "land",
                "--files",
                f"{tmp_path}/inbox",
                "--landing",
                f"{tmp_path}/bronze",
            )
            == 0
        )

    assert run_cli("calendar", *source_args) == 0
    ingest_files(FILES)
    assert run_cli("freshness", *source_args) == 0
    assert run_cli("freshness", *source_args, at="2026-07-03") == 1
    assert run_cli("build", *source_args, *warehouse_args) == 0
    assert run_cli("snapshot", *warehouse_args) == 0
    assert (
        run_cli(
            "stream",
            "load_gaps",
            "stg_users",
            *source_args,
            "--warehouse",
            f"{tmp_path}/live",
        )
        == 0
    )

    capsys.readouterr()
    query = "SELECT email || ' ' || arr_usd_estimate FROM kpi_mrr_summary JOIN user_snapshots USING (plan_type)"
    assert run_cli("sql", query, *warehouse_args) == 0
    assert "u@example.test 120.00" in capsys.readouterr().out

    ingest_files({"participants/2.jsonl": '{"raw_id":"q","role":"viewer"}'})
    assert run_cli("run", "--select", "silver", *source_args, *warehouse_args) == 0
    assert run_cli("check", "--select", "stg_users", *warehouse_args) == 0
    assert run_cli("check", "--select", "stg_participants", *warehouse_args) == 1
    assert run_cli("gate", *source_args, *warehouse_args) == 1


def test_lists_and_runs_predefined_queries(spark, messy_source, tmp_path, capsys):
    assert main(["query"]) == 0
    assert "analytics.usage_cube" in capsys.readouterr().out
    assert main(["query", "no.such_query"]) == 1

    output_path = str(tmp_path / "summary")
    assert (
        main(
            [
                "query",
                "kpis.mrr_summary",
                "--source",
                messy_source,
                "--at",
                "2026-07-01",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), messy_source, render_sql("kpi_mrr_summary")
    )
