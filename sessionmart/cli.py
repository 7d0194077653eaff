"""Command-line interface. Commands exit with 1 on failed checks or source errors, so a scheduler can gate on them."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from sessionmart.clock import Clock
from sessionmart.models import calendar
from sessionmart.plans import builds, history
from sessionmart.plans.lineage import ALL_RELATIONS, GOLD, SILVER, VIEWS, with_upstream
from sessionmart.plans.upkeep import compact_and_vacuum
from sessionmart.plans.warehouse import Warehouse
from sessionmart.quality.freshness import check_freshness
from sessionmart.quality.report import Report, run_checks
from sessionmart.quality.suite import get_checks
from sessionmart.queries.catalogue import discover_queries
from sessionmart.session import build_session
from sessionmart.sources.bronze import CALENDAR, Bronze
from sessionmart.sources.deliveries import read_line_table
from sessionmart.sources.landing import Landing
from sessionmart.streaming.landing import land_delivery_folder, land_line_table
from sessionmart.streaming.monitoring import LOAD_GAP_LOG, stream_load_gaps
from sessionmart.streaming.runner import TriggerConfig
from sessionmart.streaming.tables import LIVE_TABLES, stream_plan_history, stream_tables

Command = Callable[[SparkSession, argparse.Namespace], bool]

_LAYERS = {"silver": SILVER, "gold": GOLD}
_OTHER_STREAMS = {
    history.PLAN_HISTORY: stream_plan_history,
    LOAD_GAP_LOG: stream_load_gaps,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    return 0 if options.command(spark, options) else 1


def _cmd_build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Refresh the whole warehouse, then run all data quality checks."""
    result = builds.build(
        *_create_job_context(spark, options), retract=options.retract, full=options.full
    )
    _show(result.summary(), options)
    return _report_check_results(
        Report(result.checks.rows.filter("status = 'fail'"), result.checks.passed),
        options,
    )


def _cmd_gate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build and check step by step, skipping everything downstream of a failed check."""
    return _report_check_results(
        builds.gated_build(*_create_job_context(spark, options)), options
    )


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Refresh all relations, a layer or selected relations, without running checks."""
    names = [
        name for choice in options.select for name in _LAYERS.get(choice, [choice])
    ]
    warehouse, bronze, clock = _create_job_context(spark, options)
    selected = with_upstream(names) if options.upstream else names
    warehouse.run(bronze, clock, selected, retract=options.retract, full=options.full)
    return True


def _cmd_check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run data quality checks on all or selected relations without modifying them."""
    relations = Warehouse(spark, options.warehouse).relations(_clock(options))
    return _report_check_results(
        run_checks(spark, relations, get_checks(*options.select)), options
    )


def _cmd_freshness(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check source freshness to detect stalled feed loaders."""
    return _report_check_results(
        check_freshness(_create_bronze(spark, options), _clock(options)), options
    )


def _cmd_snapshot(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Snapshot the current users into their SCD Type 2 history."""
    history.snapshot_users(Warehouse(spark, options.warehouse))
    return True


def _cmd_maintenance(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compact stored tables and print the directories that are no longer referenced."""
    for path in compact_and_vacuum(Warehouse(spark, options.warehouse), options.select):
        print(path)
    return True


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a SQL query against the stored tables and KPI views."""
    warehouse = Warehouse(spark, options.warehouse)
    stored_tables = warehouse.stored()
    views = [
        name for name in VIEWS if set(with_upstream([name])) <= {*stored_tables, *VIEWS}
    ]
    warehouse.publish(_clock(options), [*stored_tables, *views])
    _show(spark.sql(options.text), options)
    return True


def _cmd_calendar(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Generate the calendar seed in a source directory that does not already have one."""
    calendar_df = calendar.generate_calendar(spark, options.first_day, options.last_day)
    calendar_df.write.csv(f"{options.source}/{CALENDAR}.csv", header=True)
    return True


def _cmd_land(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Append each delivered file to bronze exactly once."""
    landing = Landing(spark, options.landing)
    trigger = TriggerConfig(options.every, clock=options.at)
    if options.files:
        land_delivery_folder(landing, options.files, trigger).awaitTermination()
    elif options.every:
        land_line_table(landing, options.lines, trigger).awaitTermination()
    else:
        landing.land(read_line_table(spark, options.lines), _clock(options))
    _show(landing.report(), options)
    return True


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Stream updates from bronze into tables as files arrive."""
    warehouse = Warehouse(spark, options.warehouse)
    bronze = _create_bronze(spark, options)
    trigger = TriggerConfig(options.every, options.bytes_per_batch, options.at)
    active_queries = [
        start(warehouse, bronze, trigger)
        for name, start in _OTHER_STREAMS.items()
        if name in options.tables
    ]
    if live_tables := [name for name in options.tables if name in LIVE_TABLES]:
        active_queries.append(stream_tables(warehouse, bronze, live_tables, trigger))
    # Poll each query in turn so that any failure is raised even while the others are still running.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]
    return True


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a built-in query on the raw tables, or list all queries if no name is given."""
    queries = discover_queries()
    if options.name not in queries:
        for name, query in queries.items():
            print(f"{name:45}{query.__doc__.splitlines()[0]}")
        return options.name is None
    query = queries[options.name]
    optional_kwargs = {"clock": _clock(options), "location": options.location}
    kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    result = query(spark, options.source, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)
    return True


def _clock(options: argparse.Namespace) -> Clock:
    return options.at or Clock.now()


def _create_bronze(spark: SparkSession, options: argparse.Namespace) -> Bronze:
    return Bronze(
        spark,
        options.source,
        Landing(spark, options.landing) if options.landing else None,
    )


def _create_job_context(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Warehouse, Bronze, Clock]:
    return (
        Warehouse(spark, options.warehouse),
        _create_bronze(spark, options),
        _clock(options),
    )


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.show, truncate=False)


def _report_check_results(report: Report, options: argparse.Namespace) -> bool:
    _show(report.rows, options)
    return report.passed


def _parse_clock(text: str) -> Clock:
    return Clock.at(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    common, source, warehouse, mode, trigger = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    common.add_argument(
        "--at", type=_parse_clock, help="run as of this ISO-8601 moment instead of now"
    )
    common.add_argument("--show", type=int, default=100, help="rows to print")
    source.add_argument(
        "--source", required=True, help="folder of the raw tables and the calendar seed"
    )
    source.add_argument(
        "--landing", help="folder that `land` has filled, to be read as bronze too"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    mode.add_argument(
        "--retract",
        action="store_true",
        help="remove recordings that are no longer completed",
    )
    mode.add_argument(
        "--full", action="store_true", help="rebuild merged tables from scratch"
    )
    trigger.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )

    parser = argparse.ArgumentParser(prog="sessionmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common, *parents],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("build", _cmd_build, source, warehouse, mode)
    add_command("gate", _cmd_gate, source, warehouse)
    run = add_command("run", _cmd_run, source, warehouse, mode)
    run.add_argument(
        "--select",
        nargs="+",
        choices=[*_LAYERS, *ALL_RELATIONS],
        default=ALL_RELATIONS,
        metavar="NAME",
    )
    run.add_argument(
        "--upstream",
        action="store_true",
        help="also run what the selection is made from",
    )
    check = add_command("check", _cmd_check, warehouse)
    check.add_argument(
        "--select",
        nargs="+",
        choices=ALL_RELATIONS,
        default=ALL_RELATIONS,
        metavar="NAME",
    )
    add_command("freshness", _cmd_freshness, source)
    add_command("snapshot", _cmd_snapshot, warehouse)
    add_command("upkeep", _cmd_maintenance, warehouse).add_argument(
        "--select", nargs="+", metavar="NAME"
    )
    add_command("sql", _cmd_sql, warehouse).add_argument("text")
    seed = add_command("calendar", _cmd_calendar, source)
    seed.add_argument(
        "--first-day", type=date.fromisoformat, default=calendar.FIRST_DAY
    )
    seed.add_argument("--last-day", type=date.fromisoformat, default=calendar.LAST_DAY)
    land = add_command("land", _cmd_land, trigger)
    land.add_argument(
        "--landing", required=True, help="folder of the bronze tables to append to"
    )
    input_group = land.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--files", help="folder with a subfolder of files for each feed"
    )
    input_group.add_argument("--lines", help="Parquet table of delivered lines")
    stream = add_command("stream", _cmd_stream, source, warehouse, trigger)
    stream.add_argument(
        "tables", nargs="+", choices=[*LIVE_TABLES, *_OTHER_STREAMS], metavar="TABLE"
    )
    stream.add_argument("--bytes-per-batch", type=int)
    query = add_command("query", _cmd_query)
    query.add_argument("name", nargs="?", help="such as analytics.usage_cube")
    query.add_argument(
        "--source", default=".", help="folder of the raw tables and the calendar seed"
    )
    query.add_argument(
        "--location",
        help="where a query that stores tables keeps them, if not in scratch space",
    )
    query.add_argument("--output", help="new folder to write the result to as Parquet")
    return parser
