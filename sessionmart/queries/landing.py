"""Land the files that wait in `landing_lines.parquet`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sessionmart.clock import REPORTING_CLOCK, Clock
from sessionmart.plans.lineage import TABLES
from sessionmart.plans.warehouse import Warehouse
from sessionmart.session import new_scratch_path
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.deliveries import read_line_table
from sessionmart.sources.feeds import FEEDS, PARTICIPANTS, RECORDINGS, Feed
from sessionmart.sources.landing import Landing

LANDING_LINES_FILE = "landing_lines.parquet"


def bronze_landing(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Ingest all five feeds and report what was loaded, rejected and ignored for each file."""
    return _land(spark, source, location, clock, FEEDS).report()


def land_csv_recordings(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Ingest the pending recording CSV files and return the resulting bronze rows."""
    return _land(spark, source, location, clock, [RECORDINGS]).rows(RECORDINGS)


def land_json_participants(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Ingest the pending participant JSON Lines files and return the resulting bronze rows."""
    return _land(spark, source, location, clock, [PARTICIPANTS]).rows(PARTICIPANTS)


def rejected_lines(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Ingest all feeds and return the full text of each rejected line, so the producer can be asked to resend it."""
    landing = _land(spark, source, location, clock, FEEDS)
    rejected_dfs = [
        landing.rejected(feed).selectExpr(
            f"'{feed.name}' AS feed", "_filename", "line_no", "rejected_text"
        )
        for feed in FEEDS
    ]
    return reduce(DataFrame.union, rejected_dfs).toDF(
        "feed", "object_key", "line_no", "line_text"
    )


def land_and_refresh(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Ingest pending files, refresh the warehouse (building it first if needed) and return the studio leaderboard."""
    warehouse = Warehouse(spark, location)
    if not warehouse.stored():
        warehouse.run(Bronze(spark, source), clock, TABLES)
    landing = _land(spark, source, f"{warehouse.root}/bronze", clock, FEEDS)
    return warehouse.run(Bronze(spark, source, landing), clock, retract=True)[
        "kpi_studio_leaderboard"
    ]


def _land(
    spark: SparkSession,
    source: str,
    location: str | None,
    clock: Clock,
    feeds: Sequence[Feed],
) -> Landing:
    landing = Landing(spark, location or new_scratch_path(spark, "bronze"))
    landing.land(read_line_table(spark, f"{source}/{LANDING_LINES_FILE}"), clock, feeds)
    return landing
