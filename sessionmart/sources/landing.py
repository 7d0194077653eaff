"""Append delivered files to bronze as raw strings, ingesting each file exactly once."""

from collections.abc import Container, Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.functions.dates import timestamp_literal
from sessionmart.functions.records import parse_csv_fields, parse_json_fields
from sessionmart.operators.lookup import join_lookup
from sessionmart.session import run_in_parallel, write_scratch_table
from sessionmart.sources.feeds import FEEDS, Feed
from sessionmart.sources.seeds import literal_table
from sessionmart.sources.table import Table

_LOAD_PARTITION_PREFIX = "loaded-"
_REJECTED = "rejected"
_DELIVERIES = "deliveries"
_DELIVERY_KEYS = ["_filename", "delivered_at"]


class Landing:
    """The five bronze tables under `root` that delivered files are ingested into.

    Each table has one partition per load date, one for rejected lines and one for the delivery log. A load appends to
    all three in a single write, so a restarted job neither loses a file nor ingests it twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def land(
        self, lines_df: DataFrame, clock: Clock, feeds: Sequence[Feed] = FEEDS
    ) -> None:
        """Ingest the first delivery of each new filename. Malformed lines are rejected without failing the file."""
        selected_df = lines_df.filter(F.col("feed").isin([feed.name for feed in feeds]))
        selected_df = selected_df.withColumnRenamed("object_key", "_filename")
        # Writing the file list gives Spark its size, so a small list can be broadcast to filter lines with no shuffle.
        deliveries_df = write_scratch_table(
            selected_df.select("feed", *_DELIVERY_KEYS).distinct(), "arrivals"
        )
        run_in_parallel(
            self.spark,
            lambda feed: self._land_feed(feed, selected_df, deliveries_df, clock),
            feeds,
        )

    def rows(self, feed: Feed, load_dates: Container[str] | None = None) -> DataFrame:
        """Return the feed's bronze rows, optionally filtered to `load_dates` (ISO date strings)."""
        load_partitions = [
            name
            for name in self.table(feed).revision().folders
            if name.startswith(_LOAD_PARTITION_PREFIX)
        ]
        selected_partitions = [
            name
            for name in load_partitions
            if load_dates is None
            or name.removeprefix(_LOAD_PARTITION_PREFIX) in load_dates
        ]
        return self._read(feed, selected_partitions).select(*feed.schema.names)

    def rejected(self, feed: Feed) -> DataFrame:
        """Return the lines that failed to parse, with their filename and line number."""
        return self._read(feed, [_REJECTED]).select(
            "_filename", "line_no", "rejected_text", "_loaded_at"
        )

    def deliveries(self, feed: Feed) -> DataFrame:
        """Return the feed's delivery log, including ignored redeliveries."""
        return self._read(feed, [_DELIVERIES]).select(*_DELIVERY_KEYS)

    def report(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return per-file counts of ingested rows, rejected lines and ignored redeliveries."""
        feed_dfs = [
            self._read(feed).selectExpr(
                f"'{feed.name}' AS feed",
                "_filename AS object_key",
                "line_no",
                "rejected_text",
            )
            for feed in feeds
        ]
        return (
            reduce(DataFrame.union, feed_dfs)
            .groupBy("feed", "object_key")
            .agg(
                F.expr("count(line_no) - count(rejected_text) AS landed_rows"),
                F.expr("count(rejected_text) AS rejected_lines"),
                F.expr("count_if(line_no IS NULL) - 1 AS ignored_deliveries"),
            )
        )

    def table(self, feed: Feed) -> Table:
        """Return the feed's underlying table, for maintenance such as `Table.compact`."""
        return Table(self.spark, f"{self.root}/{feed.table}")

    def file_pattern(self, feed: Feed) -> str:
        """Return a glob for the load partitions. A stream reading it may see a row twice; this affects no table."""
        return self.table(feed).partition_pattern(f"{_LOAD_PARTITION_PREFIX}*")

    def _read(self, feed: Feed, partitions: Sequence[str] | None = None) -> DataFrame:
        table = self.table(feed)
        if table.exists():
            return table.read(partitions=partitions)
        schema = (
            feed.schema.add("delivered_at", "timestamp_ntz")
            .add("line_no", "long")
            .add("rejected_text", "string")
        )
        return literal_table(self.spark, [], schema)

    def _land_feed(
        self,
        feed: Feed,
        all_lines_df: DataFrame,
        all_deliveries_df: DataFrame,
        clock: Clock,
    ) -> None:
        lines_df = all_lines_df.filter(F.col("feed") == feed.name).select(
            *_DELIVERY_KEYS, "line_no", "line_text"
        )
        deliveries_df = all_deliveries_df.filter(F.col("feed") == feed.name).select(
            *_DELIVERY_KEYS
        )
        first_deliveries_df = deliveries_df.groupBy("_filename").agg(
            F.min("delivered_at").alias("delivered_at")
        )
        table = self.table(feed)
        if table.exists():
            delivery_log_df = self.deliveries(feed)
            deliveries_df = deliveries_df.join(
                delivery_log_df, _DELIVERY_KEYS, "left_anti"
            )
            first_deliveries_df = first_deliveries_df.join(
                delivery_log_df.select("_filename").distinct(), "_filename", "left_anti"
            )

        records_df = lines_df.filter("line_text != ''")
        if feed.file_format == "csv":
            records_df = records_df.filter("line_no != 1")
        output_df = (
            join_lookup(records_df, first_deliveries_df, _DELIVERY_KEYS, "left_semi")
            .distinct()
            .withColumn("fields", _parse_json_fields(feed))
            .selectExpr(
                *(
                    f"fields[{index}] AS {name}"
                    for index, name in enumerate(feed.columns)
                ),
                *_DELIVERY_KEYS,
                "line_no",
                "IF(fields IS NULL, line_text, NULL) AS rejected_text",
            )
            .unionByName(deliveries_df, allowMissingColumns=True)
            .withColumn("_loaded_at", timestamp_literal(clock.run_time))
        )
        partition = (
            F.when(F.isnull("line_no"), _DELIVERIES)
            .when(F.isnotnull("rejected_text"), _REJECTED)
            .otherwise(_load_partition_name(clock.run_time))
        )
        table.append(output_df, partition)


def _load_partition_name(load_date: date) -> str:
    return f"{_LOAD_PARTITION_PREFIX}{load_date.year:04d}-{load_date.month:02d}-{load_date.day:02d}"


@cache
def _parse_json_fields(feed: Feed) -> Column:
    if feed.file_format == "csv":
        return parse_csv_fields("line_text", len(feed.columns))
    return parse_json_fields("line_text", feed.columns)
