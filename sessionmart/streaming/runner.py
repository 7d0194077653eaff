"""Trigger configuration and helpers for starting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sessionmart.clock import Clock
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.feeds import Feed

ApplyBatch = Callable[[DataFrame, Clock], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    With an `interval`, such as `"5 minutes"`, the query runs until stopped; otherwise it processes all available data
    and terminates. Each micro-batch uses the wall clock unless a fixed `clock` is given.
    """

    interval: str | None = None
    bytes_per_batch: int | None = None
    clock: Clock | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that discovers new files recursively and reads them oldest first."""
        reader = spark.readStream.option("recursiveFileLookup", True)
        return (
            reader.option("maxBytesPerTrigger", self.bytes_per_batch)
            if self.bytes_per_batch
            else reader
        )

    def read(self, bronze: Bronze, feed: Feed) -> DataFrame:
        """Read a feed's bronze files as a stream, using its declared schema."""
        streams = [
            self.reader(bronze.spark).schema(feed.schema).parquet(path)
            for path in bronze.watched_paths(feed)
        ]
        return reduce(DataFrame.union, streams)

    def read_together(self, bronze: Bronze, feeds: Sequence[Feed]) -> DataFrame:
        """Union several feeds into one stream, with a `table_name` column identifying each row's source."""
        streams = [
            self.read(bronze, feed).withColumn("table_name", F.lit(feed.table))
            for feed in feeds
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
        )

    def start(
        self, stream_df: DataFrame, root: str, job_name: str, process_batch: ApplyBatch
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch and checkpoints under `root`, beside its tables."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _batch_id: process_batch(
                    batch_df, self.clock or Clock.now()
                )
            )
            .option("checkpointLocation", f"{root}/_streams/{job_name}")
            .trigger(**trigger_options)
            .start()
        )


AVAILABLE_NOW = TriggerConfig()


def get_current_batch(spark: SparkSession) -> tuple[str, int]:
    """Return the query ID, which is stable across restarts, and the ID of the batch this thread is processing."""
    get_local_property = spark.sparkContext.getLocalProperty
    return get_local_property("sql.streaming.queryId"), int(
        get_local_property("streaming.sql.batchId")
    )
