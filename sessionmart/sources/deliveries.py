"""Read delivered files as numbered lines, the input format for ingestion.

Lines come either from a table populated by a collector or directly from a directory laid out as `<feed>/.../<file>`.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from sessionmart.operators.lookup import join_lookup
from sessionmart.session import materialize
from sessionmart.sources.folders import Folder

LINES_SCHEMA = "object_key string, line_no bigint, feed string, delivered_at timestamp_ntz, line_text string"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with one row per line of each delivery."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_delivery_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under `root` as lines. `object_key` is the relative path and `feed` is its top-level directory."""
    return with_line_numbers(scan_files(spark, spark.read, root))


def scan_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    """Read the lines under `root` as a batch or a stream, each with the start offset of its file split."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    object_key = F.substr(path, F.lit(len(Folder(spark, root).address()) + 2))
    mtime_since_epoch = F.make_dt_interval(
        secs=F.unix_millis("_metadata.file_modification_time") / 1000
    )
    return (
        reader.option("recursiveFileLookup", True)
        .text(root)
        .select(
            object_key.alias("object_key"),
            (F.expr("TIMESTAMP_NTZ'1970-01-01'") + mtime_since_epoch).alias(
                "delivered_at"
            ),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add line numbers to the output of `scan_files` without shuffling a large file into a single task.

    Row IDs are consecutive within a task, so a line's number is its position in its split plus the line count of the
    preceding splits. The checkpoint keeps the IDs consistent between the aggregation and the join.
    """
    indexed_df = materialize(
        lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("object_key").orderBy("split_start")
    )
    offsets_df = (
        indexed_df.groupBy("object_key", "split_start")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "object_key",
            "split_start",
            (cumulative_lines - F.col("last_position")).alias("shift"),
        )
    )
    return join_lookup(
        indexed_df, offsets_df, ["object_key", "split_start"]
    ).selectExpr(
        "object_key",
        "position + shift AS line_no",
        "substring_index(object_key, '/', 1) AS feed",
        "delivered_at",
        "line_text",
    )
