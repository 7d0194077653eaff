"""Ingest files into bronze as they arrive."""

from pyspark.sql.streaming import StreamingQuery

from sessionmart.sources.deliveries import LINES_SCHEMA, with_line_numbers, scan_files
from sessionmart.sources.landing import Landing
from sessionmart.streaming.runner import AVAILABLE_NOW, TriggerConfig


def land_delivery_folder(
    landing: Landing, folder: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Watch `folder/<feed>/` and ingest each new file exactly once."""
    files_df = scan_files(landing.spark, trigger.reader(landing.spark), folder)
    return trigger.start(
        files_df,
        landing.root,
        "files",
        lambda batch_df, clock: landing.land(with_line_numbers(batch_df), clock),
    )


def land_line_table(
    landing: Landing, path: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Watch a Parquet table of delivered lines and ingest each new file exactly once.

    A delivery's lines must become visible atomically, so each micro-batch reads all available data with no size limit.
    """
    lines_df = AVAILABLE_NOW.reader(landing.spark).schema(LINES_SCHEMA).parquet(path)
    return trigger.start(lines_df, landing.root, "lines", landing.land)
