"""Log gaps between loads that exceed a freshness threshold."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionmart.plans.warehouse import Warehouse
from sessionmart.quality.freshness import load_gaps
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.feeds import FEEDS
from sessionmart.sources.seeds import literal_table
from sessionmart.sources.table import Table
from sessionmart.streaming.runner import AVAILABLE_NOW, TriggerConfig

LOAD_GAP_LOG = "load_gaps"


def stream_load_gaps(
    warehouse: Warehouse, bronze: Bronze, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Monitor all five feeds and append each closed gap to the log. Assumes each feed arrives in load order."""
    log_table = warehouse.table(LOAD_GAP_LOG)
    loads_df = pace.read_together(bronze, FEEDS).select("table_name", "_loaded_at")
    return pace.start(
        loads_df,
        warehouse.root,
        LOAD_GAP_LOG,
        lambda batch_df, _clock: log_gaps(log_table, batch_df),
    )


def log_gaps(log_table: Table, loads_df: DataFrame) -> None:
    """Append the gaps closed by the loads in `loads_df`.

    Each feed's latest load time is stored in the log's metadata as a high-water mark. It starts the next batch's first
    gap, and loads at or before it are ignored, so each gap is logged once even if a batch is replayed.
    """
    last_loads = [
        (table, datetime.fromisoformat(loaded_at))
        for table, loaded_at in log_table.revision().notes.items()
    ]
    high_water_marks_df = literal_table(
        log_table.spark, last_loads, "table_name string, mark timestamp_ntz"
    )
    new_loads_df = (
        loads_df.join(high_water_marks_df, "table_name", "left")
        .filter("mark IS NULL OR _loaded_at > mark")
        .drop("mark")
    )
    timeline_df = new_loads_df.union(high_water_marks_df)
    latest_loads = timeline_df.groupBy("table_name").agg(F.max("_loaded_at")).collect()
    log_table.append(
        load_gaps(timeline_df),
        notes={table: loaded_at.isoformat() for table, loaded_at in latest_loads},
    )
