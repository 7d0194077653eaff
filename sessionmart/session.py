"""Session settings, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings only tune performance; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("sessionmart").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, shared by all executors.

    It is configured with `spark.checkpoint.dir`. Only a local session can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        root = _get_local_scratch_dir().name
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(
        prefix="sessionmart-", ignore_cleanup_errors=True
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so that multiple branches can reuse it without recomputation."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to the scratch directory as Parquet and read them back.

    Unlike `materialize`, this gives Spark accurate size statistics for choosing a join strategy. A checkpoint inherits
    its plan's size estimate, which ignores filters and compounds with each loop iteration.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
