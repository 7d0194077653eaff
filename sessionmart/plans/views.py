"""Registry of the views this application has published, used to refresh them when their base tables change.

A view's plan is pinned to the files of one revision, so writers must redefine a table's views after each write.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sessionmart.clock import Clock


@dataclass(frozen=True)
class View:
    """A relation of the warehouse at `root`, as of `clock` and the given revision of each base table.

    A `shared` view is a global temp view, available to every session of the application as `global_temp.<name>`.
    """

    name: str
    shared: bool
    root: str
    clock: Clock
    revisions: dict[str, int]


_published_views: WeakKeyDictionary[SparkSession, dict[tuple[str, bool], View]] = (
    WeakKeyDictionary()
)
_lock = Lock()


def define(spark: SparkSession, view: View, df: DataFrame) -> None:
    """Create or replace the view and add it to the registry."""
    with _lock:
        if view.shared:
            df.createOrReplaceGlobalTempView(view.name)
            for views in _published_views.values():
                views.pop((view.name, True), None)
        else:
            df.createOrReplaceTempView(view.name)
        _published_views.setdefault(spark, {})[view.name, view.shared] = view


def list_published_views(
    spark: SparkSession, root: str
) -> list[tuple[SparkSession, View]]:
    """List a warehouse's views across all sessions of the application, each with the session that defined it."""
    with _lock:
        return [
            (session, view)
            for session, views in _published_views.items()
            for view in views.values()
            if view.root == root and session.sparkContext is spark.sparkContext
        ]
