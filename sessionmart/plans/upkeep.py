"""Standalone table maintenance job. It does not read bronze or change any data visible to readers."""

from collections.abc import Collection

from sessionmart.plans.warehouse import Warehouse
from sessionmart.session import run_in_parallel


def compact_and_vacuum(
    warehouse: Warehouse, names: Collection[str] | None = None
) -> list[str]:
    """Compact the named tables (all by default), then vacuum the superseded data.

    Published views are first refreshed to read the compacted files, and any version that a downstream table still needs
    is retained. Only directories written by this process are deleted; other unused paths are returned for a retention
    job. Do not run it with concurrent writers or reuse DataFrames that were read before it. It is safe to rerun after
    an interruption.
    """
    stored_names = warehouse.stored()
    names = stored_names if names is None else names
    if unknown := sorted(set(names) - set(stored_names)):
        raise ValueError(f"These tables are not stored: {', '.join(unknown)}.")
    run_in_parallel(
        warehouse.spark, lambda name: warehouse.table(name).compact(), names
    )
    warehouse.refresh_views()
    all_metadata = [warehouse.table(name).revision().notes for name in stored_names]
    retained_versions = {
        name: {metadata[name] for metadata in all_metadata if name in metadata}
        for name in names
    }
    return [
        path
        for name in names
        for path in warehouse.table(name).free_space(retained_versions[name])
    ]
