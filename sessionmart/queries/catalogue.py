"""Registry of predefined queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sessionmart.queries import (
    analytics,
    inspection,
    kpis,
    landing,
    learning,
    quality,
    runs,
    tables,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions that require only `spark` and `source`, keyed by `module.function`."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": function
        for module in (
            tables,
            kpis,
            runs,
            landing,
            quality,
            inspection,
            analytics,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_standalone_query(function)
    }


def _is_standalone_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "source"]
