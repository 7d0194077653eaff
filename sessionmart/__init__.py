"""A usage and revenue warehouse for a subscription recording service, built on PySpark."""

from sessionmart.clock import Clock
from sessionmart.plans.builds import build, gated_build
from sessionmart.plans.warehouse import Warehouse
from sessionmart.session import build_session
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.landing import Landing

__all__ = [
    "Bronze",
    "Clock",
    "Landing",
    "Warehouse",
    "build",
    "build_session",
    "gated_build",
]
