"""Lineage of the warehouse's fourteen relations: their models and dependencies."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sessionmart.clock import Clock
from sessionmart.models import calendar, gold, kpis
from sessionmart.models.silver import SILVER_MODELS
from sessionmart.sources.bronze import CALENDAR, Bronze
from sessionmart.sources.feeds import FEEDS


@dataclass(frozen=True)
class Model:
    """A relation's definition. `build` receives the `inputs` in order, then the clock if `needs_clock` is set."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    needs_clock: bool = True


MODELS = {
    **{
        name: Model(model, (model.feed.table,)) for name, model in SILVER_MODELS.items()
    },
    "dim_date": Model(calendar.dim_date, (CALENDAR,), needs_clock=False),
    "dim_user": Model(gold.dim_user, ("stg_users", "stg_subscriptions")),
    "dim_studio": Model(gold.dim_studio, ("stg_studios", "dim_user")),
    "fact_recording": Model(gold.fact_recording, ("stg_recordings",)),
    "kpi_monthly_recording_activity": Model(
        kpis.monthly_recording_activity,
        ("fact_recording", "dim_date"),
        needs_clock=False,
    ),
    "kpi_user_engagement": Model(kpis.user_engagement, ("dim_user", "fact_recording")),
    "kpi_mrr_summary": Model(kpis.mrr_summary, ("dim_user",), needs_clock=False),
    "kpi_churned_users": Model(
        kpis.churned_users, ("stg_subscriptions", "kpi_user_engagement")
    ),
    "kpi_studio_leaderboard": Model(
        kpis.studio_leaderboard, ("dim_studio", "fact_recording"), needs_clock=False
    ),
}

ALL_RELATIONS = tuple(MODELS)
SILVER = tuple(SILVER_MODELS)
GOLD = tuple(name for name in MODELS if name not in SILVER)
VIEWS = tuple(name for name in MODELS if name.startswith("kpi_"))
TABLES = tuple(name for name in MODELS if name not in VIEWS)


def get_layer(name: str) -> str:
    """Return `silver` for the five cleaned feeds and `gold` for everything downstream."""
    return "silver" if name in SILVER else "gold"


def upstream_of(name: str) -> set[str]:
    """Return the relations that `name` depends on, directly or transitively."""
    inputs = {source for source in MODELS[name].inputs if source in MODELS}
    return inputs.union(*map(upstream_of, inputs))


def tables_behind(name: str) -> set[str]:
    """Return the stored tables scanned when reading `name`: a view's base tables, or the table itself."""
    return (
        set().union(*map(tables_behind, MODELS[name].inputs))
        if name in VIEWS
        else {name}
    )


def with_upstream(names: Iterable[str]) -> tuple[str, ...]:
    """Return the named relations and all their upstream dependencies, in build order."""
    required = {relation for name in names for relation in {name, *upstream_of(name)}}
    return tuple(name for name in MODELS if name in required)


class Relations(dict[str, DataFrame]):
    """Lazy DataFrames by relation name. Any that `load` does not supply is derived from its inputs on first access."""

    def __init__(self, load: Callable[[str], DataFrame | None], clock: Clock):
        super().__init__()
        self._load = load
        self._clock = clock

    @classmethod
    def from_bronze(cls, bronze: Bronze, clock: Clock) -> Relations:
        """Derive every relation directly from the raw feeds, bypassing the stored warehouse."""
        feeds = {feed.table: feed for feed in FEEDS}

        def load(name: str) -> DataFrame | None:
            if name == CALENDAR:
                return bronze.calendar()
            return bronze.read(feeds[name]) if name in feeds else None

        return cls(load, clock)

    def derive(self, name: str) -> DataFrame:
        """Build the relation from its model and current inputs, even if a stored table exists."""
        model = MODELS[name]
        inputs = [self[source] for source in model.inputs]
        return (
            model.build(*inputs, self._clock)
            if model.needs_clock
            else model.build(*inputs)
        )

    def __missing__(self, name: str) -> DataFrame:
        loaded_df = self._load(name)
        self[name] = self.derive(name) if loaded_df is None else loaded_df
        return self[name]
