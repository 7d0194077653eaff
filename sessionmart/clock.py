"""An injectable clock that fixes a job's current time, so that runs are reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timezone


@dataclass(frozen=True)
class Clock:
    """`today` is the as-of date for active and recent filters; `run_time` (naive UTC) timestamps the rows a run writes."""

    today: date
    run_time: datetime

    @classmethod
    def at(cls, run_time: datetime) -> Clock:
        """Create a clock fixed at `run_time`. Timezone-aware values are converted to UTC."""
        if run_time.tzinfo is not None:
            run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
        return cls(run_time.date(), run_time)

    @classmethod
    def on(cls, day: date) -> Clock:
        """Create a clock fixed at noon on `day`."""
        return cls.at(datetime.combine(day, time(12)))

    @classmethod
    def now(cls) -> Clock:
        return cls.at(datetime.now(timezone.utc))


# Default as-of time for the built-in queries.
REPORTING_CLOCK = Clock.on(date(2026, 7, 1))
