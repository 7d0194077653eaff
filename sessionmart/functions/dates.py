"""Date and `timestamp_ntz` arithmetic.

These functions avoid `date_trunc`, `date_format` and `timestampdiff`, which convert through the session time zone and
return incorrect results around DST transitions.
"""

from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def date_literal(day: date) -> Column:
    return F.expr(f"DATE'{day.isoformat()}'")


def timestamp_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal. A date without a time is treated as midnight."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def to_ordinal_seconds(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since 0001-01-01."""
    return (as_column(timestamp) - timestamp_literal(date.min)).cast("bigint")


def to_ordinal_microseconds(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since 0001-01-01."""
    return (
        exact_seconds_between(timestamp_literal(date.min), timestamp) * 1_000_000
    ).cast("bigint")


def to_ordinal_hours(timestamp: ColumnOrName) -> Column:
    """Return the whole hours since 0001-01-01."""
    return F.floor(to_ordinal_seconds(timestamp) / SECONDS_PER_HOUR)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of second boundaries crossed, e.g. 1 from 00.9 to 01.1."""
    return to_ordinal_seconds(end) - to_ordinal_seconds(start)


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed elapsed seconds with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def days_since(timestamp: ColumnOrName, as_of_date: date) -> Column:
    """Return the calendar days from a date or timestamp to `as_of_date`, negative for future dates."""
    return F.datediff(date_literal(as_of_date), timestamp)


def within_last_days(timestamp: ColumnOrName, as_of_date: date, days: int) -> Column:
    """Check whether the date is between `as_of_date - days` and `as_of_date`, inclusive."""
    return days_since(timestamp, as_of_date).between(0, days)


def is_on_dates(timestamp_col: str, dates: Iterable[date]) -> Column:
    """Check whether a timestamp falls on any of `dates`, using contiguous date ranges to allow predicate pushdown."""
    predicates = []
    for _, group in groupby(
        enumerate(sorted(set(dates))), key=lambda entry: entry[1].toordinal() - entry[0]
    ):
        date_range = [day for _, day in group]
        predicates.append(
            f"`{timestamp_col}` BETWEEN TIMESTAMP_NTZ'{date_range[0]}' AND TIMESTAMP_NTZ'{date_range[-1]} 23:59:59.999999'"
        )
    return F.expr(" OR ".join(predicates) or "false")


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return (
        F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def date_to_key(day: date) -> int:
    """Return the `date_key` of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def month_index(timestamp: ColumnOrName) -> Column:
    """Return the months since the start of year 0, for computing month differences and sequences."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def date_to_month_index(day: date) -> int:
    """Return the `month_index` of a Python date."""
    return day.year * 12 + day.month - 1


def format_month_index(index: ColumnOrName) -> Column:
    """Format a `month_index` as yyyy-MM, e.g. `2024-01`."""
    return year_month(F.add_months(date_literal(date.min), as_column(index) - 12))


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM, e.g. `2024-01`."""
    return F.substring(as_column(timestamp).cast("date").cast("string"), 1, 7)
