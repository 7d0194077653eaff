"""Exact decimal arithmetic for monetary amounts, durations and storage sizes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName, as_column

MEGABYTES_PER_GIGABYTE = 1024


def to_amount(value: ColumnOrName, places: int = 2) -> Column:
    """Cast to the 38-digit decimal type used in reports, rounding half away from zero."""
    return as_column(value).cast(f"decimal(38,{places})")


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, for counts and sums after an outer join."""
    return F.coalesce(value, F.lit(0))


def sum_amount(value: ColumnOrName) -> Column:
    """Sum a column and cast it with `to_amount`. Return 0 if there are no non-null values."""
    return to_amount(null_to_zero(F.sum(value)))


def sum_as_decimal(value: ColumnOrName) -> Column:
    """Sum a bigint column as a decimal so that extreme source values cannot cause an overflow."""
    return F.sum(as_column(value).cast("decimal(20,0)"))


def rounded_ratio(numerator: ColumnOrName, count: ColumnOrName, places: int) -> Column:
    """Return `numerator / count` rounded half away from zero to `places` (at most 5), or null if `count` is 0.

    Spark's decimal division already rounds, and double rounding would turn 0.04999999996 into 0.1. Subtracting the
    remainder first makes the division exact at `places + 1` decimal places.
    """
    numerator = as_column(numerator)
    count = as_column(count)
    remainder = F.try_mod(numerator, count * F.lit(Decimal(1).scaleb(-places - 1)))
    return to_amount(F.try_divide(numerator - remainder, count), places)


def mb_to_gb(megabytes: ColumnOrName) -> Column:
    """Convert megabytes to gigabytes, rounded to two decimal places."""
    return to_amount(as_column(megabytes) / MEGABYTES_PER_GIGABYTE)
