"""Safe casts for raw strings: unparseable values become null instead of raising an error.

Spark's built-in casts are too permissive (they accept `2024` as a date and apply time zone offsets), so the input is
validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName

# ISO-8601 date with an optional time. A trailing zone offset is allowed but excluded from the match, so it is dropped.
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:\z|[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d{{1,9}})?)?(?=(?:Z|[+-]{_HOUR_MINUTE})?\z))"
)

# Decimal literals such as 7, +7, .5 and 5., in plain and scientific notation.
_NUMERAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
PLAIN_NUMBER_PATTERN = rf"^{_NUMERAL}\z"
SCIENTIFIC_NUMBER_PATTERN = rf"^{_NUMERAL}[eE][+-]?\d++\z"


def safe_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string as `timestamp_ntz`, truncated to microseconds."""
    return F.regexp_extract(F.trim(text), ISO_TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )


def safe_date(text: ColumnOrName) -> Column:
    """Parse a date or timestamp string as a date."""
    return safe_timestamp(text).cast("date")


def safe_decimal(text: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on overflow."""
    trimmed = F.trim(text)
    target_type = f"decimal({precision},{scale})"
    # Rounding 1e-999999999 digit by digit would stall a task, so detect near-zero values by casting to double.
    is_near_zero = F.abs(trimmed.try_cast("double")) < 1e-40
    validated = F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), trimmed).when(
        trimmed.rlike(SCIENTIFIC_NUMBER_PATTERN),
        F.when(is_near_zero, "0").otherwise(trimmed),
    )
    return validated.try_cast(target_type)


def safe_integer(text: ColumnOrName) -> Column:
    """Parse a bigint, rounding fractions half away from zero."""
    return safe_decimal(text, 19, 0).try_cast("bigint")


def safe_boolean(text: ColumnOrName) -> Column:
    """Parse `true` or `false` case-insensitively. Return null for any other value."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin("true", "false"), normalized == "true")
