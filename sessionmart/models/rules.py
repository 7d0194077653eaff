"""Row-level business rules for categorisation and pricing."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.functions.casts import safe_integer
from sessionmart.functions.columns import ColumnOrName, as_column
from sessionmart.functions.dates import date_literal, seconds_between

UNKNOWN = "unknown"
MONTHS_PER_YEAR = 12

# Accepted values for each categorical column.
PLAN_TYPES = ("free", "standard", "pro", "business", "enterprise", "unknown")
PLAN_STATUSES = ("active", "churned", "trial", "unknown")
RECORDING_TYPES = ("audio", "video", "screen", "unknown")
PARTICIPANT_ROLES = ("host", "guest", "producer")
BILLING_CYCLES = ("monthly", "annual", "unknown")
DURATION_BUCKETS = ("short", "medium", "long")

# Tier for each paid plan; all other plans default to the free tier.
PLAN_TIERS = {
    "enterprise": "Tier 1",
    "business": "Tier 2",
    "pro": "Tier 3",
    "standard": "Tier 4",
}
FREE_TIER = "Free"

# Inclusive lower bounds for the long and medium duration buckets.
LONG_DURATION_MIN_SECONDS = 3600
MEDIUM_DURATION_MIN_SECONDS = 600

# Maximum plausible session duration, participant count and storage size.
MAX_DURATION_SECONDS = 86_400
MAX_PARTICIPANTS = 500
MAX_STORAGE_MB = 1_000_000


def plan_tier(plan_type: ColumnOrName) -> Column:
    """Map a plan type to its tier by exact match, defaulting to the free tier."""
    tiers = F.create_map(*(F.lit(text) for pair in PLAN_TIERS.items() for text in pair))
    return F.coalesce(F.try_element_at(tiers, plan_type), F.lit(FREE_TIER))


def duration_bucket(seconds: ColumnOrName) -> Column:
    """Bucket a duration as `long`, `medium` or `short`. Null and negative durations are `short`."""
    seconds = as_column(seconds)
    bucket = F.when(seconds >= LONG_DURATION_MIN_SECONDS, "long").when(
        seconds >= MEDIUM_DURATION_MIN_SECONDS, "medium"
    )
    return bucket.otherwise("short")


def resolve_duration(
    raw_duration: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Parse the reported duration in seconds, falling back to `end - start`. Either value can be negative."""
    return F.coalesce(safe_integer(raw_duration), seconds_between(start, end))


def seconds_to_minutes(seconds: ColumnOrName) -> Column:
    """Convert seconds to minutes, rounded to two decimal places."""
    return (as_column(seconds).cast("decimal(20,0)") / 60).cast("decimal(20,2)")


def monthly_revenue(price: ColumnOrName, billing_cycle: ColumnOrName) -> Column:
    """Normalise a subscription price to MRR. Annual prices are divided by 12 and rounded to cents."""
    price = as_column(price)
    monthly_price = (price / MONTHS_PER_YEAR).cast("decimal(10,2)")
    return F.when(as_column(billing_cycle) == "annual", monthly_price).otherwise(price)


def is_active(
    end_date: ColumnOrName, is_open_ended: ColumnOrName, today: date
) -> Column:
    """Return whether a subscription is active on `today`.

    The end date is inclusive. An unparseable end date does not count as open-ended.
    """
    return F.coalesce(as_column(end_date) >= date_literal(today), is_open_ended)
