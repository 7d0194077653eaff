"""Data quality check definitions for the warehouse."""

from sessionmart.models.rules import (
    BILLING_CYCLES,
    DURATION_BUCKETS,
    FREE_TIER,
    MAX_DURATION_SECONDS,
    MAX_PARTICIPANTS,
    MAX_STORAGE_MB,
    PARTICIPANT_ROLES,
    PLAN_STATUSES,
    PLAN_TIERS,
    PLAN_TYPES,
    RECORDING_TYPES,
)
from sessionmart.quality.checks import (
    AcceptedValues,
    Between,
    Check,
    Forbidden,
    NotNull,
    Relationship,
    Unique,
)

# Upper bounds for a single customer's MRR, and for counts and MRR totals in a single KPI row.
MAX_CUSTOMER_MRR_USD = 100_000
MAX_KPI_COUNT = 10_000_000
MAX_KPI_MRR_USD = 100_000_000

NO_NEGATIVE_DURATION = Forbidden(
    "fact_recording", "duration_seconds", "no_negative_duration", "duration_seconds < 0"
)
NO_ORPHANED_RECORDINGS = Relationship(
    "fact_recording",
    "studio_sk",
    "dim_studio",
    "studio_sk",
    required=True,
    label="no_orphaned_recordings",
)
NO_ZERO_PAID_MRR = Forbidden(
    "stg_subscriptions",
    "mrr_usd_normalised",
    "no_zero_paid_mrr",
    "is_active AND plan_type != 'free' AND mrr_usd_normalised <= 0",
)


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [NotNull(table, column) for column in columns]


def _unique_key_checks(table: str, *columns: str) -> list[Check]:
    return [
        check_cls(table, column)
        for column in columns
        for check_cls in (NotNull, Unique)
    ]


def _recording_checks(table: str) -> list[Check]:
    return [
        *_not_null_checks(
            table,
            "studio_sk",
            "host_user_sk",
            "recording_type",
            "duration_seconds",
            "date_key",
        ),
        AcceptedValues(table, "recording_type", RECORDING_TYPES),
        Between(table, "duration_seconds", 0, MAX_DURATION_SECONDS),
        Between(table, "participant_count", 1, MAX_PARTICIPANTS),
    ]


def _user_checks(table: str) -> list[Check]:
    return [
        *_unique_key_checks(table, "user_sk", "user_nk"),
        *_not_null_checks(table, "email", "plan_type", "plan_status"),
        AcceptedValues(table, "plan_type", PLAN_TYPES),
        AcceptedValues(table, "plan_status", PLAN_STATUSES),
    ]


COLUMN_CHECKS: tuple[Check, ...] = (
    *_user_checks("stg_users"),
    *_not_null_checks("stg_users", "created_at"),
    *_unique_key_checks("stg_studios", "studio_sk", "studio_nk"),
    *_not_null_checks("stg_studios", "user_sk"),
    AcceptedValues("stg_studios", "plan_type", PLAN_TYPES),
    Relationship("stg_studios", "user_sk", "stg_users", "user_sk"),
    *_unique_key_checks("stg_recordings", "recording_sk", "recording_nk"),
    *_recording_checks("stg_recordings"),
    *_not_null_checks("stg_recordings", "status"),
    AcceptedValues("stg_recordings", "status", ("completed",)),
    *_unique_key_checks("stg_participants", "participant_sk"),
    *_not_null_checks("stg_participants", "recording_sk", "participant_role"),
    AcceptedValues("stg_participants", "participant_role", PARTICIPANT_ROLES),
    Between("stg_participants", "session_duration_seconds", 0, MAX_DURATION_SECONDS),
    *_unique_key_checks("stg_subscriptions", "subscription_sk"),
    *_not_null_checks("stg_subscriptions", "user_sk", "is_active"),
    AcceptedValues("stg_subscriptions", "plan_type", PLAN_TYPES),
    AcceptedValues("stg_subscriptions", "billing_cycle", BILLING_CYCLES),
    Between("stg_subscriptions", "mrr_usd_normalised", 0, MAX_CUSTOMER_MRR_USD),
    *_user_checks("dim_user"),
    *_not_null_checks("dim_user", "plan_tier"),
    AcceptedValues("dim_user", "plan_tier", (*PLAN_TIERS.values(), FREE_TIER)),
    Between("dim_user", "current_mrr_usd", 0, MAX_CUSTOMER_MRR_USD),
    *_unique_key_checks("dim_studio", "studio_sk", "studio_nk"),
    *_unique_key_checks("fact_recording", "recording_sk"),
    *_recording_checks("fact_recording"),
    *_not_null_checks("fact_recording", "participant_count", "duration_bucket"),
    AcceptedValues("fact_recording", "duration_bucket", DURATION_BUCKETS),
    Between("fact_recording", "storage_mb", 0, MAX_STORAGE_MB),
    Relationship("fact_recording", "studio_sk", "dim_studio", "studio_sk"),
    Relationship("fact_recording", "host_user_sk", "dim_user", "user_sk"),
    Relationship("fact_recording", "date_key", "dim_date", "date_key"),
    *_not_null_checks(
        "kpi_monthly_recording_activity", "year", "year_month", "recording_type"
    ),
    Between("kpi_monthly_recording_activity", "total_sessions", 0, MAX_KPI_COUNT),
    *_unique_key_checks("kpi_user_engagement", "user_sk"),
    Between("kpi_mrr_summary", "paying_users", 0, MAX_KPI_COUNT),
    Between("kpi_mrr_summary", "total_mrr_usd", 0, MAX_KPI_MRR_USD),
    *_unique_key_checks("kpi_studio_leaderboard", "studio_sk"),
    *_not_null_checks("kpi_studio_leaderboard", "rank_by_sessions"),
)
BUSINESS_CHECKS: tuple[Check, ...] = (
    NO_NEGATIVE_DURATION,
    NO_ORPHANED_RECORDINGS,
    NO_ZERO_PAID_MRR,
)
ALL_CHECKS = COLUMN_CHECKS + BUSINESS_CHECKS

# Primary key of each table, used to identify rows in violation reports.
ROW_KEYS = {
    "stg_users": "user_sk",
    "stg_studios": "studio_sk",
    "stg_recordings": "recording_sk",
    "stg_participants": "participant_sk",
    "stg_subscriptions": "subscription_sk",
    "dim_user": "user_sk",
    "dim_studio": "studio_sk",
    "fact_recording": "recording_sk",
}


def get_checks(
    *tables: str, among: tuple[Check, ...] = ALL_CHECKS, kind: type[Check] = Check
) -> list[Check]:
    """Return the checks defined for the given tables, optionally filtered by check type."""
    return [
        check for check in among if check.table in tables and isinstance(check, kind)
    ]
