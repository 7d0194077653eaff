"""Definitions of the five raw feeds: columns, file format, version ordering and freshness thresholds."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType


@dataclass(frozen=True)
class Feed:
    """Definition of an append-only bronze table. Each row is one version of a `raw_id`, stored as raw strings."""

    name: str
    columns: tuple[str, ...]
    file_format: Literal["csv", "json"]
    versioned_by: str | None
    warn_after_hours: int
    error_after_hours: int

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def schema(self) -> StructType:
        """The feed's string columns, followed by the load timestamp and source filename."""
        lineage_fields = [
            StructField("_loaded_at", TimestampNTZType()),
            StructField("_filename", StringType()),
        ]
        return StructType(
            [
                *(StructField(name, StringType()) for name in self.columns),
                *lineage_fields,
            ]
        )

    @property
    def date_columns(self) -> list[str]:
        """Names of the columns that hold dates."""
        return [name for name in self.columns if name.endswith("_date")]

    @property
    def time_columns(self) -> list[str]:
        """Names of the columns that hold timestamps."""
        return [name for name in self.columns if name.endswith("_at")]


USERS = Feed(
    "users",
    (
        "raw_id",
        "email",
        "display_name",
        "plan_type",
        "plan_status",
        "country_code",
        "created_at",
        "updated_at",
    ),
    file_format="json",
    versioned_by="updated_at",
    warn_after_hours=2,
    error_after_hours=12,
)
STUDIOS = Feed(
    "studios",
    ("raw_id", "user_id", "studio_name", "plan_type", "created_at", "updated_at"),
    file_format="csv",
    versioned_by="updated_at",
    warn_after_hours=2,
    error_after_hours=12,
)
RECORDINGS = Feed(
    "recordings",
    (
        "raw_id",
        "studio_id",
        "host_user_id",
        "session_title",
        "started_at",
        "ended_at",
        "duration_seconds",
        "participant_count",
        "recording_type",
        "status",
        "storage_mb",
    ),
    file_format="csv",
    versioned_by="ended_at",
    warn_after_hours=1,
    error_after_hours=6,
)
PARTICIPANTS = Feed(
    "participants",
    (
        "raw_id",
        "recording_id",
        "user_id",
        "guest_email",
        "role",
        "joined_at",
        "left_at",
    ),
    file_format="json",
    versioned_by=None,
    warn_after_hours=1,
    error_after_hours=6,
)
SUBSCRIPTIONS = Feed(
    "subscriptions",
    (
        "raw_id",
        "user_id",
        "plan_type",
        "billing_cycle",
        "mrr_usd",
        "start_date",
        "end_date",
        "cancellation_reason",
    ),
    file_format="csv",
    versioned_by="end_date",
    warn_after_hours=6,
    error_after_hours=24,
)

FEEDS = (USERS, STUDIOS, RECORDINGS, PARTICIPANTS, SUBSCRIPTIONS)
