"""Silver layer: one cleaned, typed row per id for each feed, taken from the id's latest raw version."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.functions.casts import safe_decimal, safe_integer
from sessionmart.functions.dates import date_key, seconds_between, timestamp_literal
from sessionmart.functions.keys import nullable_surrogate_key, surrogate_key
from sessionmart.functions.text import blank_to_null, normalize_label, title_case
from sessionmart.models import rules
from sessionmart.models.versions import (
    BUSINESS_TIME,
    get_latest_versions,
    parsed_column_name,
)
from sessionmart.sources.feeds import (
    PARTICIPANTS,
    RECORDINGS,
    STUDIOS,
    SUBSCRIPTIONS,
    USERS,
    Feed,
)

Columns = dict[str, Column]


@dataclass(frozen=True)
class SilverModel:
    """Transformation from a raw feed to a silver table. Call it with the raw DataFrame and a clock.

    `define` returns the table's columns as expressions over the latest raw version. `admits` is a SQL filter applied
    after deduplication, so filtering out the latest version never falls back to an older one. `as_of` returns the
    columns that can change with the run date alone, as expressions over the table's own columns.
    """

    name: str
    feed: Feed
    key: str
    define: Callable[[], Columns]
    admits: str | None = None
    as_of: Callable[[date], Columns] | None = None

    def __call__(self, raw_df: DataFrame, clock: Clock) -> DataFrame:
        latest_df = get_latest_versions(raw_df, self.feed)
        return self.clean(
            latest_df.filter(self.admits) if self.admits else latest_df, clock
        )

    @property
    def natural_key(self) -> str:
        """Name of the source id column that `key` is hashed from. Every schema version includes both columns."""
        return f"{self.key.removesuffix('_sk')}_nk"

    @cached_property
    def columns(self) -> Columns:
        return {name: column.alias(name) for name, column in self.define().items()}

    def clean(
        self, versions_df: DataFrame, clock: Clock, extra_columns: Sequence[Column] = ()
    ) -> DataFrame:
        """Cast the output of `get_latest_versions` to silver types, and add keys and load timestamps."""
        cleaned_df = versions_df.select(
            *self.columns.values(),
            F.expr("_loaded_at AS bronze_loaded_at"),
            timestamp_literal(clock.run_time).alias("silver_loaded_at"),
            *extra_columns,
        )
        return (
            cleaned_df.withColumns(self.as_of(clock.today))
            if self.as_of
            else cleaned_df
        )


def _user_columns() -> Columns:
    return {
        "user_sk": surrogate_key("raw_id"),
        "user_nk": F.col("raw_id"),
        "email": F.lower(F.trim("email")),
        "display_name": title_case(blank_to_null("display_name")),
        "plan_type": normalize_label("plan_type", rules.UNKNOWN),
        "plan_status": normalize_label("plan_status", rules.UNKNOWN),
        "country_code": F.upper(blank_to_null("country_code")),
        "created_at": F.col(parsed_column_name("created_at")),
        "updated_at": F.col(BUSINESS_TIME),
    }


def _studio_columns() -> Columns:
    return {
        "studio_sk": surrogate_key("raw_id"),
        "studio_nk": F.col("raw_id"),
        "user_sk": surrogate_key("user_id"),
        "studio_name": blank_to_null("studio_name"),
        "plan_type": normalize_label("plan_type", rules.UNKNOWN),
        "created_at": F.col(parsed_column_name("created_at")),
        "updated_at": F.col(BUSINESS_TIME),
    }


def _recording_columns() -> Columns:
    started_at = F.col(parsed_column_name("started_at"))
    duration_seconds = rules.resolve_duration(
        "duration_seconds", started_at, BUSINESS_TIME
    )
    return {
        "recording_sk": surrogate_key("raw_id"),
        "recording_nk": F.col("raw_id"),
        "studio_sk": surrogate_key("studio_id"),
        "host_user_sk": surrogate_key("host_user_id"),
        "session_title": blank_to_null("session_title"),
        "started_at": started_at,
        "ended_at": F.col(BUSINESS_TIME),
        "duration_seconds": duration_seconds,
        "duration_minutes": rules.seconds_to_minutes(duration_seconds),
        "participant_count": safe_integer("participant_count"),
        "recording_type": normalize_label("recording_type", rules.UNKNOWN),
        "status": normalize_label("status", rules.UNKNOWN),
        "storage_mb": safe_decimal("storage_mb"),
        "date_key": date_key(started_at),
    }


def _participant_columns() -> Columns:
    joined_at = F.col(parsed_column_name("joined_at"))
    left_at = F.col(parsed_column_name("left_at"))
    return {
        "participant_sk": surrogate_key("raw_id"),
        "participant_nk": F.col("raw_id"),
        "recording_sk": surrogate_key("recording_id"),
        "user_sk": nullable_surrogate_key("user_id"),
        "guest_email": F.lower(blank_to_null("guest_email")),
        "participant_role": normalize_label("role", "guest"),
        "joined_at": joined_at,
        "left_at": left_at,
        "session_duration_seconds": seconds_between(joined_at, left_at),
    }


def _subscription_columns() -> Columns:
    price = safe_decimal("mrr_usd")
    billing_cycle = normalize_label("billing_cycle", rules.UNKNOWN)
    return {
        "subscription_sk": surrogate_key("raw_id"),
        "subscription_nk": F.col("raw_id"),
        "user_sk": surrogate_key("user_id"),
        "plan_type": normalize_label("plan_type", rules.UNKNOWN),
        "billing_cycle": billing_cycle,
        "mrr_usd": price,
        "mrr_usd_normalised": rules.monthly_revenue(price, billing_cycle),
        "start_date": F.col(parsed_column_name("start_date")).cast("date"),
        "end_date": F.col(BUSINESS_TIME).cast("date"),
        "cancellation_reason": blank_to_null("cancellation_reason"),
        # Final for rows without a parseable end date; `_subscription_as_of_columns` recomputes the rest.
        "is_active": F.isnull("end_date"),
    }


def _subscription_as_of_columns(today: date) -> Columns:
    return {"is_active": rules.is_active("end_date", "is_active", today)}


stg_users = SilverModel("stg_users", USERS, "user_sk", _user_columns)
stg_studios = SilverModel("stg_studios", STUDIOS, "studio_sk", _studio_columns)
stg_recordings = SilverModel(
    "stg_recordings",
    RECORDINGS,
    "recording_sk",
    _recording_columns,
    admits="status = 'completed'",
)
stg_participants = SilverModel(
    "stg_participants", PARTICIPANTS, "participant_sk", _participant_columns
)
stg_subscriptions = SilverModel(
    "stg_subscriptions",
    SUBSCRIPTIONS,
    "subscription_sk",
    _subscription_columns,
    as_of=_subscription_as_of_columns,
)

SILVER_MODELS = {
    model.name: model
    for model in (
        stg_users,
        stg_studios,
        stg_recordings,
        stg_participants,
        stg_subscriptions,
    )
}
