"""Session attendance across all participant roles, which the host-only KPIs do not cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.analytics.engagement import RECENT_DAYS
from sessionmart.analytics.usage import DISTINCT_SKETCH_BITS
from sessionmart.clock import Clock
from sessionmart.functions.dates import date_literal
from sessionmart.models.rules import MAX_DURATION_SECONDS, PARTICIPANT_ROLES
from sessionmart.operators.lookup import join_lookup


def user_attendance(
    users: DataFrame, participants: DataFrame, fact: DataFrame
) -> DataFrame:
    """Summarise every user's attendance of completed recordings: counts by role, studios visited and total time."""
    role_columns = {f"as_{role}": role for role in PARTICIPANT_ROLES}
    is_valid_duration = f"session_duration_seconds BETWEEN 0 AND {MAX_DURATION_SECONDS}"
    attendances = join_lookup(
        participants.filter("user_sk IS NOT NULL"),
        fact.select("recording_sk", "studio_sk"),
        ["recording_sk"],
        "inner",
    )
    per_user = (
        attendances.groupBy("user_sk", "recording_sk", "studio_sk")
        .agg(
            *(
                F.expr(f"bool_or(participant_role = '{role}') AS {name}")
                for name, role in role_columns.items()
            ),
            F.expr(
                f"sum(IF({is_valid_duration}, session_duration_seconds, 0)) AS seconds"
            ),
            F.max("joined_at").alias("joined_at"),
        )
        .groupBy("user_sk")
        .agg(
            F.count("*").alias("recordings_attended"),
            *(F.count_if(name).alias(name) for name in role_columns),
            F.count_distinct("studio_sk").alias("studios_visited"),
            F.sum("seconds").alias("attended_seconds"),
            F.max("joined_at").alias("last_joined_at"),
        )
    )
    return users.select("user_sk").join(per_user, "user_sk", "left").fillna(0)


def rolling_attendees(
    participants: DataFrame, calendar: DataFrame, clock: Clock, days: int = RECENT_DAYS
) -> DataFrame:
    """Return attendances and approximate distinct attendees over the trailing `days` days, for each day up to today.

    One HyperLogLog sketch is built per day, so only sketches, not raw rows, are replicated across overlapping windows.
    """
    daily_sketches = (
        participants.filter("user_sk IS NOT NULL OR guest_email IS NOT NULL")
        .selectExpr(
            "date(joined_at) AS day",
            "coalesce('user ' || user_sk, 'guest ' || guest_email) AS person",
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("attendances"),
            F.hll_sketch_agg("person", DISTINCT_SKETCH_BITS).alias("people"),
        )
    )
    report_dates = calendar.filter(F.col("date_value") <= date_literal(clock.today))
    return (
        daily_sketches.withColumn(
            "date_value", F.expr(f"explode_outer(sequence(day, date_add(day, {days})))")
        )
        .join(report_dates, "date_value", "left_semi")
        .groupBy("date_value")
        .agg(
            F.sum("attendances").alias(f"attendances_{days}d"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias(f"people_{days}d"),
        )
    )
