"""Usage analytics: totals by dimension and plan, peak concurrency and session failure rates."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.functions.dates import to_ordinal_seconds, year_month
from sessionmart.functions.numbers import null_to_zero, rounded_ratio, sum_amount
from sessionmart.models import rules
from sessionmart.models.kpis import with_month
from sessionmart.models.silver import stg_recordings
from sessionmart.operators.history import join_as_of
from sessionmart.operators.lookup import join_lookup

# These sizes give a standard error of 0.8% for distinct counts and a rank error of about 0.15% for quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 2000


def usage_cube(fact: DataFrame, users: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a usage cube over month, recording type, duration bucket and host tier. A null dimension means "all".

    Each host has one tier, so distinct host counts are additive across tiers. Only the other three dimensions need
    grouping sets at the host level, which halves the rows shuffled compared with a plain cube.
    """
    dimensions = ["year_month", "recording_type", "duration_bucket"]
    measures = ["total_sessions", "total_minutes", "total_storage_mb"]
    per_host = (
        fact.join(calendar.select("date_key", "year_month"), "date_key", "left")
        .groupBy("host_user_sk", *dimensions)
        .agg(*_usage_agg_exprs())
    )
    host_tiers = users.selectExpr(
        "user_sk AS host_user_sk", "plan_tier AS host_plan_tier"
    )
    grouping_sets = [
        [*subset, "host_plan_tier"]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    per_tier = (
        join_lookup(per_host, host_tiers, ["host_user_sk"])
        .fillna(rules.UNKNOWN, ["year_month", "host_plan_tier"])
        .groupingSets(grouping_sets, *dimensions, "host_plan_tier")
        .agg(
            F.count_distinct("host_user_sk").alias("unique_hosts"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    return (
        per_tier.groupingSets(
            [dimensions, [*dimensions, "host_plan_tier"]], *dimensions, "host_plan_tier"
        )
        .agg(F.sum("unique_hosts").alias("unique_hosts"), *_usage_rollup_exprs())
        .select(
            *dimensions,
            "host_plan_tier",
            "total_sessions",
            "unique_hosts",
            "total_minutes",
            "total_storage_mb",
        )
    )


def aggregate_usage_by_plan(
    fact: DataFrame, plan_versions: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate monthly usage by the host's plan as of the session start and by their current plan."""
    usage_by_start = fact.groupBy(
        F.col("host_user_sk").alias("user_sk"), "started_at"
    ).agg(*_usage_agg_exprs())
    plans = plan_versions.selectExpr("user_sk", "updated_at", "plan_type AS plan_then")
    per_host = (
        join_as_of(usage_by_start, plans, "user_sk", "started_at", "updated_at")
        .groupBy("user_sk", year_month("started_at").alias("year_month"), "plan_then")
        .agg(*_usage_rollup_exprs())
    )
    return (
        join_lookup(
            per_host, users.selectExpr("user_sk", "plan_type AS plan_now"), ["user_sk"]
        )
        .groupBy("year_month", "plan_then", "plan_now")
        .agg(*_usage_rollup_exprs())
    )


def compute_peak_concurrency(fact: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent recordings and when it was first reached.

    Start times are inclusive and end times exclusive. The running sum of start and end events is computed within each
    second and then across the day's seconds, so no task has to sort a whole day's sessions.
    """
    active_dates_sql = f"""IF(
        ended_at > started_at AND ended_at - started_at <= INTERVAL {rules.MAX_DURATION_SECONDS} SECONDS,
        array_distinct(array(date(started_at), date(ended_at - INTERVAL 1 MICROSECOND))),
        NULL
    )"""
    intervals = fact.selectExpr(
        "started_at", "ended_at", f"explode({active_dates_sql}) AS activity_date"
    ).selectExpr(
        "activity_date",
        "greatest(started_at, CAST(activity_date AS timestamp_ntz)) AS begins",
        "IF(date(ended_at) = activity_date, ended_at, NULL) AS ends",
    )
    deltas = (
        intervals.selectExpr(
            "activity_date", "stack(2, begins, 1, ends, -1) AS (instant, step)"
        )
        .filter("instant IS NOT NULL")
        .groupBy("activity_date", "instant")
        .agg(F.expr("sum(step) AS step"), F.expr("count_if(step = 1) AS starts"))
        .withColumn("second", to_ordinal_seconds("instant"))
    )
    per_second_window = Window.partitionBy("activity_date", "second").orderBy("instant")
    per_second = (
        deltas.withColumn("level", F.sum("step").over(per_second_window))
        .groupBy("activity_date", "second")
        .agg(
            F.sum("step").alias("step"),
            F.sum("starts").alias("starts"),
            _first_peak_expr(),
        )
    )
    prior_concurrency = F.sum("step").over(
        Window.partitionBy("activity_date").orderBy("second")
    ) - F.col("step")
    return (
        per_second.withColumns(
            {
                "level": prior_concurrency - F.col("peak.depth"),
                "instant": F.col("peak.instant"),
            }
        )
        .groupBy("activity_date")
        .agg(F.sum("starts").alias("running_sessions"), _first_peak_expr())
        .selectExpr(
            "activity_date",
            "running_sessions",
            "-peak.depth AS peak_concurrent",
            "peak.instant AS peak_at",
        )
    )


def compute_failure_rates(latest_recordings: DataFrame) -> DataFrame:
    """Compute status counts and failure rates by month and type from the latest raw recordings of any status."""
    statuses = ("completed", "failed", "in_progress")
    status_counts = (
        latest_recordings.select(
            *(
                stg_recordings.columns[name]
                for name in ("started_at", "recording_type")
            ),
            "status",
        )
        .groupBy(year_month("started_at").alias("year_month"), "recording_type")
        .agg(
            F.count("*").alias("total_sessions"),
            *(
                F.expr(f"count_if(status = '{status}') AS {status}")
                for status in statuses
            ),
        )
    )
    return status_counts.withColumns(
        {
            "other_status": F.expr("total_sessions - completed - failed - in_progress"),
            "failure_rate": rounded_ratio(
                "failed", F.expr("completed + failed"), 4
            ).cast("decimal(5,4)"),
        }
    )


def approximate_monthly_activity(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate monthly activity with fixed-size sketches in one pass and one small shuffle; the exact view needs several."""
    sketches = (
        with_month(fact, calendar)
        .groupBy("year_month", "recording_type")
        .agg(
            F.count("*").alias("total_sessions"),
            F.hll_sketch_agg("host_user_sk", DISTINCT_SKETCH_BITS).alias("hosts"),
            F.hll_sketch_agg("studio_sk", DISTINCT_SKETCH_BITS).alias("studios"),
            F.count("duration_seconds").alias("timed_sessions"),
            F.kll_sketch_agg_bigint("duration_seconds", QUANTILE_SKETCH_SIZE).alias(
                "seconds"
            ),
        )
    )

    def estimate_quantile_minutes(quantile: float) -> Column:
        seconds = F.kll_sketch_get_quantile_bigint("seconds", F.lit(quantile))
        return rules.seconds_to_minutes(F.when(F.col("timed_sessions") > 0, seconds))

    return sketches.select(
        "year_month",
        "recording_type",
        "total_sessions",
        F.hll_sketch_estimate("hosts").alias("unique_hosts"),
        F.hll_sketch_estimate("studios").alias("active_studios"),
        estimate_quantile_minutes(0.5).alias("median_duration_minutes"),
        estimate_quantile_minutes(0.95).alias("p95_duration_minutes"),
    )


def _usage_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("total_sessions"),
        F.sum("duration_minutes").alias("total_minutes"),
        F.sum("storage_mb").alias("total_storage_mb"),
    ]


def _usage_rollup_exprs() -> list[Column]:
    return [
        null_to_zero(F.sum("total_sessions")).alias("total_sessions"),
        sum_amount("total_minutes").alias("total_minutes"),
        sum_amount("total_storage_mb").alias("total_storage_mb"),
    ]


def _first_peak_expr() -> Column:
    """Return an aggregate expression for the maximum `level` (negated as `depth`) and its earliest `instant`."""
    return F.expr("min(struct(-level AS depth, instant)) AS peak")
