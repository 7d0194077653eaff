"""Train and apply lightweight ML models directly from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sessionmart.analytics.revenue import get_paid_terms
from sessionmart.clock import REPORTING_CLOCK, Clock
from sessionmart.learning import forecast, segments, storage
from sessionmart.learning.churn import ChurnModel, build_churn_features
from sessionmart.queries.inputs import derive_relations
from sessionmart.session import run_in_parallel, materialize


def churn_risk(
    spark: SparkSession,
    source: str,
    train_on: date = date(2026, 1, 1),
    score_on: date = date(2026, 4, 1),
) -> DataFrame:
    """Backtest the churn model, returning churn scores alongside the actual outcomes.

    Trains on paying users as of `train_on` and scores paying users as of `score_on`.
    """
    tables = derive_relations(spark, source)
    inputs = [
        get_paid_terms(tables["stg_subscriptions"], tables["stg_users"]),
        tables["fact_recording"].select("host_user_sk", "started_at"),
    ]
    paid_terms, sessions = run_in_parallel(spark, materialize, inputs)
    model = ChurnModel.fit(build_churn_features(paid_terms, sessions, train_on))
    scoring_features = build_churn_features(paid_terms, sessions, score_on)
    return scoring_features.select(
        "user_sk", "mrr_usd", "churned", model.score().alias("churn_score")
    )


def storage_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the storage size of recordings where it is missing."""
    measures = [
        "duration_seconds",
        "duration_minutes",
        "participant_count",
        "storage_mb",
    ]
    recordings = materialize(
        derive_relations(spark, source)["fact_recording"].select(
            "recording_sk", "recording_type", *measures
        )
    )
    return storage.estimate_storage(
        recordings, storage.compute_storage_rates(recordings)
    )


def usage_segments(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Compute usage scores and assign each host to one of four learned segments."""
    tables = derive_relations(spark, source, clock)
    return segments.with_segments(
        segments.compute_usage_scores(
            tables["stg_users"], tables["fact_recording"], clock
        )
    )


def mrr_forecast(
    spark: SparkSession, source: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Forecast MRR per plan and country for the next twelve months, with 90% intervals."""
    tables = derive_relations(spark, source, clock)
    users = tables["stg_users"]
    return forecast.forecast_mrr(
        get_paid_terms(tables["stg_subscriptions"], users), users, clock
    )
