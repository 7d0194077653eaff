"""Churn prediction for paying users, using logistic regression on binned billing and usage features."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.analytics.revenue import is_active_on
from sessionmart.functions.dates import date_literal, days_since
from sessionmart.functions.numbers import to_amount

HORIZON_DAYS = 90

# Inclusive lower bin edges for each feature. The bin combinations limit the training table to 5,760 rows.
FEATURE_BINS = {
    "is_prepaid": (1,),
    "is_annual": (1,),
    "running_terms": (2,),
    "ended_terms": (1,),
    "term_age_days": (90, 365),
    "mrr_usd": (20, 100),
    "idle_days": (7, 30, 90, 180),
    "recent_sessions": (1, 3, 8),
    "lifetime_sessions": (10,),
}

_L2_PENALTY = 2.0
_NEWTON_STEPS = 50


def build_churn_features(
    terms_df: DataFrame,
    fact_df: DataFrame,
    as_of_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build one row per user paying on `as_of_date`, with point-in-time features and a `churned` label at the horizon.

    `terms_df` is the output of `get_paid_terms`. To avoid leakage, features use no data after `as_of_date`.
    """
    horizon_date = as_of_date + timedelta(days=horizon_days)

    def completed_years(end_date: date) -> Column:
        return F.floor(F.months_between(date_literal(end_date), "start_date") / 12)

    is_active = F.col("is_running")
    is_active_annual = F.expr("is_running AND billing_cycle = 'annual'")
    billing_df = (
        terms_df.withColumn("is_running", is_active_on(as_of_date))
        .groupBy("user_sk")
        .agg(
            to_amount(F.expr("sum(IF(is_running, mrr_usd, 0))")).alias("mrr_usd"),
            (~F.bool_or(is_active_on(horizon_date))).alias("churned"),
            F.bool_or(
                is_active_annual
                & (completed_years(as_of_date) == completed_years(horizon_date))
            )
            .cast("int")
            .alias("is_prepaid"),
            F.bool_or(is_active_annual).cast("int").alias("is_annual"),
            F.count_if(is_active).alias("running_terms"),
            F.count_if(
                F.expr("start_date < stop_date")
                & (days_since("stop_date", as_of_date) >= 0)
            ).alias("ended_terms"),
            F.min(F.when(is_active, days_since("start_date", as_of_date))).alias(
                "term_age_days"
            ),
        )
        .filter("running_terms > 0")
    )
    usage_df = (
        fact_df.select(
            F.col("host_user_sk").alias("user_sk"),
            days_since("started_at", as_of_date).alias("age"),
        )
        .filter("age >= 0")
        .groupBy("user_sk")
        .agg(
            F.min("age").alias("idle_days"),
            F.count_if(F.col("age") <= horizon_days).alias("recent_sessions"),
            F.count("*").alias("lifetime_sessions"),
        )
    )
    no_usage_defaults = {
        "idle_days": FEATURE_BINS["idle_days"][-1],
        "recent_sessions": 0,
        "lifetime_sessions": 0,
    }
    return billing_df.join(usage_df, "user_sk", "left").fillna(no_usage_defaults)


@dataclass(frozen=True)
class ChurnModel:
    """Logistic churn model. The log odds are the intercept plus the weight of each `(feature, threshold)` met."""

    intercept: float
    weights: dict[tuple[str, int], float]

    @classmethod
    def fit(cls, features_df: DataFrame) -> ChurnModel:
        """Fit on the output of `build_churn_features`. Return an intercept-only model if either class is missing."""
        bin_edges = [
            (feature, threshold)
            for feature, thresholds in FEATURE_BINS.items()
            for threshold in thresholds
        ]
        grouped = features_df.groupBy(
            *(
                F.expr(f"int({feature} >= {threshold})")
                for feature, threshold in bin_edges
            )
        )
        counts = grouped.agg(F.count("*"), F.count_if("churned")).collect()
        table = np.array(sorted(counts), dtype=float).reshape(-1, len(bin_edges) + 2)
        indicators = table[:, :-2]
        user_counts = table[:, -2]
        churned_counts = table[:, -1]
        num_churned = churned_counts.sum()
        num_retained = (user_counts - churned_counts).sum()
        if not num_churned or not num_retained:
            return cls(float(np.log((num_churned + 1) / (num_retained + 1))), {})
        intercept, *weights = _fit_logistic_regression(
            indicators, user_counts, churned_counts
        ).tolist()
        return cls(intercept, dict(zip(bin_edges, weights, strict=True)))

    def score(self) -> Column:
        """Return the churn probability as an expression over the `build_churn_features` columns."""
        terms = [
            f"IF({feature} >= {threshold}, {weight!r}D, 0)"
            for (feature, threshold), weight in self.weights.items()
        ]
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def _fit_logistic_regression(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression on grouped outcomes with Newton's method. The unpenalized intercept comes first."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [_L2_PENALTY] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (successes - trials * probs) - penalty @ weights
        hessian = (
            design_matrix.T * (trials * probs * (1 - probs))
        ) @ design_matrix + penalty
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
