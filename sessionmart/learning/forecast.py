"""Forecast monthly recurring revenue (MRR) per plan and country as a random walk with drift.

Most subscriptions renew, so next month's MRR is this month's plus a net change. The mean of recent changes gives the
drift, and their variance gives the prediction interval (Hyndman and Athanasopoulos, "Forecasting: Principles and
Practice"). Both are simple aggregates, so all series are fitted in the same two shuffles.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.analytics.revenue import get_mrr_changes
from sessionmart.clock import Clock
from sessionmart.functions.dates import format_month_index, date_to_month_index
from sessionmart.functions.numbers import to_amount
from sessionmart.operators.lookup import join_lookup

SERIES_KEYS = ["plan_type", "country_code"]


def forecast_mrr(
    terms_df: DataFrame,
    users_df: DataFrame,
    clock: Clock,
    months: int = 12,
    history_months: int = 12,
    coverage: float = 0.9,
) -> DataFrame:
    """Forecast month-end MRR per subscription plan and user country for `months` months, starting with the current one.

    `terms_df` is the output of `get_paid_terms`. `current_mrr_usd` is the MRR at the end of the previous month.
    `coverage` is the nominal coverage of the prediction interval. Forecasts and bounds are floored at zero.
    """
    current_month = date_to_month_index(clock.today)
    enriched_df = join_lookup(
        terms_df, users_df.select("user_sk", "country_code"), ["user_sk"]
    )
    changes_df = (
        get_mrr_changes(enriched_df, clock)
        .groupBy(*SERIES_KEYS, "month")
        .agg(F.sum("change").alias("change"))
    )
    recent_change_sql = f"CAST(IF(month >= {current_month - history_months}, change, 0) AS decimal(17,2))"
    fitted_df = (
        changes_df.groupBy(*SERIES_KEYS)
        .agg(
            F.expr("sum(change) AS level"),
            F.expr(
                f"least({history_months}, {current_month} - min(month)) AS observed"
            ),
            F.expr(f"double(sum({recent_change_sql})) AS moved"),
            F.expr(
                f"double(sum({recent_change_sql} * {recent_change_sql})) AS squares"
            ),
        )
        .selectExpr(
            "*",
            "moved / observed AS drift",
            # Sample variance is undefined with one month of history, so fall back to the squared change.
            "IF(observed = 1, squares, greatest(squares - moved * drift, 0) / (observed - 1)) AS variance",
        )
        .withColumn("months_ahead", F.expr(f"explode(sequence(1, {months}))"))
    )
    forecast = F.expr("level + drift * months_ahead")
    std_error = F.expr("sqrt(variance * months_ahead * (1 + months_ahead / observed))")
    margin = std_error * NormalDist().inv_cdf((1 + coverage) / 2)
    estimates = {
        "forecast_mrr_usd": forecast,
        "lower_mrr_usd": forecast - margin,
        "upper_mrr_usd": forecast + margin,
    }
    return fitted_df.select(
        *SERIES_KEYS,
        format_month_index(F.col("months_ahead") + (current_month - 1)).alias(
            "year_month"
        ),
        "months_ahead",
        to_amount("level").alias("current_mrr_usd"),
        *(
            to_amount(F.greatest(estimate, F.lit(0))).alias(name)
            for name, estimate in estimates.items()
        ),
    )
