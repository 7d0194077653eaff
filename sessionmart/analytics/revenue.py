"""Revenue analytics: monthly recurring revenue (MRR), retention, plan transitions and win-back candidates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.clock import Clock
from sessionmart.functions.dates import (
    date_literal,
    format_month_index,
    month_index,
    date_to_month_index,
    year_month,
)
from sessionmart.functions.numbers import (
    to_amount,
    null_to_zero,
    rounded_ratio,
    sum_amount,
)
from sessionmart.models.rules import PLAN_TIERS
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.ranking import with_ranks
from sessionmart.session import materialize

# Classify a user's MRR change, from `before` to `after`, into the MRR bridge categories.
_MRR_MOVEMENT_EXPRS = {
    "new_mrr": "IF(before = 0, after, 0)",
    "expansion_mrr": "IF(before > 0 AND after > before, after - before, 0)",
    "contraction_mrr": "IF(after > 0 AND after < before, before - after, 0)",
    "churned_mrr": "IF(after = 0, before, 0)",
}


def get_paid_terms(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Return known users' subscriptions that have a positive price and a start date.

    Each contributes `mrr_usd` from `start_date` (inclusive) to `stop_date` (exclusive, null if open-ended). If the end
    date is unparseable or precedes the start date, the term has zero length.
    """
    terms = subscriptions.filter(
        "mrr_usd_normalised > 0 AND start_date IS NOT NULL"
    ).selectExpr(
        "user_sk",
        "plan_type",
        "billing_cycle",
        "mrr_usd_normalised AS mrr_usd",
        "start_date",
        "IF(end_date IS NULL AND is_active, NULL, greatest(date_add(end_date, 1), start_date)) AS stop_date",
    )
    return join_lookup(terms, users.select("user_sk"), ["user_sk"], "left_semi")


def is_active_on(day: date) -> Column:
    """Return whether a term from `get_paid_terms` is active on `day`."""
    return (F.col("start_date") <= date_literal(day)) & F.coalesce(
        F.col("stop_date") > date_literal(day), F.lit(True)
    )


def get_mrr_changes(terms: DataFrame, clock: Clock) -> DataFrame:
    """Expand each term into an MRR delta (`change`) for its start and stop `month`, up to last month.

    A cumulative sum of the deltas gives month-end MRR, using at most two rows per term regardless of its length.
    """
    start_delta = F.struct(
        month_index("start_date").alias("month"), F.col("mrr_usd").alias("change")
    )
    stop_delta = F.struct(
        month_index("stop_date").alias("month"), F.negative("mrr_usd").alias("change")
    )
    return terms.select("*", F.inline(F.array(start_delta, stop_delta))).filter(
        F.col("month") < date_to_month_index(clock.today)
    )


def compute_mrr_movements(terms: DataFrame, clock: Clock) -> DataFrame:
    """Compute the bridge from opening to closing MRR for every completed month, including months with no changes."""
    # Both windows have at most one row per calendar month in each partition.
    monthly_user_mrr = (
        get_mrr_changes(terms, clock)
        .groupBy("user_sk", "month")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "after",
            F.sum("change").over(Window.partitionBy("user_sk").orderBy("month")),
        )
        .withColumn("before", F.expr("after - change"))
    )
    month_window = Window.orderBy("month")
    months_with_changes = (
        monthly_user_mrr.groupBy("month")
        .agg(
            *(
                F.expr(f"sum({movement_expr}) AS {name}")
                for name, movement_expr in _MRR_MOVEMENT_EXPRS.items()
            ),
            F.expr("count_if(before > 0 AND after = 0) AS churned_users"),
            F.expr("count_if(after > 0) - count_if(before > 0) AS gained_users"),
            F.expr("sum(change) AS change"),
        )
        .withColumns(
            {
                "closing_mrr": F.sum("change").over(month_window),
                "paying_users": F.sum("gained_users").over(month_window),
                "next_month": F.lead("month", 1, date_to_month_index(clock.today)).over(
                    month_window
                ),
            }
        )
    )
    all_months = months_with_changes.withColumn(
        "shown", F.expr("explode(sequence(month, next_month - 1))")
    )

    def get_movement(name: str) -> Column:
        """Return the named movement, or zero for gap-filled months, which only carry balances forward."""
        return null_to_zero(F.expr(f"IF(shown = month, {name}, NULL)"))

    return all_months.select(
        format_month_index("shown").alias("year_month"),
        to_amount(F.col("closing_mrr") - get_movement("change")).alias("opening_mrr"),
        *(to_amount(get_movement(name)).alias(name) for name in _MRR_MOVEMENT_EXPRS),
        to_amount("closing_mrr").alias("closing_mrr"),
        "paying_users",
        get_movement("churned_users").alias("churned_users"),
    )


def revenue_retention(terms: DataFrame, clock: Clock, days: int = 365) -> DataFrame:
    """Compute revenue retention for users who were paying `days` days ago, by their highest-MRR plan at that time.

    Net retention includes expansion and can exceed 1; gross retention caps each user at their starting MRR.
    """
    active_at_start = is_active_on(clock.today - timedelta(days=days))
    user_mrr = (
        terms.groupBy("user_sk", "plan_type")
        .agg(
            F.sum(F.when(active_at_start, F.col("mrr_usd"))).alias("before"),
            F.sum(
                F.when(is_active_on(clock.today), F.col("mrr_usd")).otherwise(0)
            ).alias("after"),
        )
        .groupBy("user_sk")
        .agg(
            F.expr("max(struct(before, plan_type)).plan_type AS plan_type"),
            F.expr("CAST(sum(before) AS decimal(20,2)) AS before"),
            F.expr("CAST(sum(after) AS decimal(20,2)) AS after"),
        )
        .filter("before IS NOT NULL")
    )
    plan_totals = user_mrr.groupBy("plan_type").agg(
        F.expr("count(*) AS starting_users"),
        F.expr("count_if(after > 0) AS retained_users"),
        F.expr("sum(before) AS starting"),
        F.expr("sum(after) AS net"),
        F.expr("sum(least(before, after)) AS gross"),
    )

    def compute_retention_rate(retained_col: str) -> Column:
        amounts_in_cents = (
            F.expr(f"bigint({name} * 100)") for name in (retained_col, "starting")
        )
        return rounded_ratio(*amounts_in_cents, places=4).alias(
            f"{retained_col}_retention"
        )

    return plan_totals.select(
        "plan_type",
        "starting_users",
        "retained_users",
        to_amount("starting").alias("starting_mrr_usd"),
        to_amount("net").alias("current_mrr_usd"),
        compute_retention_rate("net"),
        compute_retention_rate("gross"),
    )


def plan_transitions(history: DataFrame) -> DataFrame:
    """Count monthly plan changes in the output of `build_plan_history`, classified as upgrade, downgrade or unranked."""
    plan_order = F.lit(["free", *reversed(PLAN_TIERS)])
    from_rank, to_rank = (
        F.nullifzero(F.array_position(plan_order, F.col(name)))
        for name in ("from_plan", "to_plan")
    )
    direction = (
        F.when(to_rank > from_rank, "upgrade")
        .when(to_rank < from_rank, "downgrade")
        .otherwise("unranked")
    )
    return (
        history.filter("previous_plan_type != plan_type")
        .withColumnsRenamed({"previous_plan_type": "from_plan", "plan_type": "to_plan"})
        .groupBy(
            year_month("valid_from").alias("year_month"),
            "from_plan",
            "to_plan",
            direction.alias("direction"),
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("user_sk").alias("users"))
    )


def winback_candidates(churned_users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Find users in `kpi_churned_users` with lost MRR and no active subscription, ranked by lost MRR per country."""
    candidates = (
        churned_users.filter("lost_mrr_usd > 0")
        .groupBy("user_sk", "email", "country_code", "lifetime_sessions")
        .agg(
            F.count("*").alias("cancelled_subscriptions"),
            sum_amount("lost_mrr_usd").alias("lost_mrr_usd"),
            F.max("churn_date").alias("last_churn_date"),
            F.expr(
                "min(struct(days_since_churn, cancellation_reason)).cancellation_reason AS last_reason"
            ),
        )
        .join(
            subscriptions.filter("is_active").select("user_sk").distinct(),
            "user_sk",
            "left_anti",
        )
    )
    return with_ranks(
        materialize(candidates),
        {"country_rank": "lost_mrr_usd"},
        within=["country_code"],
    )
