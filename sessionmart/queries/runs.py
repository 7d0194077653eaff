"""Full warehouse builds, and replays of past loads that demonstrate each type of incremental run.

A replay runs a job on bronze as of an earlier date, reruns it on all bronze data, and reports the outcome.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.clock import REPORTING_CLOCK, Clock
from sessionmart.functions.dates import timestamp_literal
from sessionmart.models.silver import stg_participants
from sessionmart.operators.merge import with_change_type, with_existence_flags
from sessionmart.plans import builds
from sessionmart.plans.history import snapshot_users
from sessionmart.plans.lineage import GOLD, SILVER, VIEWS, with_upstream
from sessionmart.plans.upkeep import compact_and_vacuum
from sessionmart.plans.warehouse import Warehouse
from sessionmart.session import materialize
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.feeds import PARTICIPANTS

NEW_YEAR = date(2026, 1, 1)
LAST_MONTH = date(2026, 6, 1)
EARLIER_RUNS = (NEW_YEAR, LAST_MONTH)

_DIM_USER_AND_INPUTS = with_upstream(["dim_user"])


def warehouse_build(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Build all tables, publish the views and run all checks. Return one summary row per relation."""
    return builds.build(
        Warehouse(spark, location), Bronze(spark, source), clock
    ).summary()


def warehouse_gated_build(
    spark: SparkSession,
    source: str,
    clock: Clock = REPORTING_CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Build as a release gate, skipping everything downstream of a failed check. Return one row per relation."""
    return builds.gated_build(
        Warehouse(spark, location), Bronze(spark, source), clock
    ).rows


def warehouse_incremental_run(
    spark: SparkSession,
    source: str,
    earlier_runs: Sequence[date] = EARLIER_RUNS,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Replay incremental runs, which never delete, and return each relation's row count and control total per run."""
    warehouse = Warehouse(spark)
    run_metrics = [
        builds.build_inventory(spark, warehouse.run(bronze, run_clock)).selectExpr(
            f"{run_no} AS run_no", "table_name", "row_count", "control_total"
        )
        for run_no, (bronze, run_clock) in enumerate(
            _iter_run_inputs(Bronze(spark, source), earlier_runs, clock), start=1
        )
    ]
    return reduce(DataFrame.union, run_metrics)


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    earlier_runs: Sequence[date] = EARLIER_RUNS,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Replay refreshes that retract recordings, and return the resulting user engagement KPIs.

    The last refresh is interrupted after silver, and a new one recovers using only the persisted state.
    """
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, source)
    for run_date in earlier_runs:
        warehouse.run(bronze.before(run_date), Clock.on(run_date), retract=True)
    warehouse.run(bronze, clock, SILVER, retract=True)
    return builds.build(
        Warehouse(spark, warehouse.root), bronze, clock, retract=True
    ).relations["kpi_user_engagement"]


def warehouse_upkeep(
    spark: SparkSession,
    source: str,
    earlier_runs: Sequence[date] = (date(2026, 5, 1), LAST_MONTH),
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Replay earlier refreshes, compact and vacuum, then refresh again. Return per-relation metrics for each stage."""
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, source)

    def get_stage_metrics(stage: str) -> DataFrame:
        relations = warehouse.relations(clock)
        relations.update({name: spark.table(name) for name in VIEWS})
        inventory_df = builds.build_inventory(spark, relations)
        return inventory_df.select(
            F.lit(stage).alias("stage"), "table_name", "row_count", "control_total"
        )

    for run_date in earlier_runs:
        warehouse.run(bronze.before(run_date), Clock.on(run_date), retract=True)
    before_df = get_stage_metrics("before")
    compact_and_vacuum(warehouse)
    after_df = get_stage_metrics("after")
    warehouse.run(bronze, clock, retract=True)
    return before_df.union(after_df).union(get_stage_metrics("refreshed"))


def silver_layer_run(
    spark: SparkSession,
    source: str,
    earlier_run: date = LAST_MONTH,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Run only the silver layer on top of an earlier run, and return change counts for each of the five merges."""
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, source)
    warehouse.run(bronze.before(earlier_run), Clock.on(earlier_run), SILVER)
    previous_versions = warehouse.versions(*SILVER)
    warehouse.run(bronze, clock, SILVER)
    return reduce(
        DataFrame.union,
        (
            warehouse.silver(name).merge_report(previous_versions[name])
            for name in SILVER
        ),
    )


def gold_layer_run(
    spark: SparkSession,
    source: str,
    gold_day: date = date(2026, 7, 15),
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Run only the gold layer on a later date from the stored silver tables. Return one row per gold relation."""
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, source)
    warehouse.run(bronze, clock, set(with_upstream(GOLD)) - set(GOLD))
    return builds.build_inventory(
        spark, warehouse.run(bronze, Clock.on(gold_day), GOLD), GOLD
    ).drop("layer")


def user_dimension_rebuild(
    spark: SparkSession,
    source: str,
    earlier_run: date = NEW_YEAR,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Rebuild an existing `dim_user` in place, and report whether the overwrite changed each user."""
    output_columns = [
        "user_sk",
        "email",
        "plan_type",
        "plan_status",
        "plan_tier",
        "country_code",
        "current_mrr_usd",
    ]
    warehouse = Warehouse(spark)
    before_df, after_df = (
        warehouse.run(bronze, run_clock, _DIM_USER_AND_INPUTS)["dim_user"].select(
            *output_columns
        )
        for bronze, run_clock in _iter_run_inputs(
            Bronze(spark, source), [earlier_run], clock
        )
    )
    return with_change_type(after_df, before_df, "user_sk")


def user_snapshots(
    spark: SparkSession,
    source: str,
    earlier_runs: Sequence[date] = EARLIER_RUNS,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Snapshot users after each run and return the resulting SCD Type 2 history."""
    warehouse = Warehouse(spark)
    for bronze, run_clock in _iter_run_inputs(
        Bronze(spark, source), earlier_runs, clock
    ):
        warehouse.run(bronze, run_clock, ["stg_users"])
        history_df = snapshot_users(warehouse)
    return history_df


def participant_merge(
    spark: SparkSession,
    source: str,
    batch_from: date = NEW_YEAR,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Upsert participants loaded on or after `batch_from` into a table of earlier ones, and report each outcome."""
    bronze = Bronze(spark, source)
    bridge = Warehouse(spark).table("participant_bridge")
    bridge.merge(
        stg_participants(bronze.before(batch_from).read(PARTICIPANTS), clock),
        ["participant_sk"],
    )
    before_df = bridge.read()
    raw_batch_df = bronze.read(PARTICIPANTS).filter(
        F.col("_loaded_at") >= timestamp_literal(batch_from)
    )
    batch_df = materialize(stg_participants(raw_batch_df, clock))
    bridge.merge(batch_df, ["participant_sk"])
    return (
        with_existence_flags(
            bridge.read(), "participant_sk", was_stored=before_df, was_merged=batch_df
        )
        .withColumn(
            "outcome",
            F.expr("IF(was_merged, IF(was_stored, 'replaced', 'inserted'), 'kept')"),
        )
        .drop("was_stored", "was_merged", "silver_loaded_at")
    )


def fact_incremental_merge(
    spark: SparkSession,
    source: str,
    earlier_run: date = NEW_YEAR,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Merge into the fact table from an earlier run. Rows that a full rebuild would drop are marked `stale`."""
    warehouse = Warehouse(spark)
    before_df, after_df = (
        warehouse.run(bronze, run_clock, with_upstream(["fact_recording"]))[
            "fact_recording"
        ]
        for bronze, run_clock in _iter_run_inputs(
            Bronze(spark, source), [earlier_run], clock
        )
    )
    stale_df = warehouse.silver("stg_recordings").stale_rows()
    return (
        with_existence_flags(
            after_df, "recording_sk", was_stored=before_df, is_stale=stale_df
        )
        .withColumn(
            "outcome",
            F.expr("IF(is_stale, 'stale', IF(was_stored, 'matched', 'inserted'))"),
        )
        .drop("was_stored", "is_stale", "silver_loaded_at", "gold_loaded_at")
    )


def subscription_expiry(
    spark: SparkSession,
    source: str,
    later_day: date = date(2026, 8, 1),
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Rerun on a later date with no new input to show how expiry affects each user's active subscriptions and MRR."""
    warehouse = Warehouse(spark)
    bronze = Bronze(spark, source)

    def build_subscription_metrics(run_clock: Clock, suffix: str) -> DataFrame:
        tables = warehouse.run(bronze, run_clock, _DIM_USER_AND_INPUTS)
        active_counts_df = (
            tables["stg_subscriptions"].filter("is_active").groupBy("user_sk").count()
        )
        return (
            tables["dim_user"]
            .join(active_counts_df, "user_sk", "left")
            .selectExpr(
                "user_sk",
                f"coalesce(count, 0) AS active_{suffix}",
                f"current_mrr_usd AS mrr_{suffix}",
            )
        )

    comparison_df = build_subscription_metrics(clock, "before").join(
        build_subscription_metrics(Clock.on(later_day), "after"), "user_sk"
    )
    return comparison_df.select(
        "user_sk", "active_before", "active_after", "mrr_before", "mrr_after"
    )


def _iter_run_inputs(
    bronze: Bronze, earlier_runs: Sequence[date], clock: Clock
) -> Iterator[tuple[Bronze, Clock]]:
    """Yield the bronze source and clock for each earlier run, then for the current run."""
    for run_date in earlier_runs:
        yield bronze.before(run_date), Clock.on(run_date)
    yield bronze, clock
