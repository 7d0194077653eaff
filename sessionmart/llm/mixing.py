"""Mixes sources to target weights, capping the number of epochs for each source.

Only a narrow projection of row sizes is shuffled. The resulting sampling plan has one row per source and is applied
without shuffling the documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName, as_column, unique_column_name
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.running import with_preceding_aggregate
from sessionmart.session import write_scratch_table

MAX_EPOCHS = 3

# Running totals are computed over coarse and fine slices, keyed by this many leading bits of the 64-bit row hash.
_SLICE_BITS = (8, 18)
# Tier 0 holds rows too large for a source's fractional epoch. The size bound shrinks by this ratio for each later tier.
_TIERS, _TIER_RATIO = 5, 4.0


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return `(source, weight)` rows, assigning weights round-robin to sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    return sources.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[source_index % len(weights)],
    )


def with_targets(
    sources: DataFrame, max_epochs: int = MAX_EPOCHS, share: float = 1.0
) -> DataFrame:
    """Add `target` to materialized rows with `source_size` and `weight`, using capped water-filling.

    A budget of `share` times the total size is allocated by weight. Each source is capped at `max_epochs` times its
    size, and the excess is redistributed until none is over its cap. If all are capped, the excess is left unallocated.
    """
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (share * total_size - capped_size) / uncapped_weight)
            <= level
        ):
            return sources.withColumn("target", F.least(capacity, level * weight))
        level = next_level


def with_repetitions(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    max_epochs: int = MAX_EPOCHS,
    share: float = 1.0,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add `copies`, the number of times each row appears in the mix, and its source's `source_size` and `target`.

    Each row gets one copy per full epoch that fits its source's target. The fractional epoch is sampled in seeded hash
    order, stratified by row size. Long rows are sampled first so that short rows can correct the rounding error. The
    result is within half a row of the target, and that row is usually a short one.

    `weights` has `(source, weight)` rows. Null is treated as a regular source. Sources with no positive weight or zero
    total size get no copies. Null or negative sizes count as 0. Rows with the same source, size and key (including
    null) are sampled together. The result does not depend on partitioning or row order.
    """
    plan_col = unique_column_name(docs, "plan")
    df = _with_sampling_plan(
        docs, plan_col, weights, size, max_epochs, share, seed, key_col, source_col
    )
    return df.withColumns(
        {name: F.col(plan_col)[name] for name in ("source_size", "target", "copies")}
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    max_epochs: int = MAX_EPOCHS,
    share: float = 1.0,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed dataset, with each row unchanged and repeated as many times as `with_repetitions` specifies."""
    plan_col = unique_column_name(docs, "plan")
    df = _with_sampling_plan(
        docs, plan_col, weights, size, max_epochs, share, seed, key_col, source_col
    )
    return df.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def _with_sampling_plan(
    docs: DataFrame,
    plan_col: str,
    weights: DataFrame,
    size: ColumnOrName,
    max_epochs: int,
    share: float,
    seed: int,
    key_col: str,
    source_col: str,
) -> DataFrame:
    """Add a struct column `plan_col` that includes `source_size`, `target` and `copies`."""
    row_hash = F.xxhash64(F.lit(seed), key_col)
    size = F.greatest(as_column(size), F.lit(0))
    sizes = write_scratch_table(
        docs.select(
            _null_safe_source_key(source_col),
            row_hash.alias("draw"),
            size.alias("size"),
        ),
        "sizes",
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_null_safe_source_key("source")).agg(
                F.sum("weight").alias("weight")
            ),
            "origin",
            "left",
        )
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = (
        with_targets(write_scratch_table(sources, "sources"), max_epochs, share)
        .withColumn(
            "epochs", F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )
    plans = _with_sampling_cutoffs(targets, sizes).select(F.struct("*").alias(plan_col))

    plan = F.col(plan_col)
    copies = plan["epochs"] + F.when(
        row_hash <= plan["last_draws"][_size_tier(size, plan["rest"])], 1
    ).otherwise(0)
    return docs.join(
        plans, _null_safe_source_key(source_col) == plan["origin"]
    ).withColumn(plan_col, plan.withField("copies", copies))


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).alias("source")).alias("origin")


def _size_tier(size: ColumnOrName, remainder: ColumnOrName) -> Column:
    """Return a row's tier from its size relative to the target's `remainder`. The last tier has no lower bound."""
    raw_tier = F.floor(F.log(_TIER_RATIO, F.try_divide(remainder, size))) + 1
    return F.greatest(F.least(raw_tier, F.lit(_TIERS - 1)), F.lit(0)).cast("int")


def _with_sampling_cutoffs(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Materialize `targets` with `last_draws`, the inclusive hash cutoff per tier for sampling the fractional epoch."""
    sizes_by_hash = (
        join_lookup(sizes, targets.select("origin", "rest"), ["origin"])
        .groupBy("origin", _size_tier("size", "rest").alias("tier"), "draw")
        .agg(F.sum("size").alias("size"))
    )
    slices = [F.shiftright("draw", 64 - bits) for bits in _SLICE_BITS]
    running_totals = with_preceding_aggregate(
        sizes_by_hash,
        "before",
        F.sum,
        "size",
        keys=["origin", "tier"],
        order=["draw"],
        slices=slices,
    )
    running_totals = write_scratch_table(running_totals, "draws")
    tier_sizes = F.array(
        *(F.expr(f"sum(IF(tier = {tier}, size, 0))") for tier in range(_TIERS))
    )
    plans = targets.join(
        running_totals.groupBy("origin").agg(tier_sizes.alias("tier_sizes")), "origin"
    )
    initial_state = [
        "rest AS missing",
        "source_size AS unseen",
        "CAST(array() AS array<long>) AS last_draws",
    ]
    plans = write_scratch_table(plans.selectExpr("*", *initial_state), "mix")
    for tier in range(_TIERS):
        cutoffs = (
            join_lookup(running_totals.filter(F.col("tier") == tier), plans, ["origin"])
            .filter(
                f"coalesce(before, 0) + size / 2 < missing * try_divide(tier_sizes[{tier}], unseen)"
            )
            .groupBy("origin")
            .agg(F.max("draw").alias("last_draw"), F.sum("size").alias("drawn"))
        )
        updates = {
            "missing": F.expr("missing - coalesce(drawn, 0)"),
            "unseen": F.expr(f"unseen - tier_sizes[{tier}]"),
            "last_draws": F.array_append("last_draws", F.col("last_draw")),
        }
        plans = write_scratch_table(
            plans.join(cutoffs, "origin", "left")
            .withColumns(updates)
            .select(plans.columns),
            "mix",
        )
    return plans
