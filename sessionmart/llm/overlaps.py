"""Exact Jaccard verification within candidate groups (stars), counting links without materializing the pairs.

Each set is assigned to one block of bounded size, and sets in the same star usually share a block. A tile is a pair of
blocks. Each set is replicated to the tiles that pair its block with the blocks of its stars' other members, and one
task compares the two sides of a tile. Any two sets are compared in at most one tile, so links are never double-counted,
however many stars the sets share.

A large group of near-duplicates would still need a quadratic number of tiles. By the triangle inequality, sets within
half the maximum distance of a common centre are guaranteed to be linked to one another, so comparisons within this
core are skipped. When link counts are not needed, the core's radius doubles: it includes every set linked to the
member nearest the centre.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.arrays import bind
from sessionmart.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    map_texts,
    offsets_to_segment_ids,
    find_run_starts,
)
from sessionmart.llm.chosen_path import merge_groups
from sessionmart.llm.words import mix64, build_shingle_sets
from sessionmart.operators.graphs import connected_components
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.sieve import split_by_bloom_filter
from sessionmart.session import write_scratch_table

# A set uses one unit of block capacity per this many shingles, with a minimum of one.
_SHINGLES_PER_SLOT = 1000
_COLUMNS_PER_BATCH = 2048


def find_exact_components(
    members: DataFrame,
    stars: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    block_size: int,
    counted: bool,
) -> DataFrame:
    """Return `(set_id, component, linked_copies)`: each set's component and the total copies of its linked sets.

    `members` must be materialized, with `(set_id, leader, copies, size, row)` for each set in `stars`. `leader` is the
    lowest head among the set's stars, and `row` is the join key into `texts`. Sets with no links may be omitted.
    If `counted` is false, `linked_copies` is dropped; the components are the same.
    """
    core_sets = _find_core_sets(
        members, texts, threshold, shingle_words, block_size, counted
    )
    block_assignments = write_scratch_table(
        _assign_slots(members, core_sets, block_size), "blocks"
    )
    tile_links = (
        _replicate_to_tiles(block_assignments, stars, texts)
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold, shingle_words),
            "set_id long, root long, linked_copies long",
        )
    )
    core_links = block_assignments.filter("is_core").selectExpr(
        "set_id", "first AS root", "group_copies - copies AS linked_copies"
    )
    all_links = write_scratch_table(tile_links.unionByName(core_links), "findings")

    # Most components fit in one tile; only sets assigned multiple roots produce edges that still need merging.
    totals = all_links.groupBy("set_id").agg(
        F.min("root").alias("node"), F.sum("linked_copies").alias("linked_copies")
    )
    root_edges = all_links.join(totals.select("set_id", "node"), "set_id").selectExpr(
        "root AS a", "node AS b"
    )
    components = join_lookup(
        totals, connected_components(root_edges), ["node"]
    ).selectExpr("set_id", "coalesce(component, node) AS component", "linked_copies")
    return components if counted else components.drop("linked_copies")


def _slots_required() -> Column:
    return F.greatest(F.col("size") / _SHINGLES_PER_SLOT, F.lit(1.0))


def _with_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    df = write_scratch_table(df, "wanted")
    candidate_texts, _ = split_by_bloom_filter(texts, df, ["row"])
    return candidate_texts.dropDuplicates(["row"]).join(df, "row")


def _assign_slots(
    members: DataFrame, core_sets: DataFrame, block_size: int
) -> DataFrame:
    """Assign each set a `group` (its leader's core or non-core sets) and a `slot` (its block index in that group)."""
    grouped_members = (
        members.join(core_sets.withColumn("is_core", F.lit(True)), "set_id", "left")
        .fillna({"is_core": False})
        .withColumn("group", F.expr("2 * leader + int(is_core)"))
    )
    group_stats = grouped_members.groupBy("group").agg(
        F.ceil(F.sum(_slots_required()) / block_size).alias("blocks"),
        F.min("set_id").alias("first"),
        F.sum("copies").alias("group_copies"),
    )
    return join_lookup(grouped_members, group_stats, ["group"]).withColumn(
        "slot", F.pmod(F.xxhash64("set_id"), "blocks")
    )


def _find_core_sets(
    members: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    block_size: int,
    counted: bool,
) -> DataFrame:
    """Return the ids of sets near their group's centre (the shingles in at least two of three random members)."""

    def build_shingle_arrays(chunk: pa.Array) -> tuple:
        shingle_sets = build_shingle_sets(chunk, shingle_words)
        return (
            to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
            ),
        )

    large_groups = (
        members.groupBy("leader")
        .agg(F.sum(_slots_required()).alias("places"))
        .filter(F.col("places") > block_size)
    )
    shingle_cols = map_texts(
        members.sparkSession,
        "text",
        build_shingle_arrays,
        {"shingles": pa.list_(pa.int64())},
    )
    large_group_sets = _with_text(
        join_lookup(members, large_groups, ["leader"], "left_semi"), texts
    )
    large_group_sets = write_scratch_table(
        large_group_sets.withColumns(shingle_cols).drop("text"), "crowded"
    )
    a, b, c = (
        F.min_by("shingles", F.xxhash64("set_id", F.lit(seed))) for seed in range(3)
    )
    centre = F.array_union(
        F.array_intersect(a, F.array_union(b, c)), F.array_intersect(b, c)
    )
    scored_sets = _with_similarity(
        large_group_sets, large_group_sets.groupBy("leader").agg(centre.alias("centre"))
    )
    if counted:
        return scored_sets.filter(F.col("similarity") > (1 + threshold) / 2).select(
            "set_id"
        )
    nearest_members = scored_sets.groupBy("leader").agg(
        F.max_by("shingles", F.struct("similarity", "set_id")).alias("centre")
    )
    return (
        _with_similarity(large_group_sets, nearest_members)
        .filter(F.col("similarity") >= threshold)
        .select("set_id")
    )


def _with_similarity(shingle_sets: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the Jaccard `similarity` of each set's `shingles` to the `centre` of its leader."""
    intersection_size = F.size(F.array_intersect("shingles", "centre"))
    similarity = bind(
        intersection_size,
        lambda overlap: overlap / (F.col("size") + F.size("centre") - overlap),
    )
    return join_lookup(shingle_sets, centres, ["leader"]).withColumn(
        "similarity", similarity
    )


def _replicate_to_tiles(
    block_assignments: DataFrame, stars: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one row per set and tile. `side` is -1 for the first block, 1 for the second, or 0 if they are the same."""
    star_members = stars.join(block_assignments, "set_id")
    star_groups = star_members.selectExpr(
        "head", "group AS other_group", "blocks AS other_blocks"
    ).distinct()
    set_group_pairs = (
        star_members.join(star_groups, "head")
        .filter("group != other_group OR NOT is_core")
        .select(
            "set_id", "row", "copies", "group", "slot", "other_group", "other_blocks"
        )
        .distinct()
    )
    own_block = F.array("group", "slot")
    other_block = F.array("other_group", "other_slot")
    return (
        _with_text(set_group_pairs, texts)
        .withColumn("other_slot", F.expr("explode(sequence(0, other_blocks - 1))"))
        .select(
            F.concat(
                F.least(own_block, other_block), F.greatest(own_block, other_block)
            ).alias("tile"),
            F.when(own_block < other_block, -1)
            .when(own_block > other_block, 1)
            .otherwise(0)
            .alias("side"),
            "set_id",
            "copies",
            "text",
        )
    )


def _compare_tile(tile: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    tile = tile.sort_by("set_id")
    ids, sides, copies = (
        tile[name].to_numpy() for name in ("set_id", "side", "copies")
    )
    shingle_sets = [
        shingles
        for chunk in iter_chunks(tile["text"].combine_chunks())
        for shingles in build_shingle_sets(chunk, shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)

    overlaps = _intersection_sizes(shingle_sets, left, right)
    is_linked = (
        overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    ) & (left[:, None] != right)
    linked_copies = np.zeros(len(ids), np.int64)
    linked_copies[left], linked_copies[right] = (
        is_linked @ copies[right],
        copies[left] @ is_linked,
    )
    rows, columns = np.nonzero(is_linked)
    roots = merge_groups(np.arange(len(ids)), left[rows], right[columns])
    return pa.table(
        {"set_id": ids, "root": ids[roots], "linked_copies": linked_copies}
    ).filter(linked_copies > 0)


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying membership matrices.

    Shingles that occur in the same sets collapse into one weighted column, so near-duplicates need few columns.
    """
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles)
    set_indices = offsets_to_segment_ids(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    )[order]
    run_starts = find_run_starts(all_shingles[order])
    _, columns, weights = np.unique(
        np.add.reduceat(mix64(set_indices), run_starts),
        return_inverse=True,
        return_counts=True,
    )
    columns = np.repeat(columns, np.diff(run_starts, append=len(set_indices)))

    overlaps = np.zeros((len(left), len(right)))
    for batch_start in range(0, len(weights), _COLUMNS_PER_BATCH):
        batch_weights = weights[batch_start : batch_start + _COLUMNS_PER_BATCH]
        in_batch = (columns >= batch_start) & (
            columns < batch_start + _COLUMNS_PER_BATCH
        )
        membership = np.zeros((len(shingle_sets), len(batch_weights)))
        membership[set_indices[in_batch], columns[in_batch] - batch_start] = 1
        overlaps += (membership[left] * batch_weights) @ membership[right].T
    return overlaps
