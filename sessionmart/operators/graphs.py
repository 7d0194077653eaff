"""Connected components and tree statistics, computed in O(log n) iterations.

Each iteration is materialized to shared scratch storage. This truncates the query plan and limits recomputation after
an executor failure to part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.operators.lookup import join_lookup
from sessionmart.session import write_scratch_table

_ITERATIONS_PER_SEED = 4
# Enough for any depth that fits in 32 bits.
_MAX_DOUBLING_ITERATIONS = 32


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(node, component)` rows for undirected edges `(a, b)`, labeling each component by a representative node.

    The representative itself has no row, so treat a missing node as its own component.

    Each iteration contracts every node into the lowest-hashed node among itself and its neighbors. An iteration with a
    new seed removes a constant fraction of the nodes for any topology, including long chains (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Reusing a seed for a few iterations also collapses
    high-degree nodes quickly.
    """
    mappings = []
    graph_df = write_scratch_table(_deduplicate_edges(edges_df), "links")
    while not graph_df.isEmpty():
        mappings.append(
            write_scratch_table(
                _select_representatives(
                    graph_df, seed=len(mappings) // _ITERATIONS_PER_SEED
                ),
                "leaders",
            )
        )
        for endpoint in ("a", "b"):
            representatives_df = mappings[-1].withColumnRenamed("node", endpoint)
            graph_df = (
                join_lookup(graph_df, representatives_df, [endpoint])
                .withColumn(endpoint, F.col("component"))
                .drop("component")
            )
        graph_df = write_scratch_table(_deduplicate_edges(graph_df), "links")

    labels_df = mappings.pop() if mappings else graph_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        final_labels_df = labels_df.selectExpr(
            "node AS component", "component AS final"
        )
        labels_df = join_lookup(mapping_df, final_labels_df, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df.filter("node != component")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("id"))
        for name in ("a", "b")
    ]
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def describe_forest(parents_df: DataFrame) -> DataFrame:
    """Return each node's `root`, `depth` and number of `descendants`, given `(node, parent)` rows that form a forest.

    The input must have one row per node, with a null parent for roots.

    Uses pointer doubling. After k iterations, `top` is the ancestor 2^k levels up, or the root if that is closer, and
    `size` counts the subtree's nodes fewer than 2^k levels down. Ancestor lists are never materialized.
    """
    state_df = parents_df.selectExpr(
        "node",
        "coalesce(parent, node) AS top",
        "IF(parent IS NULL, 0L, 1L) AS depth",
        "1L AS size",
    )
    for iteration in range(_MAX_DOUBLING_ITERATIONS):
        state_df = write_scratch_table(state_df, "forest")
        active_df = state_df.filter(F.col("depth") == 2**iteration)
        if active_df.isEmpty():
            return state_df.selectExpr(
                "node", "top AS root", "int(depth) AS depth", "size - 1 AS descendants"
            )
        ancestors_df = state_df.selectExpr(
            "node AS top", "top AS next_top", "depth AS further"
        )
        advanced_df = join_lookup(active_df, ancestors_df, ["top"]).selectExpr(
            "node", "next_top AS top", "depth + further AS depth", "size"
        )
        size_increments_df = active_df.groupBy(F.col("top").alias("node")).agg(
            F.sum("size").alias("gain")
        )
        state_df = (
            state_df.filter(F.col("depth") < 2**iteration)
            .unionByName(advanced_df)
            .join(size_increments_df, "node", "left")
            .selectExpr("node", "top", "depth", "size + coalesce(gain, 0) AS size")
        )
    raise ValueError("The parent links contain a loop.")
