"""Candidate generation for set similarity, using the Chosen Path join of Christiani, Pagh and Sivertsen (2018).

Each run starts with all sets in one bucket. A bucket is split by sampling sketch positions and grouping its sets by the
token at each, so two sets stay together as long as they share the sampled tokens. Small buckets are searched by brute
force. A dense bucket of near-duplicates would never shrink, so it is emitted as one cluster instead of being split.

Buckets are split by shuffles until they fit in one task, which continues the recursion in memory. Each phase derives
its number of runs from the depth it reached, so a few deep buckets do not force extra runs over the whole corpus.

Pairs are never materialized. The output is star clusters, each identified by a `head`, that contain the similar pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    prepare_workers,
    find_run_starts,
)
from sessionmart.llm.words import SKETCH_SIZE
from sessionmart.operators.lookup import join_lookup
from sessionmart.session import write_scratch_table

# A bucket is dense if its members' mean similarity to the first member is at least this fraction of the threshold.
_DENSE_BUCKET_SLACK = 0.9
_NUM_PIVOTS = 4
# A dense bucket's radius is its members' mean Hamming distance from the first member, plus this margin.
_DENSE_BUCKET_MARGIN = 8
# Each task repeats its local search until a pair at the threshold is found with this probability.
_TASK_RECALL = 0.9


@dataclass(frozen=True)
class ChosenPath:
    """Similarity search that finds a pair at `threshold` with probability `recall`, and more similar pairs more often.

    `task_limit` is the maximum bucket size for one task. Buckets of up to `brute_force_limit` sets are not split.
    """

    threshold: float = 0.8
    recall: float = 0.999
    task_limit: int = 20_000
    brute_force_limit: int = 250
    seed: int = 0

    def __post_init__(self):
        if not (
            0.3 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.task_limit >= self.brute_force_limit >= 2
        ):
            raise ValueError(
                "Needs a threshold from 0.3 to 1, a recall between 0 and 1, and limits of 2 or more."
            )

    def stars(self, sets: DataFrame) -> DataFrame:
        """Cluster materialized `(set_id, sketch)` rows into a scratch table `(head, set_id)`, heads included."""
        prepare_workers(sets.sparkSession)
        task_dfs, dense_dfs, runs, depth = [], [], 0, 1
        while runs < (needed := self.runs_needed(depth, self.recall, _TASK_RECALL)):
            levels, dense = self._descend(sets, range(runs, needed))
            task_dfs = task_dfs + levels
            dense_dfs = dense_dfs + dense
            runs = needed
            depth = max(depth, len(levels))
        buckets = reduce(DataFrame.unionByName, task_dfs).groupBy("path")
        members = buckets.agg(
            F.sort_array(F.collect_list(F.struct("set_id", "sketch"))).alias("members")
        )
        clusters = members.mapInArrow(
            lambda batches: map(self._search, batches), "head long, set_id long"
        )
        return write_scratch_table(
            reduce(DataFrame.unionByName, dense_dfs, clusters).distinct(), "stars"
        )

    def runs_needed(self, depth: int, recall: float, leaf_recall: float = 1.0) -> int:
        """Return the number of runs needed to reach `recall` when no path is longer than `depth`."""
        match_counts = np.arange(self.least_agreement, SKETCH_SIZE + 1)
        fanout_int, fanout_frac = divmod(1 / self.threshold, 1)
        hit_probs = np.full(len(match_counts), leaf_recall)
        for _ in range(depth):
            child_hit_probs = hit_probs * match_counts / SKETCH_SIZE
            hit_probs = 1 - (1 - child_hit_probs) ** fanout_int * (
                1 - fanout_frac * child_hit_probs
            )
        match_probs = self._agreement_chances()[match_counts]
        if match_probs.sum() <= recall:
            raise ValueError(
                f"A search for a recall of {self.recall} dismisses too many sketches to reach {recall}."
            )
        return next(
            runs
            for runs in count(1)
            if match_probs @ (1 - (1 - hit_probs) ** runs) >= recall
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch positions for a candidate pair. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 10
            )
        )

    def _agreement_chances(self) -> np.ndarray:
        p, n = self.threshold, SKETCH_SIZE
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])

    def _descend(
        self, sets: DataFrame, runs: range
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Split buckets for several runs at once. Return each level's task-sized buckets and dense clusters."""
        roots = sets.withColumn(
            "path",
            F.explode(F.array(*(F.xxhash64(F.lit(self.seed), F.lit(n)) for n in runs))),
        )
        # Most sets are singletons after the first split, so join the sketches back only for the rest.
        level = _drop_singleton_buckets(self._split(roots).drop("sketch")).join(
            sets, "set_id"
        )
        task_dfs, dense_dfs = [], []
        while True:
            level = write_scratch_table(level, "buckets")
            task_dfs.append(level.filter(F.col("count") <= self.task_limit))
            oversized_df = level.filter(F.col("count") > self.task_limit)
            if oversized_df.isEmpty():
                return task_dfs, dense_dfs
            dense_df, remaining_df = self._take_out_crowds(oversized_df)
            dense_dfs.append(dense_df)
            level = _drop_singleton_buckets(self._split(remaining_df))

    def _split(self, buckets: DataFrame) -> DataFrame:
        """Split each bucket on 1 / threshold positions on average, so a similar pair is expected to share one child."""
        fanout = 1 / self.threshold
        uniform = F.pmod(
            F.xxhash64("path", "branch", F.lit("taken")), F.lit(1 << 20)
        ) / (1 << 20)
        position = F.pmod(F.xxhash64("path", "branch"), F.lit(SKETCH_SIZE)).cast("int")
        return (
            buckets.withColumn("branch", F.explode(F.lit(list(range(ceil(fanout))))))
            .filter(F.col("branch") + uniform < fanout)
            .select(
                F.xxhash64("path", "branch", F.col("sketch")[position]).alias("path"),
                "set_id",
                "sketch",
            )
        )

    def _take_out_crowds(self, oversized_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the clusters from dense buckets, and the rows that need further splitting.

        Sets within a dense bucket's radius are not split again. By the triangle inequality their matches are at most
        `max_distance` outside it, so sets in that band join the cluster and also continue, to find their own matches.
        """
        pivots = [
            F.min_by("sketch", F.xxhash64("path", "set_id", F.lit(n)))
            for n in range(_NUM_PIVOTS)
        ]
        summaries = oversized_df.groupBy("path").agg(
            F.min("set_id").alias("head"),
            F.min_by("sketch", "set_id").alias("head_sketch"),
            F.array(*pivots).alias("witnesses"),
        )
        mean_distance = (
            sum(
                _hamming_distance(F.col("witnesses")[n], F.col("head_sketch"))
                for n in range(_NUM_PIVOTS)
            )
            / _NUM_PIVOTS
        )
        dense = summaries.filter(
            1 - mean_distance / SKETCH_SIZE >= _DENSE_BUCKET_SLACK * self.threshold
        )
        dense = dense.select(
            "path",
            "head",
            "head_sketch",
            (mean_distance + _DENSE_BUCKET_MARGIN).alias("radius"),
        )
        df = join_lookup(oversized_df, write_scratch_table(dense, "crowds"), ["path"])
        excess = _hamming_distance(F.col("sketch"), F.col("head_sketch")) - F.col(
            "radius"
        )
        max_distance = SKETCH_SIZE - self.least_agreement
        return df.filter(excess <= max_distance).select("head", "set_id"), df.filter(
            F.isnull("head") | (excess > 0)
        )

    def _search(self, buckets: pa.RecordBatch) -> pa.RecordBatch:
        """Cluster each bucket in a batch into connected components of sets with matching sketches."""
        members = buckets["members"].flatten()
        ids = members.field("set_id").to_numpy()
        sketches = members.field("sketch").flatten().to_numpy().reshape(-1, SKETCH_SIZE)
        offsets = lengths_to_offsets(buckets["members"].value_lengths().to_numpy())
        roots, small_buckets = np.arange(len(ids)), []
        for path, (start, end) in zip(
            buckets["path"].to_pylist(), pairwise(offsets), strict=True
        ):
            for rows, is_dense in self._leaves(sketches, np.arange(start, end), path):
                if is_dense:
                    roots = merge_groups(roots, rows, np.full_like(rows, rows[0]))
                else:
                    small_buckets.append(rows)
        roots = (
            self._brute_force(sketches, small_buckets, roots)
            if small_buckets
            else roots
        )
        has_match = np.bincount(roots)[roots] > 1
        return pa.record_batch(
            {"head": ids[roots[has_match]], "set_id": ids[has_match]}
        )

    def _leaves(
        self, sketches: np.ndarray, bucket: np.ndarray, path: int
    ) -> Iterator[tuple[np.ndarray, bool]]:
        """Continue the recursion in memory, yielding `(rows, is_dense)` for each small or dense bucket."""
        if len(bucket) <= self.brute_force_limit:
            yield bucket, False
            return
        rng = np.random.default_rng(abs(path))
        max_distance = SKETCH_SIZE - self.least_agreement
        runs, max_depth = 0, 0
        while runs < self.runs_needed(max_depth, _TASK_RECALL):
            runs, stack = runs + 1, [(bucket, 0)]
            while stack:
                rows, depth = stack.pop()
                max_depth = max(max_depth, depth)
                if len(rows) <= self.brute_force_limit:
                    yield rows, False
                    continue
                distances = (sketches[rows] != sketches[rows[0]]).sum(axis=1)
                if (
                    1 - distances.mean() / SKETCH_SIZE
                    >= _DENSE_BUCKET_SLACK * self.threshold
                ):
                    excess = distances - (distances.mean() + _DENSE_BUCKET_MARGIN)
                    yield rows[excess <= max_distance], True
                    rows = rows[excess > 0]
                for position in rng.integers(
                    SKETCH_SIZE, size=int(1 / self.threshold + rng.random())
                ):
                    sorted_rows = rows[
                        np.argsort(sketches[rows, position], kind="stable")
                    ]
                    spans = pairwise(
                        [
                            *find_run_starts(sketches[sorted_rows, position]).tolist(),
                            len(sorted_rows),
                        ]
                    )
                    stack += [
                        (sorted_rows[start:end], depth + 1)
                        for start, end in spans
                        if end - start > 1
                    ]

    def _brute_force(
        self, sketches: np.ndarray, buckets: list[np.ndarray], roots: np.ndarray
    ) -> np.ndarray:
        """Compare all pairs of sketches within each bucket, one lag at a time, and merge the clusters that match."""
        rows = np.concatenate(buckets)
        offsets = lengths_to_offsets(list(map(len, buckets)))
        min_matches = self.least_agreement
        ends = offsets[offsets_to_segment_ids(offsets) + 1]
        indices = np.arange(len(rows))
        for lag in range(1, np.diff(offsets).max()):
            indices = indices[indices + lag < ends[indices]]
            pairs = rows[np.array([indices, indices + lag])]
            left, right = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
            is_match = (sketches[left] == sketches[right]).sum(axis=1) >= min_matches
            roots = merge_groups(roots, left[is_match], right[is_match])
        return roots


def merge_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's groups by vectorized union-find. `roots` maps each item to the lowest member of its group."""
    while (roots[left] != roots[right]).any():
        pair_roots = (roots[left], roots[right])
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _drop_singleton_buckets(df: DataFrame) -> DataFrame:
    """Drop single-row buckets and add the bucket size as `count`."""
    return join_lookup(
        df, df.groupBy("path").count().filter("count > 1"), ["path"], "inner"
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return F.size(F.array_remove(F.zip_with(left, right, lambda a, b: a == b), True))
