"""Tests for table operators against brute-force Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionmart.operators import graphs, history, merge, sieve
from sessionmart.operators.latest import latest_per_key
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.ranking import compute_median_bounds, with_ranks
from sessionmart.operators.running import with_earlier_aggregate, with_later_aggregate
from sessionmart.sources.seeds import literal_table
from tests.support import to_multiset, get_final_plan, sum_plan_metric, rows_of

START = datetime(2026, 1, 1)


def random_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Return sorted, distinct timestamps, some within the same hour and some hours apart."""
    return [
        START + timedelta(minutes=minute)
        for minute in sorted(rng.sample(range(0, 3000, 10), count))
    ]


def test_latest_per_key_returns_whole_row_regardless_of_partitioning(spark):
    rows = [
        ("a", 1, "z", "old"),
        ("a", 2, None, "null loses"),
        ("a", 2, "", "b"),
        ("a", 2, "", "a"),
    ]
    rows += [rows[2], ("a", None, "z", "z"), (None, None, None, None)]
    df = literal_table(spark, rows, "id string, at int, x string, y string")
    for num_partitions in (1, 5):
        latest_df = latest_per_key(
            df.repartition(num_partitions), ["id"], ["at"], versions=F.count("*")
        )
        assert rows_of(latest_df) == to_multiset(
            ("a", 2, "", "b", 6), (None, None, None, None, 1)
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_lookup_allows_skew_join_between_aggregations(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    ids_df = session.range(0, 30_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max(F.struct("*")))

    assert "skew=true" not in get_final_plan(
        aggregate_by_key(skewed_df.join(counts_df, "key", how))
    )
    assert "skew=true" in get_final_plan(
        aggregate_by_key(join_lookup(skewed_df, counts_df, ["key"], how))
    )


@pytest.mark.parametrize("words", [4, sieve.SIEVE_WORDS])
def test_bloom_filter_has_no_false_negatives_regardless_of_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(2000)
    keys_df = spark.range(0, 2000, 10)
    candidates, excluded = map(
        rows_of, sieve.split_by_bloom_filter(df, keys_df, ["id"])
    )
    assert candidates >= rows_of(keys_df) and candidates + excluded == rows_of(df)
    assert len(excluded) > 500


@pytest.mark.parametrize(
    ("words", "count", "most_passed"), [(4, 200, 1500), (50, 200, 230), (50, 0, 230)]
)
def test_bloom_filter_sized_by_key_count_has_no_false_negatives(
    spark, monkeypatch, words, count, most_passed
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df, keys_df = (
        spark.range(0, 2000, step).selectExpr("nullif(id, 0) AS id") for step in (1, 10)
    )
    candidates, excluded = map(
        rows_of, sieve.split_by_bloom_filter(df, keys_df, ["id"], count)
    )
    assert candidates >= rows_of(keys_df) and candidates + excluded == rows_of(df)
    assert len(candidates) < most_passed


def test_running_aggregates_carry_across_time_buckets(spark):
    rng = random.Random(1)
    rows = [
        (key, ts, rng.choice([None, -3, 1, 8]))
        for key, count in {"hot": 150, "cold": 1, None: 20}.items()
        for ts in random_timestamps(rng, count)
    ]

    def expected_rows(aggregate, in_window):
        def aggregate_window(key, ts):
            values = [
                value
                for row_key, at, value in rows
                if row_key == key and in_window(at, ts) and value is not None
            ]
            return aggregate(values) if values else None

        return Counter((*row, aggregate_window(*row[:2])) for row in rows)

    df = literal_table(spark, rows, "key string, at timestamp_ntz, value bigint")
    assert rows_of(
        with_earlier_aggregate(df, "x", F.sum, "value", keys=["key"], time="at")
    ) == expected_rows(sum, datetime.__lt__)
    assert rows_of(
        with_later_aggregate(df, "x", F.min, "value", keys=["key"], time="at")
    ) == expected_rows(min, datetime.__gt__)


@pytest.mark.parametrize("microseconds_apart", [1, 10_000])
def test_hot_key_burst_within_one_hour_is_spread_across_partitions(
    spark, microseconds_apart
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timestamp_expr = f"TIMESTAMP_NTZ'{START}' + id * INTERVAL {microseconds_apart} MICROSECONDS AS at"
    burst_df = session.range(300_000).selectExpr(
        "id", "'hot' AS key", timestamp_expr, "1L AS one"
    )
    running_df = with_earlier_aggregate(
        burst_df, "earlier", F.sum, "one", keys=["key"], time="at"
    )
    partition_stats_df = running_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("bool_and(coalesce(earlier, 0) = id)")
    )
    assert all(
        row_count < 100_000 and is_correct
        for _, row_count, is_correct in partition_stats_df.collect()
    )


def test_rank_is_one_plus_count_of_strictly_greater_rows(spark):
    rng = random.Random(2)
    bases = [0, 0, 0, -5, 7, 5000, 10**30, -(10**30)]
    scores = [
        Decimal(f"{rng.choice(bases)}.{rng.randrange(4):02d}") for _ in range(300)
    ]
    rows = [(rng.choice(["a", "b", None]), score) for score in scores]
    df = literal_table(spark, rows, "team string, score decimal(38,2)")
    ranked_df = with_ranks(
        with_ranks(df, {"overall": "score"}), {"in_team": "score"}, within=["team"]
    )
    assert rows_of(ranked_df) == Counter(
        (
            team,
            score,
            1 + sum(s > score for _, s in rows),
            1 + sum(s > score and t == team for t, s in rows),
        )
        for team, score in rows
    )


def test_median_bounds_are_exact(spark):
    rng = random.Random(3)
    pool = [None, -9, 0, 0, 1, 2, 70_000, 70_001, 70_002, 2**62, 2**62 + 1]
    groups = {
        group: rng.choices(pool, k=rng.randint(1, 12)) for group in range(150)
    } | {-1: [None]}
    df = literal_table(
        spark,
        [(group, v) for group, values in groups.items() for v in values],
        "id int, v bigint",
    )
    non_null_values = {
        group: [value for value in values if value is not None]
        for group, values in groups.items()
    }
    assert rows_of(compute_median_bounds(df, ["id"], "v")) == Counter(
        (
            group,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for group, values in non_null_values.items()
        if values
    )


def test_upsert_replaces_whole_rows_and_deletes_nothing(spark):
    target_df = literal_table(spark, [(1, "kept"), (2, "old")], "id int, value string")
    batch_df = literal_table(spark, [(2, None), (3, "new")], "id int, value string")
    assert rows_of(merge.upsert(target_df, batch_df, ["id"])) == to_multiset(
        (1, "kept"), (2, None), (3, "new")
    )


def test_count_differences_respects_duplicates_and_null_positions(spark):
    common_row = ("a", "b", ["x"])
    before = [
        common_row,
        common_row,
        (None, None, None),
        ("a", None, []),
        ("ab", "", []),
        ("c", "c", [None, "x"]),
    ]
    after = [
        common_row,
        (None, None, None),
        (None, "a", []),
        ("a", "b", []),
        ("c", "c", ["x", None]),
    ]
    dfs = (
        spark.createDataFrame(rows, "x string, y string, z array<string>")
        for rows in (before, after)
    )
    assert rows_of(merge.count_differences(*dfs)) == to_multiset((6, 5, 3, 4))


def test_count_differences_does_not_shuffle_text_columns(spark):
    text_exprs = [f"sha2(string(id * 4 + {i}), 512) AS text_{i}" for i in range(4)]
    counts_df = merge.count_differences(
        spark.range(1000).selectExpr(*text_exprs),
        spark.range(10, 1020).selectExpr(*text_exprs),
    )
    assert sum_plan_metric(counts_df, "Exchange", "dataSize") < 2010 * 64
    assert rows_of(counts_df) == to_multiset((1000, 1010, 20, 10))


def test_align_to_schema_adds_drops_and_casts_columns_case_insensitively(spark):
    old_df = literal_table(
        spark, [(1, date(2018, 11, 4), "x")], "ID int, Created date, legacy string"
    )
    aligned_df = merge.align_to_schema(
        old_df, StructType.fromDDL("id bigint, plan string, created timestamp_ntz")
    )
    assert aligned_df.dtypes == [
        ("id", "bigint"),
        ("plan", "string"),
        ("created", "timestamp_ntz"),
    ]
    assert rows_of(aligned_df) == to_multiset((1, None, datetime(2018, 11, 4)))


def test_incremental_filter_with_and_without_lookback(spark):
    hourly_rows = [(hour, START + timedelta(hours=hour)) for hour in range(4)]
    source_df = literal_table(spark, hourly_rows, "n int, at timestamp_ntz")

    def read_incremental(target_df, lookback=None):
        return rows_of(
            merge.filter_incremental_rows(source_df, target_df, "at", lookback),
            "n",
            "past_mark",
        )

    assert read_incremental(source_df.filter("n <= 2")) == to_multiset((3, True))
    assert read_incremental(
        source_df.filter("n <= 2"), timedelta(hours=1)
    ) == to_multiset((1, False), (2, False), (3, True))
    assert read_incremental(source_df.filter("false")) == to_multiset(
        *((hour, True) for hour in range(4))
    )


def test_snapshot_opens_scd2_row_only_for_strictly_later_timestamp(spark):
    def make_snapshot(*rows):
        return history.to_open_scd2_rows(
            literal_table(spark, rows, "id string, plan string, at timestamp_ntz"), "at"
        )

    later = START + timedelta(days=1)
    first_df = make_snapshot(
        *((name, "free", START) for name in ("moved", "tied", "gone")),
        ("undated", "free", None),
    )
    second_df = make_snapshot(
        ("moved", "pro", later),
        ("tied", "pro", START),
        ("undated", "pro", later),
        ("new", "pro", later),
    )
    merged_df = history.apply_snapshot(first_df, second_df, ["id"])
    assert rows_of(merged_df, "id", "plan", "valid_from", "valid_to") == to_multiset(
        ("moved", "free", START, later),
        ("moved", "pro", later, None),
        ("tied", "free", START, None),
        ("undated", "free", None, None),
        ("gone", "free", START, None),
        ("new", "pro", later, None),
    )
    assert rows_of(history.apply_snapshot(merged_df, second_df, ["id"])) == rows_of(
        merged_df
    )


def test_validity_periods_and_as_of_join(spark):
    rng = random.Random(4)
    versions = [
        ("u", ts, rng.choice(["free", "free", "pro", None]))
        for ts in random_timestamps(rng, 120)
    ]
    versions_df = literal_table(
        spark, versions, "id string, at timestamp_ntz, plan string"
    )

    plan_changes = [next(run) for _, run in groupby(versions, key=lambda row: row[2])]
    end_times = [ts for _, ts, _ in plan_changes[1:]] + [None]
    expected = Counter(
        (ts, end, plan)
        for (_, ts, plan), end in zip(plan_changes, end_times, strict=True)
    )
    assert (
        rows_of(
            history.build_validity_periods(versions_df, "id", "at", ["plan"]),
            "valid_from",
            "valid_to",
            "plan",
        )
        == expected
    )

    event_times = [START - timedelta(days=1), *random_timestamps(rng, 150)]
    plans = [
        ([None] + [plan for _, at, plan in versions if at <= ts])[-1]
        for ts in event_times
    ]
    events = [("u", ts) for ts in event_times] + [("u", None), ("stranger", START)]
    joined_df = history.join_as_of(
        literal_table(spark, events, "id string, t timestamp_ntz"),
        versions_df,
        "id",
        "t",
        "at",
    )
    assert rows_of(joined_df) == Counter(
        (*event, plan) for event, plan in zip(events, [*plans, None, None], strict=True)
    )


def test_connected_components_of_long_chain_star_and_small_graphs(spark):
    expected_components = [
        list(range(400)),
        list(range(1000, 1300)),
        [2000, 2001],
        [3000, 3001, 3002],
        [4000],
    ]
    edges = [
        *pairwise(expected_components[0]),
        *((1150, leaf) for leaf in expected_components[1]),
        (2001, 2000),
        (2000, 2001),
    ]
    edges += [(3000, 3001), (3001, 3002), (3002, 3000), (4000, 4000)]
    labels = dict(
        graphs.connected_components(
            literal_table(spark, edges, "a int, b int")
        ).collect()
    )
    components = defaultdict(list)
    for node in sorted(node for component in expected_components for node in component):
        components[labels.get(node, node)].append(node)
    assert sorted(components.values()) == expected_components
    assert all(label in members for label, members in components.items())


def test_forest_statistics_of_deep_and_wide_trees(spark):
    rng = random.Random(5)
    parents = {0: None, 500: None, 999: None} | {
        node: node - 1 for node in range(1, 65)
    }
    parents |= {
        node: rng.choice([500, 500, node - 1, rng.randrange(500, node)])
        for node in range(501, 700)
    }

    def get_ancestors(node):
        return (
            []
            if parents[node] is None
            else [parents[node], *get_ancestors(parents[node])]
        )

    descendant_counts = Counter(
        ancestor for node in parents for ancestor in get_ancestors(node)
    )
    stats_df = graphs.describe_forest(
        literal_table(spark, list(parents.items()), "node int, parent int")
    )
    assert rows_of(stats_df, "node", "root", "depth", "descendants") == Counter(
        (
            node,
            [node, *get_ancestors(node)][-1],
            len(get_ancestors(node)),
            descendant_counts[node],
        )
        for node in parents
    )
