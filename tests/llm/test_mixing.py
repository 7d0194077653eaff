"""Test water-filling allocation against hand-computed values, and sampling against its targets."""

import random
from collections import Counter
from itertools import product

import pytest

from sessionmart.llm import queries
from sessionmart.llm.mixing import (
    mix_sources,
    assign_round_robin_weights,
    with_repetitions,
    with_targets,
)
from sessionmart.llm.words import word_count
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import to_multiset, rows_of

DOC_SIZES_SCHEMA = "doc_id long, source string, words long"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("sources", "targets"),
    [
        ([(500, 3.0), (500, 1.0)], [750, 250]),
        # The second source only hits its cap after the first source's excess is redistributed.
        ([(10, 5.0), (100, 2.0), (400, 1.0), (490, 1.0)], [30, 300, 335, 335]),
        ([(0, 5.0), (10, 1.0), (990, 0.0)], [0, 30, 0]),
        ([], []),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_epoch_cap(
    spark, sources, targets
):
    targets_df = with_targets(
        literal_table(spark, sources, "source_size long, weight double")
    )
    assert [row.target for row in targets_df.collect()] == pytest.approx(targets)


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    docs = literal_table(
        spark, [(name,) for name in ("b", None, "a10", "Z", "a2", "b")], "source string"
    )
    assert rows_of(assign_round_robin_weights(docs, (5, 2, 1))) == to_multiset(
        ("Z", 5), ("a10", 2), ("a2", 1), ("b", 5), (None, 2)
    )


def test_sampling_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(12)
    rows = [
        (doc_id, rng.choices(["hot", "small", None], [20, 1, 5])[0], rng.randint(0, 40))
        for doc_id in range(1500)
    ]
    docs = literal_table(spark, rows, DOC_SIZES_SCHEMA)
    weights = literal_table(
        spark, [("hot", 1.0), ("small", 5.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    mixed_rows = in_order(with_repetitions(docs, weights, "words"))
    for source, copies in {"hot": {0, 1}, "small": {3}, None: {2, 3}}.items():
        source_rows = [row for row in mixed_rows if row["source"] == source]
        assert {row["copies"] for row in source_rows} == copies
        assert (
            abs(
                sum(row["words"] * row["copies"] for row in source_rows)
                - source_rows[0]["target"]
            )
            <= 20
        )
    assert in_order(with_repetitions(docs, weights, "words", seed=1)) != mixed_rows
    copy_counts = rows_of(mix_sources(docs.repartition(7), weights, "words"), "doc_id")
    assert copy_counts == +Counter(
        {(row["doc_id"],): row["copies"] for row in mixed_rows}
    )


def test_short_documents_fill_remaining_target_without_length_bias(spark):
    sizes = [3000] * 3 + [50] * 400
    sources = [f"source {i}" for i in range(12)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(product(sources, sizes))]
    weights = literal_table(
        spark, [(source, 1.0) for source in sources], WEIGHTS_SCHEMA
    )
    mixed_rows = in_order(
        mix_sources(
            literal_table(spark, rows, DOC_SIZES_SCHEMA), weights, "words", share=0.4
        )
    )
    # Each target is 11,600 words.
    expected = {
        (source, size): count
        for source in sources
        for size, count in [(3000, 1), (50, 172)]
    }
    assert Counter((row["source"], row["words"]) for row in mixed_rows) == expected


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "unweighted", 10),
        (3, "blank", 0),
    ]
    docs = with_clashing_columns(
        literal_table(spark, rows, DOC_SIZES_SCHEMA), "plan", "copies", "origin", "draw"
    )
    weights = literal_table(
        spark, [("a", 1.0), ("blank", 1.0), ("absent", 1.0)], WEIGHTS_SCHEMA
    )
    mixed_df = mix_sources(docs, weights, "words")
    assert mixed_df.columns == docs.columns
    assert rows_of(mixed_df, "doc_id", "copies") == {
        (1, "theirs"): 4,
        (None, "theirs"): 2,
    }
    assert mix_sources(docs.limit(0), weights, "words").isEmpty()


def test_word_count_splits_on_ascii_whitespace_only(spark):
    rows = in_order(
        make_texts_df(spark, EDGE_CASE_TEXTS).withColumn("words", word_count("text"))
    )
    assert [row["words"] for row in rows] == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]


def test_mixing_preserves_sample_corpus_size(spark, data_dir):
    rows = queries.compute_source_mix(spark, str(data_dir / "sf0.01")).collect()
    total = sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        total
    )
    assert sum(row.taken for row in rows) == pytest.approx(total, rel=0.02)
    assert all(row.taken <= 3 * row.size for row in rows)
