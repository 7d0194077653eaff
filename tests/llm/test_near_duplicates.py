"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import permutations

import pytest

from sessionmart.llm import queries
from sessionmart.llm.chosen_path import ChosenPath
from sessionmart.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import to_multiset, rows_of


def brute_force_near_duplicates(documents: list[tuple[int, str | None]]) -> Counter:
    shingles = {}
    for doc_id, text in documents:
        words = (text or "").encode().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
    neighbors = {doc_id: [] for doc_id in shingles}
    for doc_id, other_id in permutations(shingles, 2):
        overlap = len(shingles[doc_id] & shingles[other_id])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[doc_id]) + len(shingles[other_id]) - overlap
        ):
            neighbors[doc_id].append(other_id)
    cluster_ids = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return Counter(
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id])) for doc_id in shingles
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("task_limit", [30, 1000])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark, task_limit):
    """Small buckets and blocks exercise deep splitting, dense groups, cluster cores and cross-block comparisons."""
    rng = random.Random(1)
    original = random_words(rng, 200)
    passage = random_words(rng, 50)
    chain_words = random_words(rng, 500).split()
    texts = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 1, 3, 5]))
        for _ in range(80)
    ]
    texts += [f"{passage} {random_words(rng, 60)}" for _ in range(60)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-5:]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += EDGE_CASE_TEXTS * 2 + [
        "only three words",
        "only  three\nwords",
        "only three",
    ]
    rng.shuffle(texts)
    search = ChosenPath(recall=0.9999, task_limit=task_limit, brute_force_limit=6)
    clusters_df = cluster_near_duplicates(
        make_texts_df(spark, texts), search, block_size=12
    )
    assert rows_of(clusters_df) == brute_force_near_duplicates(list(enumerate(texts)))


def test_keeps_one_document_per_sparse_cluster_and_all_singletons(spark):
    """Most variants match the original but not each other, and one starts a chain of transitive matches."""
    rng = random.Random(3)
    original = random_words(rng, 200)
    texts = [
        apply_random_edits(rng, original, num_edits)
        for num_edits in [12] * 5 + [6] * 10 + [0] + [3] * 50
    ]
    for _ in range(4):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    deduped_df = drop_near_duplicates(
        make_texts_df(spark, texts), ChosenPath(recall=0.9999), block_size=12
    )
    expected_ids = {
        (cluster_id,)
        for _, cluster_id, _ in brute_force_near_duplicates(list(enumerate(texts)))
    }
    assert (
        rows_of(deduped_df, "doc_id") == to_multiset(*expected_ids)
        and 5 < len(expected_ids) <= 16
    )


def test_meets_target_recall_at_threshold_and_rejects_pairs_below_it(spark):
    texts = []
    for pair_id in range(600):
        words = [f"{pair_id}-{index}" for index in range(54)]
        texts += [" ".join(words), " ".join(words[: 44 if pair_id < 500 else 43])]
    link_counts = dict(
        cluster_near_duplicates(make_texts_df(spark, texts))
        .select("doc_id", "n_links")
        .collect()
    )
    assert sum(link_counts[doc_id] for doc_id in range(1000)) >= 990
    assert not any(link_counts[doc_id] for doc_id in range(1000, 1200))


def test_sample_corpus_matches_brute_force(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    documents = (
        queries.read_table(spark, source_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert rows_of(
        queries.find_near_duplicate_clusters(spark, source_dir)
    ) == brute_force_near_duplicates(documents)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_keys(spark):
    text = random_words(random.Random(2), 100)
    rows = [
        (7, text),
        (7, text),
        (3, f"{text} more"),
        (7, "other"),
        (7, "other"),
        (None, "no key"),
        (9, "no key"),
    ]
    docs_df = literal_table(
        spark, [*rows, (1, None), (2, None), (4, "")], "doc_id long, text string"
    )
    docs_df = with_clashing_columns(docs_df, "row", "_row", "class_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (3, f"{text} more"),
        (7, "other"),
        (None, "no key"),
        (1, None),
        (2, None),
        (4, ""),
    ]
    assert rows_of(deduped_df) == to_multiset(
        *((*row, *["theirs"] * 4) for row in expected)
    )


def test_empty_input_returns_no_clusters(spark):
    clusters_df = cluster_near_duplicates(make_texts_df(spark, []))
    assert (
        clusters_df.columns == ["doc_id", "class_id", "n_links"]
        and clusters_df.isEmpty()
    )


def test_required_runs_increase_with_depth_and_recall():
    runs = ChosenPath().runs_needed
    assert (
        runs(0, 0.9)
        == 1
        < runs(2, 0.9)
        < runs(8, 0.9)
        < runs(8, 0.99)
        < runs(8, 0.99, recall_at_the_end=0.5)
    )
    assert ChosenPath(threshold=1.0).runs_needed(8, 0.99) == 1
    with pytest.raises(ValueError):
        ChosenPath(recall=1.0)
