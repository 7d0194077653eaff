"""Test quality rules against a Python reference, Viterbi against brute force, and the CRF on held-out documents."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np

from sessionmart.llm import queries
from sessionmart.llm.line_quality import (
    FEATURE_BIN_EDGES,
    LineModel,
    fit_crf,
    fit_line_model,
    with_quality,
)
from sessionmart.llm.words import WORD_PATTERN
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    random_paragraph,
    random_words,
    make_texts_df,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text: str) -> dict:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def random_menu_text(rng: random.Random) -> str:
    return random_words(rng, 15).replace(" ", " | ")


def test_counts_match_reference_and_untrained_crf_defers_to_rules(spark):
    rng = random.Random(13)
    fragments = ["a", "é", "<b>", "😀", " ", " ", " ", "\n", "\t", "\r"]
    text_at_threshold = "a b c d e a b c d e " + " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        text_at_threshold.removesuffix(" 39"),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)
    ]
    docs_df = with_clashing_columns(
        make_texts_df(spark, texts), "n_words", "kept", "label"
    )
    model = fit_line_model(
        docs_df, literal_table(spark, [(0, 1), (1, 0), (3, None)], LABELS_SCHEMA)
    )
    for row in in_order(with_quality(docs_df, model)):
        expected = reference_counts(row["text"] or "")
        assert {name: row[name] for name in expected} == expected
        assert (row["kept"], row["boilerplate_lines"]) == (
            not expected["base_failed"],
            [],
        )
    assert [
        row["kept"]
        for row in in_order(with_quality(make_texts_df(spark, [None]), model))
    ] == [False]
    assert with_quality(make_texts_df(spark, []), model).isEmpty()


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(14)
    for length in list(range(1, 9)) * 10:
        transitions, emissions = rng.normal(size=(2, 2)), rng.normal(size=length)
        paths = product((0, 1), repeat=length)
        path_scores = {
            path: emissions @ path + sum(transitions[step] for step in pairwise(path))
            for path in paths
        }
        assert tuple(
            LineModel(np.zeros(0), transitions).best_path(emissions.tolist())
        ) == max(path_scores, key=path_scores.get)


def test_crf_learns_label_transitions():
    labels = np.tile([0] * 5 + [1] * 5, 40)
    model = fit_crf(
        np.zeros((len(labels), len(FEATURE_BIN_EDGES)), int),
        labels,
        np.arange(0, len(labels) + 1, 20),
    )
    assert model.best_path([3.0, -1.0, 3.0]) == [True, True, True]
    assert model.best_path([-3.0, 1.0, -3.0]) == [False, False, False]


def test_detects_boilerplate_lines_and_filters_by_ratio(spark):
    rng = random.Random(15)
    good_texts = [
        "\n".join(
            [
                *(random_paragraph(rng, 4) for _ in range(rng.randint(1, 3))),
                "Share this page",
            ]
        )
        for _ in range(40)
    ]
    bad_texts = [
        "\n".join(random_menu_text(rng) for _ in range(rng.randint(1, 5)))
        for _ in range(40)
    ]
    labels_df = literal_table(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(80)], LABELS_SCHEMA
    )
    model = fit_line_model(make_texts_df(spark, good_texts + bad_texts), labels_df)

    article = "\n".join(
        [
            random_menu_text(rng),
            "",
            random_paragraph(rng, 5),
            random_paragraph(rng, 5),
            "Share this page",
        ]
    )
    listing = "\n".join(
        [random_paragraph(rng, 3), *(random_menu_text(rng) for _ in range(6))]
    )
    rows = in_order(with_quality(make_texts_df(spark, [article, listing]), model))
    actual = [(row["boilerplate_lines"], row["kept"]) for row in rows]
    assert actual == [([0, 4], True), ([1, 2, 3, 4, 5, 6], False)]


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    predictions_df = with_quality(
        docs_df, fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    ).join(labels_df, "doc_id")
    held_out_df = predictions_df.filter("doc_id % 2 = 1 AND NOT base_failed")
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.97


def test_classify_quality_rejects_documents_that_fail_rules(spark, data_dir):
    rows = queries.classify_quality(spark, str(data_dir / "sf0.001")).collect()
    assert {(row.base_failed, row.kept) for row in rows} == {
        (False, True),
        (False, False),
        (True, False),
    }
