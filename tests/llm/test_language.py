"""Test language identification on held-out documents."""

import random

import pytest

from sessionmart.llm import queries
from sessionmart.llm.language import (
    fit_language_model,
    filter_by_language,
    with_language,
)
from sessionmart.llm.training import sample_per_label
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    in_order,
    random_words,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import to_multiset, rows_of

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (random_words(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(30)
    ]
    rows += [*rows[:9], (None, "en"), ("", "de"), ("unnamed", None)]
    return fit_language_model(literal_table(spark, rows, LABELLED_SCHEMA))


def test_distinguishes_languages_within_family(spark, model):
    assert {
        family: classifier.entrants for family, classifier in model.within.items()
    } == {
        "germanic": ["de", "en"],
        "romance": ["es", "fr"],
    }
    rng = random.Random(7)
    languages = list(SYLLABLES) * 25
    rows = in_order(
        with_language(
            make_texts_df(
                spark, [random_words(rng, 8, lang).upper() for lang in languages]
            ),
            model,
        )
    )
    assert [row["lang_pred"] for row in rows] == languages


def test_texts_without_letters_are_undetermined(spark, model):
    rows = in_order(
        with_language(
            with_clashing_columns(make_texts_df(spark, EDGE_CASE_TEXTS * 2), "score"),
            model,
        )
    )
    predictions = [(row["lang_pred"], row["score"]) for row in rows]
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    for text, (language, score) in zip(EDGE_CASE_TEXTS, predictions, strict=False):
        has_letter = any(char.isalpha() for char in text or "")
        assert (
            (language in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_filter_keeps_only_recognised_and_requested_languages(spark, model):
    rng = random.Random(8)
    texts = [
        random_words(rng, 30, "de"),
        random_words(rng, 30, "fr"),
        "これは学習していない言語で書かれた長めの文章です",
        "123",
        None,
    ]
    docs_df = with_clashing_columns(make_texts_df(spark, texts), "lang_pred", "score")
    assert rows_of(
        filter_by_language(docs_df, model), "doc_id", "score"
    ) == to_multiset((0, "theirs"), (1, "theirs"))
    assert rows_of(
        filter_by_language(docs_df, model, wanted=["fr"]), "doc_id"
    ) == to_multiset((1,))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("some words", "xx")], ("xx", 1))]
)
def test_handles_empty_and_single_language_training_sets(spark, rows, expected):
    fitted_model = fit_language_model(literal_table(spark, rows, LABELLED_SCHEMA))
    assert rows_of(
        with_language(make_texts_df(spark, ["anything"]), fitted_model),
        "lang_pred",
        "score",
    ) == to_multiset(expected)
    assert filter_by_language(make_texts_df(spark, []), fitted_model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "IF(id < 7, 'rare', 'common') AS lang", "string(id) AS text"
    )
    samples = [
        rows_of(sample_per_label(df.repartition(num_partitions), "lang", "text", 100))
        for num_partitions in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert sorted(label for label, _ in samples[0]) == ["common"] * 100 + ["rare"] * 7


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    source = str(data_dir / "sf0.01")
    predictions_df = queries.predict_languages(spark, source).join(
        queries.read_table(spark, source, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
