"""Test sentence-level toxicity detection trained on document-level labels. The insults are made-up words."""

import random

import pytest

from sessionmart.llm import queries
from sessionmart.llm.toxicity import fit_toxicity_model, with_toxicity
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    random_paragraph,
    random_words,
    make_texts_df,
    with_clashing_columns,
)

INSULTS = ("blorp", "znarf", "quõx")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    texts = [
        f"{random_paragraph(rng, 3)} {random_words(rng, 5)} {insult}. {random_paragraph(rng, 3)}"
        for insult in INSULTS * 15
    ]
    texts += [random_paragraph(rng, 7) for _ in range(150)]
    labels = [(doc_id, int(doc_id < 45)) for doc_id in range(len(texts))]
    edge_case_labels = [(0, 1), (195, 1), (196, 1), (50, None), (None, 1), (999, 1)]
    return fit_toxicity_model(
        make_texts_df(spark, [*texts, None, ""]),
        literal_table(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_locates_toxic_sentence_regardless_of_text_length(spark, model):
    rng = random.Random(17)
    sentences = ["You “BLORP” é", "Quõx", "such a znarf, that one"]
    texts = [
        f"😀 {random_paragraph(rng, 10**exponent)}\n{sentence}! Then more."
        for exponent, sentence in enumerate(sentences)
    ]
    for row, sentence in zip(
        in_order(with_toxicity(make_texts_df(spark, texts), model)),
        sentences,
        strict=True,
    ):
        assert row["predicted"] == 1
        assert [
            row["text"][span["start"] : span["end"]] for span in row["offending"]
        ] == [sentence]


def test_combines_sentence_scores_with_noisy_or(spark, model):
    rows = in_order(
        with_toxicity(make_texts_df(spark, ["blorp", "blorp. blorp"]), model)
    )
    single_score, repeated_score = (row["score"] for row in rows)
    assert 1 - repeated_score == pytest.approx((1 - single_score) ** 2)


def test_learns_insult_that_always_cooccurs_with_more_frequent_one(spark):
    rng = random.Random(20)
    texts = [
        f"{random_paragraph(rng, 3)} {insults}."
        for insults in ["Blorp"] * 30 + ["Blorp. Znarf"] * 10
    ]
    texts += [random_paragraph(rng, 4) for _ in range(150)]
    labels = literal_table(
        spark,
        [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(make_texts_df(spark, texts), labels)
    held_out_df = make_texts_df(spark, ["znarf", random_paragraph(rng, 4)])
    assert [
        row["predicted"] for row in in_order(with_toxicity(held_out_df, model))
    ] == [1, 0]


def test_benign_and_edge_case_texts_are_not_flagged(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_paragraph(random.Random(18), 50),
    ]
    rows = in_order(
        with_toxicity(
            with_clashing_columns(make_texts_df(spark, texts), "score", "predicted"),
            model,
        )
    )
    assert all(
        0 <= row["score"] < 0.5 and (row["predicted"], row["offending"]) == (0, [])
        for row in rows
    )
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    assert with_toxicity(make_texts_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = make_texts_df(spark, ["blorp", None])
    model = fit_toxicity_model(docs, literal_table(spark, [], LABELS_SCHEMA))
    assert [row["predicted"] for row in in_order(with_toxicity(docs, model))] == [0, 0]


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_dir):
    source = str(data_dir / "sf0.1")
    labels = queries.read_table(spark, source, "labels")
    held_out_df = (
        queries.score_toxicity(spark, source).filter("held_out").join(labels, "doc_id")
    )
    metric_exprs = [
        "avg(IF(predicted = 1, toxic, NULL))",
        "avg(IF(toxic = 1, predicted, NULL))",
    ]
    precision, recall = held_out_df.selectExpr(*metric_exprs).first()
    assert precision > 0.95 and recall > 0.85
