"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random
from collections import Counter

import corpus_pipeline
from sessionmart.llm.byte_pairs import BytePairCodec, with_decoded
from sessionmart.llm.queries import BYTE_VOCABULARY
from sessionmart.llm.token_ids import resolve_vocabulary_path
from sessionmart.session import write_scratch_table
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    in_order,
    random_words,
    with_clashing_columns,
)


def test_every_stage_produces_expected_output(spark):
    rng = random.Random(19)
    languages = ["en", "de", "fr", "es"] * 10
    rows = [
        (n, random_words(rng, 100, lang), lang, "small" if n < 10 else None, None)
        for n, lang in enumerate(languages)
    ]
    # This is a dummy password used only for testing.
    rows[0] = (
        0,
        f"{random_words(rng, 99)} password=hunter2hunter2",
        None,
        "small",
        None,
    )
    invalid_rows = [
        (100, None, "en", "small", None),
        (101, "", "en", None, 0),
        (102, "1 2 3", None, None, 5),
    ]
    duplicate_rows = [
        rows[5],
        (103, *rows[1][1:]),
        (104, f"{rows[2][1]} le", "fr", "other", None),
    ]
    docs = with_clashing_columns(
        literal_table(spark, rows + invalid_rows + duplicate_rows, DOCUMENTS_SCHEMA),
        "score",
        "row",
        "plan",
    )

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(write_scratch_table(stage(spark, results[-1], "unused"), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, deduped, masked, mixed = map(in_order, results[1:5])
    assert [row["doc_id"] for row in filtered] == sorted([*range(40), 5, 103, 104])
    assert [row["doc_id"] for row in deduped] == list(range(40))
    assert masked[0]["text"].endswith(" password=[SECRET]") and masked[0][
        "n_chars"
    ] == len(masked[0]["text"])
    assert [row["text"] for row in masked[1:]] == [row["text"] for row in deduped[1:]]
    assert Counter(row["source"] for row in mixed) == {"small": 29, None: 11}
    decoded = in_order(
        with_decoded(
            results[-1],
            BytePairCodec.from_file(resolve_vocabulary_path(BYTE_VOCABULARY)),
        )
    )
    assert [row["decoded"].decode() for row in decoded] == [
        row["text"] for row in mixed
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    literal_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "n_tokens",
    ]
