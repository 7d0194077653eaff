"""Round-trip tests for bit-packed blocks and token files."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sessionmart.llm import queries
from sessionmart.llm.packed_blocks import pack, unpack
from sessionmart.llm.token_files import TextEncoder, read_token_files, write_token_files
from sessionmart.llm.token_ids import pack_ids, resolve_vocabulary_path
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    random_words,
    make_texts_df,
    with_clashing_columns,
)


def reference_token_ids(vocabulary: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([1, 50, 95, 100]),
    st.slices(700),
)
def test_any_slice_of_packed_values_round_trips(count, bit_width, percentile, bounds):
    rng = np.random.default_rng(count)
    values = np.where(
        rng.random(count) < 0.03, 2**32 - 1, rng.integers(0, 2**bit_width, count)
    )
    packed = pack(values, percentile)
    assert unpack(packed).tolist() == values.tolist()
    assert (
        unpack(packed, bounds.start, bounds.stop).tolist()
        == values[bounds.start : bounds.stop].tolist()
    )


def test_base_offset_and_outliers_do_not_increase_bit_width():
    values = 10**9 + np.arange(12_800) % 16
    values[::64] += 10**6
    assert (
        len(pack(values))
        < 6 * len(values) / 8
        < 20 * len(values) / 8
        < len(pack(values, percentile=100))
    )


@pytest.mark.parametrize(
    ("vocabulary", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_stored_ids_match_reference_tokenizer_in_key_order(
    spark, tmp_path, vocabulary, word_by_word
):
    session = spark.newSession()
    rng = random.Random(4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        "no key",
        *EDGE_CASE_TEXTS,
        *(random_words(rng, 40, "fr") for _ in range(60)),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(-5, len(texts) - 8), 2**62, 2**62]
    rows = rng.sample(list(zip(doc_ids, texts, strict=True)), len(texts))
    docs = with_clashing_columns(
        literal_table(session, rows, "doc_id long, text string"), "key", "start"
    )
    path = str(tmp_path / "token files")
    write_token_files(
        docs,
        path,
        TextEncoder(resolve_vocabulary_path(vocabulary), word_by_word),
        end_id=2,
        ids_per_frame=300,
    )

    expected = reference_token_ids(vocabulary, texts)
    stored = read_token_files(session, path).toArrow().sort_by("start").to_pydict()
    assert (stored["doc_id"], stored["ids"]) == (doc_ids, expected)
    assert stored["start"] == [0, *accumulate(map(len, expected[:-1]))]


def test_ignores_partial_files_detects_corruption_and_rejects_overwrite(
    spark, tmp_path
):
    docs = make_texts_df(spark, ["some words"])
    encoder = TextEncoder(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    write_token_files(docs, str(tmp_path), encoder, end_id=2)
    (file,) = tmp_path.glob("*.pfor")
    # Simulate a partial write here, and corruption with a bit flip below.
    (tmp_path / "tokens-000000-lost.pfor").write_bytes(file.read_bytes()[:20])
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), encoder, end_id=2)
    file.write_bytes(file.read_bytes()[:-1] + bytes([file.read_bytes()[-1] ^ 1]))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(
        make_texts_df(spark, []),
        str(tmp_path),
        TextEncoder(resolve_vocabulary_path(queries.WORD_VOCABULARY)),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.pfor")
    )


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir):
    source = str(data_dir / "sf0.001")
    texts = [
        row["text"] for row in in_order(queries.read_table(spark, source, "documents"))
    ]
    actual = [
        (row["n_tokens"], row["ids_crc32"])
        for row in in_order(queries.export_token_ids(spark, source))
    ]
    assert actual == [
        (len(ids), zlib.crc32(pack_ids(ids)))
        for ids in reference_token_ids(queries.WORD_VOCABULARY, texts)
    ]
