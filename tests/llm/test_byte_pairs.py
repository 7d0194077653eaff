"""Test byte-pair encoding against tiktoken, and the rank queue against heapq."""

import base64
import heapq
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionmart.llm import queries, token_ids
from sessionmart.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    with_decoded,
    with_token_ids,
)
from sessionmart.llm.rank_queue import RankQueue
from sessionmart.llm.token_ids import pack_ids, resolve_vocabulary_path
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    make_texts_df,
    with_clashing_columns,
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(resolve_vocabulary_path(queries.BYTE_VOCABULARY)).read_bytes().splitlines()
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_rank_queue_matches_heapq_with_interleaved_pushes():
    rng = random.Random(5)
    queue = RankQueue(300_000)
    heap = []

    def push_random_entry() -> None:
        entry = rng.choice(
            [0, 63, 64, 4095, 4096, 299_999, rng.randrange(300_000)]
        ), rng.randrange(50)
        queue.push(*entry)
        heapq.heappush(heap, entry)

    for _ in range(500):
        push_random_entry()
    for entry in queue.drain():
        assert entry == heapq.heappop(heap)
        if rng.random() < 0.8:
            push_random_entry()
    assert not heap


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"])
        | st.sampled_from("aes't \n\t\x1c\x85\xa001")
    )
)
def test_encode_matches_tiktoken_for_arbitrary_text(codec, library, text):
    assert codec.encode(text) == pack_ids(library.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(5))
def test_encode_matches_tiktoken_with_shuffled_ranks(seed):
    """Cover merges that create a lower-ranked pair, and overlapping pairs of equal rank."""
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([n]) for n in range(256)] + rng.sample(tokens, 45)
        )
    }
    bpe_codec = BytePairCodec(ranks)
    reference_encoding = make_tiktoken_encoding(ranks)
    for size in range(1, 200):
        text = "".join(rng.choices("ab", k=size))
        assert bpe_codec.encode(text) == pack_ids(
            reference_encoding.encode_ordinary(text)
        )


def test_edge_case_and_duplicate_rows_round_trip(spark, codec, library):
    texts = EDGE_CASE_TEXTS * 2
    docs_df = with_clashing_columns(make_texts_df(spark, texts), "ids", "decoded")
    rows = in_order(with_decoded(with_token_ids(docs_df, codec), codec))
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    for row in rows:
        assert (row["n_tokens"], row["dotted.name"]) == (len(row["ids"]), "theirs")
        if len(row["decoded"]) < 1000:
            assert row["ids"] == library.encode_ordinary(row["text"] or "")
    assert with_token_ids(make_texts_df(spark, []), codec).isEmpty()


def test_unknown_ids_decode_to_null(spark, codec):
    id_lists = [[64], [64, -1], [10**6], [None], [], None]
    ids_df = literal_table(
        spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    assert [row["decoded"] for row in in_order(with_decoded(ids_df, codec))] == [
        b"a",
        None,
        None,
        None,
        b"",
        b"",
    ]


def test_word_cache_is_bounded_and_retains_earliest_entries(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 8)
    cache = token_ids.WordCache()
    for word in ["x" * 33, *"abcdefghijk"]:
        cache.remember(word, b"")
    assert "".join(cache) == "abcdefk"


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        BytePairCodec({b"a": 0})


def test_sample_corpus_matches_tiktoken(spark, data_dir, library):
    source = str(data_dir / "sf0.001")
    documents = in_order(queries.read_table(spark, source, "documents"))
    for row, document in zip(
        in_order(queries.audit_bpe_round_trips(spark, source)), documents, strict=True
    ):
        assert (
            row["ids_sha256"]
            == sha256(pack_ids(library.encode_ordinary(document["text"]))).hexdigest()
        )
        assert row["decoded_sha256"] == sha256(document["text"].encode()).hexdigest()
