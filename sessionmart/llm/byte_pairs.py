"""Byte-level byte-pair encoding (BPE) and decoding using a given table of merge ranks.

A regex pre-tokenizes the text into pieces. Within each piece, the lowest-ranked adjacent pair is merged until no
mergeable pair remains. Candidate pairs are kept in a `RankQueue`, so encoding time is roughly linear in piece length.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_texts,
    prepare_workers,
)
from sessionmart.llm.rank_queue import RankQueue
from sessionmart.llm.token_ids import WordCache, unpack_id_lists, pack_ids

# Pre-tokenizer for the common 50,000-token vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """BPE tokenizer in which each token's ID is also its merge rank. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._pattern = regex.compile(pattern)
        self._ranks = ranks
        self._queue = RankQueue(len(self._tokens))
        self._remembered = WordCache()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a vocabulary with one base64 token and its rank per line. The file is only needed on the driver."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs."""
        get_cached = self._remembered.get
        pieces = self._pattern.findall(text, concurrent=False)
        return b"".join(
            [get_cached(piece) or self._encode_piece(piece) for piece in pieces]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it contains an invalid ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            to_list_array(
                tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        ids = pack_ids(
            [self._ranks[data]] if data in self._ranks else self._merge(data)
        )
        self._remembered.remember(piece, ids)
        return ids

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges and return the token IDs. Tokens form a doubly linked list indexed by start offset.

        `pair_ranks` holds the rank of each token merged with the next. Queue entries with a different rank are stale.
        """
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(data)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size - 1))
        pair_ranks: list[int | None] = [None] * size
        for start in range(size - 2, -1, -1):
            pair_ranks[start] = rank = get_rank(data[start : start + 2])
            if rank is not None:
                push(rank, start)

        for queued_rank, start in self._queue.drain():
            if pair_ranks[start] != queued_rank:
                continue
            right_start = next_pos[start]
            next_pos[start] = end = next_pos[right_start]
            pair_ranks[start] = pair_ranks[right_start] = None
            if end < size:
                prev_pos[end] = start
                pair_ranks[start] = rank = get_rank(data[start : next_pos[end]])
                if rank is not None:
                    push(rank, start)
            if start:
                prev_start = prev_pos[start]
                pair_ranks[prev_start] = rank = get_rank(data[prev_start:end])
                if rank is not None:
                    push(rank, prev_start)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(data[start : next_pos[start]]))
            start = next_pos[start]
        return ids


def with_token_ids(
    docs_df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add `ids` and `n_tokens` columns. Special tokens are neither added nor recognized; null text yields no tokens."""
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode(chunk: pa.Array) -> tuple:
        ids = unpack_id_lists(
            [broadcast_codec.value.encode(text) for text in chunk.to_pylist()]
        )
        return ids, ids.value_lengths()

    fields = {"ids": pa.list_(pa.int32()), "n_tokens": pa.int64()}
    return docs_df.withColumns(
        map_texts(docs_df.sparkSession, text_col, encode, fields)
    )


def with_decoded(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ID arrays into a `decoded` column. A null array yields empty bytes; an unknown ID yields null.

    The result is binary because a slice of a token sequence may end in the middle of a multibyte character.
    """
    prepare_workers(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_codec.value.decode, batches)

    return df.withColumn("decoded", decode(ids_col))


def with_round_trip(
    docs_df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass to validate a vocabulary, adding `packed_ids`, `n_tokens` and `decoded` columns."""
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def round_trip(chunk: pa.Array) -> tuple:
        packed_ids = [broadcast_codec.value.encode(text) for text in chunk.to_pylist()]
        ids = unpack_id_lists(packed_ids)
        return packed_ids, ids.value_lengths(), broadcast_codec.value.decode(ids)

    fields = {"packed_ids": pa.binary(), "n_tokens": pa.int64(), "decoded": pa.binary()}
    return docs_df.withColumns(
        map_texts(docs_df.sparkSession, text_col, round_trip, fields)
    )
