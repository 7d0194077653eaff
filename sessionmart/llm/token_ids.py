"""Shared helpers for the two tokenization operators: vocabulary path resolution, token id packing and caching."""

import os
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from sessionmart.llm.batches import to_list_array, lengths_to_offsets

# Packed token ids are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each worker caches token ids for up to this many short words, using about 110 MB.
REMEMBERED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 32


class WordCache(dict[str, bytes]):
    """A cache of packed token ids by word. When full it evicts the newest quarter, since common words appear early."""

    def remember(self, word: str, ids: bytes) -> None:
        if len(self) >= REMEMBERED_WORDS:
            for _ in range(REMEMBERED_WORDS // 4):
                self.popitem()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids


def resolve_vocabulary_path(name: str, vocabulary_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `vocabulary_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    vocabulary_dir = vocabulary_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(vocabulary_dir, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_id_lists(packed: Sequence[bytes]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(ids) for ids in packed]) // ID_TYPE.itemsize
    return to_list_array(
        np.frombuffer(b"".join(packed), ID_TYPE).astype(np.int32), offsets
    )
