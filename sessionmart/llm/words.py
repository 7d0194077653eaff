"""Tokenisation, shingling and MinHash sketches for batches of texts. Words and shingles are stored as 64-bit hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName
from sessionmart.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    to_byte_buffer,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SKETCH_SIZE = 64
_SHINGLES_PER_BATCH = 1024


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table indicating which byte values are in `members`."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return odd pseudorandom 64-bit multipliers that are deterministic across processes."""
    return mix64(np.arange(count)) | 1


class Words:
    """A batch of texts tokenised into words, where a word is a maximal run of `word_bytes`.

    `data` is a byte buffer of newline-terminated texts. `text_bounds` holds the byte offsets of the texts, and `starts`
    and `ends` hold those of the words. `bounds` holds the word offsets of each text.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE):
        self.data, self.text_bounds = to_byte_buffer(texts)
        self._inside = word_bytes.take(self.data)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix_length` bytes if given."""
        word_offsets, prefix_sums = self._running_sums
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return mix64(prefix_sums[word_offsets + lengths] - prefix_sums[word_offsets])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the `width`-word window starting at each word, and a mask of the full-length windows."""
        hashes = self.hashes()
        remaining_words = self.bounds[
            offsets_to_segment_ids(self.bounds) + 1
        ] - np.arange(len(hashes))
        window_sums = np.zeros(len(hashes), np.uint64)
        for offset, multiplier in enumerate(hash_multipliers(width)):
            window_sums += (
                np.roll(hashes, -offset) * multiplier * (remaining_words > offset)
            )
        return mix64(window_sums), remaining_words >= width

    @cached_property
    def _running_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Word offsets and prefix sums of word bytes, each weighted by a hash multiplier for its position in the word."""
        byte_values = self.data[self._inside]
        word_offsets = lengths_to_offsets(self.lengths)[:-1]
        positions = np.arange(len(byte_values)) - np.repeat(word_offsets, self.lengths)
        prefix_sums = np.zeros(len(byte_values) + 1, np.uint64)
        np.cumsum(
            hash_multipliers(self.lengths.max(initial=0))[positions]
            * (byte_values + np.uint64(1)),
            out=prefix_sums[1:],
        )
        return word_offsets, prefix_sums


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words yields one shingle of all its words, or none if it has no words.
    """
    words = Words(texts)
    hashes, _ = words.windows(width)
    shingle_sets = []
    for start, end in zip(
        words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
    ):
        sorted_hashes = np.sort(
            hashes[start : max(end - width + 1, min(end, start + 1))]
        )
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def compute_minhash_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash sketch per set. The fraction of positions where two match estimates Jaccard similarity."""
    multipliers = hash_multipliers(SKETCH_SIZE)[:, None]
    sketches = np.full(
        (len(shingle_sets), SKETCH_SIZE), np.iinfo(np.uint64).max, np.uint64
    )
    for sketch, shingles in zip(sketches, shingle_sets, strict=True):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            np.minimum(
                sketch,
                (multipliers * shingles[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
                out=sketch,
            )
    return sketches.astype(np.int32)
