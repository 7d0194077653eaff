"""Locality-sensitive text digests: similar texts produce similar digests.

Based on Oliver, Cheng and Chen, "TLSH: a locality sensitive hash" (2013). Byte triplets from a five-byte sliding window
are hashed into buckets, and the digest records the quartile of each bucket's count. The hex-encoded layout is:

    1 byte      the text length on a logarithmic scale
    2 bytes     the quartile ratios Q1/Q3 and Q2/Q3, in sixteenths
    64 bytes    two bits for each of the 256 buckets
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName
from sessionmart.llm.batches import map_texts, offsets_to_segment_ids, to_byte_buffer
from sessionmart.llm.words import hash_multipliers

NUM_BUCKETS = 256
WINDOW_SIZE = 5
# The first byte of a window with any two of the others; sliding the window covers all remaining triplets.
TRIPLETS = tuple((0, *others) for others in combinations(range(1, WINDOW_SIZE), 2))

# Unrelated texts have a total bucket distance of about 420. Distances above this cap carry no extra information.
MAX_DISTANCE = 600

_HEADER_BYTES = 3
_LENGTH_STEPS_PER_DOUBLING = 8
_HEADER_WEIGHTS = (6, 3, 3)
_WINDOWS_PER_BATCH = 1 << 20
_LOW_BITS_MASK = 0x55555555


def with_fingerprint(
    docs: DataFrame, text: ColumnOrName = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the text's digest as `output_col`. There is no minimum length; null or empty text gives all zeros."""
    return docs.withColumns(
        map_texts(
            docs.sparkSession,
            text,
            lambda chunk: (_compute_digests(chunk),),
            {output_col: pa.string()},
        )
    )


def fingerprint_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two digests, from 0 to `MAX_DISTANCE`, or null if either is null.

    Each bucket contributes its quartile difference, or 6 for opposite extremes. Weighted header differences are added.
    """

    def parse_digests(offsets: range) -> list[Column]:
        def parse_hex(digest: ColumnOrName) -> Column:
            parts = F.transform(
                F.lit(list(offsets)),
                lambda pos: F.substring(digest, 2 * pos + 1, 2 * offsets.step),
            )
            return F.transform(parts, lambda part: F.conv(part, 16, 10).cast("long"))

        return [parse_hex(left), parse_hex(right)]

    header_diffs = F.zip_with(
        *parse_digests(range(_HEADER_BYTES)), lambda a, b: F.abs(a - b)
    )
    header = F.zip_with(
        header_diffs, F.lit(list(_HEADER_WEIGHTS)), lambda diff, weight: diff * weight
    )
    buckets = F.zip_with(
        *parse_digests(range(_HEADER_BYTES, _HEADER_BYTES + NUM_BUCKETS // 4, 4)),
        _bucket_distance
    )
    total = F.aggregate(
        F.concat(header, buckets), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return F.when(
        F.isnotnull(left) & F.isnotnull(right), F.least(total, F.lit(MAX_DISTANCE))
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return a similarity score from 0 (maximum distance) to 1 (identical digests)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def _bucket_distance(a: Column, b: Column) -> Column:
    """Return the total distance over sixteen packed 2-bit buckets."""
    xor = a.bitwiseXOR(b)
    low = xor.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftright(xor, 1).bitwiseAND(_LOW_BITS_MASK)
    extreme_mask = F.bitwise_not(a.bitwiseXOR(F.shiftright(a, 1)))
    two_apart = high.bitwiseAND(F.bitwise_not(low))
    opposite = high.bitwiseAND(low).bitwiseAND(extreme_mask)
    return F.bit_count(low) + 2 * F.bit_count(two_apart) + 5 * F.bit_count(opposite)


def _compute_digests(texts: pa.Array) -> list[str]:
    counts = _bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, NUM_BUCKETS // 4 * np.arange(1, 4) - 1]
    quartile_codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    log_length = _LENGTH_STEPS_PER_DOUBLING * np.log2(
        1 + counts.sum(axis=1) // len(TRIPLETS)
    )
    ratios = 16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    body = quartile_codes.reshape(len(texts), -1, 4) @ np.array([64, 16, 4, 1])
    return [
        row.tobytes().hex()
        for row in np.column_stack([log_length, ratios, body]).astype(np.uint8)
    ]


def _bucket_counts(texts: pa.Array) -> np.ndarray:
    """Count triplets per bucket over zero-padded texts. Windows that start in the padding go to a discarded row."""
    data, offsets = to_byte_buffer(texts, ending="\0" * (WINDOW_SIZE - 1))
    rows = offsets_to_segment_ids(offsets)
    rows[offsets[1:, None] - np.arange(1, WINDOW_SIZE)] = len(texts)
    counts = np.zeros((len(texts) + 1) * NUM_BUCKETS, np.int64)
    for start in range(0, len(data) - WINDOW_SIZE + 1, _WINDOWS_PER_BATCH):
        batch = data[start : start + _WINDOWS_PER_BATCH + WINDOW_SIZE - 1].astype(
            np.uint32
        )
        window_bytes = np.lib.stride_tricks.sliding_window_view(batch, WINDOW_SIZE).T
        row_starts = (
            rows[start : start + window_bytes.shape[1]].astype(np.uint32) * NUM_BUCKETS
        )
        for (a, b, c), multiplier in zip(
            TRIPLETS, hash_multipliers(len(TRIPLETS)).astype(np.uint32), strict=True
        ):
            buckets = (
                (window_bytes[a] << 16 | window_bytes[b] << 8 | window_bytes[c])
                * multiplier
            ) >> 24
            counts += np.bincount(row_starts + buckets, minlength=len(counts))
    return counts.reshape(-1, NUM_BUCKETS)[:-1]
