"""Bloom filter pre-filtering to avoid shuffling wide rows when few of them can match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.columns import unique_column_name
from sessionmart.operators.lookup import join_lookup

# Maximum number of 64-bit words to broadcast. The filter stays selective for up to tens of millions of keys.
SIEVE_WORDS = 1 << 20

# A filter sized for its keys has a false positive rate of about 0.5%, and far lower when padded to the minimum size.
_MIN_BITMAP_WORDS = 1 << 14
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def split_by_bloom_filter(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose keys may be in `wanted` and rows whose keys definitely are not.

    Each key in `wanted` sets bits in one word of a bitmap. A fuller bitmap gives more false positives, but never false
    negatives. Given an approximate `key_count` for `wanted`, keys share words so that fewer words pass through the
    driver. The key columns must have the same types on both sides.
    """
    word_column = unique_column_name(df, "word")
    bits_column = unique_column_name(df, "bits")
    word_index, mask = _word_index_and_mask(F.xxhash64(*keys), key_count)
    bitmap_df = F.broadcast(
        wanted.groupBy(word_index.alias(word_column)).agg(
            F.bit_or(mask).alias(bits_column)
        )
    )
    might_contain = (word_index == F.col(word_column)) & (
        mask.bitwiseAND(F.bitwise_not(bits_column)) == 0
    )
    return df.join(bitmap_df, might_contain, "left_semi"), df.join(
        bitmap_df, might_contain, "left_anti"
    )


def bloom_semi_join(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi join `df` to `wanted`, which must have unique keys. Only the Bloom filter is broadcast, never the keys."""
    candidates_df, _ = split_by_bloom_filter(df, wanted, keys, wanted.count())
    return join_lookup(candidates_df, wanted.hint("merge"), keys, "left_semi")


def _word_index_and_mask(
    key_hash: Column, key_count: int | None
) -> tuple[Column, Column]:
    """Return a key's word index and bit mask, using fewer bits per key if the bitmap would be more than half full."""
    num_words, bits_per_key = SIEVE_WORDS, 1
    if key_count is not None:
        num_words = min(
            max(key_count // _KEYS_PER_WORD, _MIN_BITMAP_WORDS), SIEVE_WORDS
        )
        bits_per_key = min(max(32 * num_words // max(key_count, 1), 1), _BITS_PER_KEY)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(bits_per_key)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return F.pmod(F.shiftright(key_hash, 6 * bits_per_key), F.lit(num_words)), mask
