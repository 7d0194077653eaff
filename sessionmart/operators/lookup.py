"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be heavily skewed, to `lookup_df`, which must have one row per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions across tasks, but only if the join has its own shuffle on both sides and nothing downstream relies on
    its partitioning. That does not hold when the lookup table was just grouped by the same key. Adding the key's hash
    to the join condition stops other operators from sharing the join's partitioning, so skew handling always applies.
    """
    key_hash = F.xxhash64(*keys)
    hashed_df, hashed_lookup_df = (
        side_df.withColumn("_key_hash", key_hash) for side_df in (df, lookup_df)
    )
    return hashed_df.join(hashed_lookup_df, ["_key_hash", *keys], how).drop("_key_hash")
