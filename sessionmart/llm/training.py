"""Deterministic, size-limited stratified sampling and an Adam optimiser for training small models."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmart.llm.batches import map_texts
from sessionmart.llm.words import build_shingle_sets, compute_minhash_sketches
from sessionmart.session import write_scratch_table

_OVERSAMPLING_FACTOR = 1.5
_DEDUP_MINHASH_TOKENS = 4
_DEDUP_SHINGLE_WORDS = 5


def sample_per_label(
    df: DataFrame, label_col: str, value_col: str, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` distinct values per label by hash into a scratch table `(label, value)`.

    Rows with a null label or value are dropped. Each label is prefiltered to slightly more than the limit before the
    values are shuffled, so skewed labels are safe.
    """
    non_null = df.select(
        F.col(label_col).alias("label"), F.col(value_col).alias("value")
    ).dropna()
    label_counts = write_scratch_table(
        df.groupBy(F.col(label_col).alias("label")).count(), "label-counts"
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64("value"), 11) / 2.0**53
    candidates = (
        non_null.join(label_counts, "label")
        .filter(hash_fraction * F.col("count") < _OVERSAMPLING_FACTOR * max_per_label)
        .drop("count")
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(hash_fraction))
    sample = (
        candidates.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_per_label)
    )
    return write_scratch_table(sample.drop("place"), "sample")


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_per_label: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_per_label` documents per label into a scratch table `(example, label, text)`.

    Near-duplicates within a label are deduplicated so that models do not overfit to their incidental wording. If
    several texts share a key, the lexicographically greatest is used.
    """
    sampled_keys = sample_per_label(labels, label_col, key_col, max_per_label)
    texts = docs.select(
        F.col(key_col).alias("value"), F.col(text_col).alias("text")
    ).dropna()
    labelled_texts = texts.join(F.broadcast(sampled_keys), "value").withColumn(
        "example", F.xxhash64("label", "value")
    )
    sample = write_scratch_table(
        labelled_texts.groupBy("example", "label").agg(F.max("text").alias("text")),
        "labelled",
    )

    def compute_dedup_tokens(batch: pa.Array) -> tuple:
        return (
            compute_minhash_sketches(build_shingle_sets(batch, _DEDUP_SHINGLE_WORDS))[
                :, :_DEDUP_MINHASH_TOKENS
            ].tolist(),
        )

    tokens = map_texts(
        docs.sparkSession,
        "text",
        compute_dedup_tokens,
        {"tokens": pa.list_(pa.int32())},
    )["tokens"]
    duplicates = (
        sample.select("example", "label", F.explode(tokens).alias("token"))
        .withColumn(
            "original", F.min("example").over(Window.partitionBy("label", "token"))
        )
        .filter("example != original")
    )
    return write_scratch_table(
        sample.join(duplicates, "example", "left_anti"), "examples"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def adam_minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a loss using Adam with linear learning rate decay to zero, clipping weights to at least `floor`."""
    weights = initial_weights.astype(float)
    first_moment = np.zeros(len(initial_weights))
    second_moment = np.zeros(len(initial_weights))
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment += (gradient - first_moment) * max(0.1, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.05, 1 / step)
        weights = np.maximum(
            weights
            - learning_rate
            * (1 - step / num_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9),
            floor,
        )
    return weights
