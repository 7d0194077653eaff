"""Near-duplicate detection as a self-join of documents on the Jaccard similarity of their word n-grams.

Identical shingle sets are deduplicated first. The chosen-path search then generates candidate sets, and only their
texts are re-read and compared exactly, so there are no false positives.

Words are split on whitespace and matched exactly. A text shorter than the shingle length yields a single shingle of
all its words. A text with no words, including a null text, matches nothing.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.columns import unique_column_name
from sessionmart.llm.batches import map_texts
from sessionmart.llm.chosen_path import ChosenPath
from sessionmart.llm.overlaps import find_exact_components
from sessionmart.llm.words import build_shingle_sets, compute_minhash_sketches
from sessionmart.operators.lookup import join_lookup
from sessionmart.operators.sieve import split_by_bloom_filter
from sessionmart.session import write_scratch_table

SHINGLE_WORDS = 5
BLOCK_SIZE = 500
DEFAULT_SEARCH = ChosenPath()

_SET_FIELDS = {
    "digest": pa.binary(),
    "size": pa.int64(),
    "sketch": pa.list_(pa.int32()),
}


def cluster_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = DEFAULT_SEARCH,
    shingle_words: int = SHINGLE_WORDS,
    block_size: int = BLOCK_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the `key`, `class_id` and `n_links` for each row of `docs`.

    Two rows are linked if their similarity meets the search threshold. `n_links` counts the other rows a row is linked
    to, including exact duplicates. A cluster is a connected component, and its `class_id` is its lowest key. Keys may
    be duplicated or null (nulls sort first); each row is treated as a separate document. Other columns are ignored.

    `block_size` limits how many documents one task compares and does not affect recall.
    """
    clustered = _assign_clusters(
        docs, search, shingle_words, block_size, key, text, counted=True
    )
    return clustered.select(
        F.col("row.key").alias(key), F.col("first.key").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = DEFAULT_SEARCH,
    shingle_words: int = SHINGLE_WORDS,
    block_size: int = BLOCK_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the lowest key in each cluster, preserving all columns.

    If several rows have the same key and text, an arbitrary one is kept.
    """
    row_id_col = unique_column_name(docs, "row")
    duplicates = (
        _assign_clusters(
            docs, search, shingle_words, block_size, key, text, counted=False
        )
        .groupBy(F.col("row").alias(row_id_col), F.expr("row != first AS goes"))
        .count()
        .filter("goes OR count > 1")
    )
    duplicates = write_scratch_table(duplicates, "surplus")
    candidates, unique = split_by_bloom_filter(
        docs.withColumn(row_id_col, _row_id(key, text)), duplicates, [row_id_col]
    )
    deduplicated = candidates.dropDuplicates([row_id_col]).join(
        duplicates.filter("goes"), row_id_col, "left_anti"
    )
    return unique.drop(row_id_col).union(deduplicated.drop(row_id_col))


def _row_id(key: str, text: str) -> Column:
    """Build a row id from the key and a hash of the text, since keys may be duplicated or null."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))


def _assign_clusters(
    docs: DataFrame,
    search: ChosenPath,
    shingle_words: int,
    block_size: int,
    key: str,
    text: str,
    counted: bool,
) -> DataFrame:
    """Return each document's row id (`row`), the lowest row id in its cluster (`first`) and, if `counted`, `n_links`."""

    def compute_set_fields(chunk: pa.Array) -> tuple:
        shingle_sets = build_shingle_sets(chunk, shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return (
            digests,
            [len(shingles) for shingles in shingle_sets],
            list(compute_minhash_sketches(shingle_sets)),
        )

    texts = docs.select(_row_id(key, text).alias("row"), F.col(text).alias("text"))
    sketched_texts = texts.withColumns(
        map_texts(docs.sparkSession, "text", compute_set_fields, _SET_FIELDS)
    )
    sketches = write_scratch_table(sketched_texts.drop("text"), "sketches")
    distinct_sets = write_scratch_table(_deduplicate_shingle_sets(sketches), "sets")

    stars = search.stars(distinct_sets.select("set_id", "sketch"))
    leaders = stars.groupBy("set_id").agg(F.min("head").alias("leader"))
    members = write_scratch_table(
        leaders.join(distinct_sets, "set_id").select(
            "set_id", "leader", "copies", "size", "row"
        ),
        "members",
    )
    components = find_exact_components(
        members, stars, texts, search.threshold, shingle_words, block_size, counted
    )

    linked_sets = write_scratch_table(
        components.join(members.select("set_id", "row"), "set_id"), "linked"
    )
    clusters = join_lookup(
        linked_sets.drop("row"),
        linked_sets.groupBy("component").agg(F.min("row").alias("first")),
        ["component"],
    )
    assignments = (
        distinct_sets.join(clusters, "set_id", "left")
        .withColumn("first", F.coalesce("first", "row"))
        .drop("row")
    )
    count_exprs = (
        ["coalesce(copies - 1, 0) + coalesce(linked_copies, 0) AS n_links"]
        if counted
        else []
    )
    return join_lookup(
        sketches.select("row", "digest"), assignments, ["digest"]
    ).selectExpr("row", "coalesce(first, row) AS first", *count_exprs)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set with its lowest row id. Set ids follow the digests, so their order is random."""
    return (
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("row").alias("row"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
