"""Test fingerprint digests and distances against a byte-by-byte reference implementation."""

import random
from math import log2

from pyspark.sql import functions as F

from sessionmart.llm.fingerprints import (
    TRIPLETS,
    fingerprint_distance,
    fingerprint_similarity,
    with_fingerprint,
)
from sessionmart.llm.words import hash_multipliers
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    random_words,
    make_texts_df,
    with_clashing_columns,
)


def reference_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 256
    padded = data + bytes(4)
    for (a, b, c), multiplier in zip(
        TRIPLETS, hash_multipliers(len(TRIPLETS)).tolist(), strict=True
    ):
        for i in range(len(data)):
            counts[
                (padded[i + a] << 16 | padded[i + b] << 8 | padded[i + c])
                * multiplier
                % 2**32
                >> 24
            ] += 1
    quartiles = sorted(counts)[63:192:64]
    header = [
        int(8 * log2(1 + len(data))),
        *(16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]),
    ]
    quartile_codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return f"{bytes(header).hex()}{int(quartile_codes, 4):0128x}"


def reference_distance(left: bytes, right: bytes) -> int:
    distance = sum(
        weight * abs(a - b)
        for weight, a, b in zip((6, 3, 3), left, right, strict=False)
    )
    for a, b in zip(left[3:], right[3:], strict=True):
        distance += sum(
            (0, 1, 2, 6)[abs((a >> shift & 3) - (b >> shift & 3))]
            for shift in (0, 2, 4, 6)
        )
    return min(distance, 600)


def test_digests_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        random_words(random.Random(9), 180_000, "de"),
    ]
    rows = in_order(
        with_fingerprint(
            with_clashing_columns(make_texts_df(spark, texts), "fingerprint")
        )
    )
    assert [row["fingerprint"] for row in rows] == [
        reference_digest(text) for text in texts
    ]
    assert set(rows[0]["fingerprint"]) == {"0"}
    assert with_fingerprint(make_texts_df(spark, [])).isEmpty()


def test_distances_match_reference(spark):
    rng = random.Random(10)
    digests = [rng.randbytes(67) for _ in range(100)]
    pairs = [
        (a, bytes(rng.randrange(256) if rng.random() < n / 99 else x for x in a))
        for n, a in enumerate(digests)
    ]
    rows = [(n, a.hex(), b.hex()) for n, (a, b) in enumerate(pairs)] + [
        (100, digests[0].hex(), None)
    ]
    result_df = literal_table(
        spark, rows, "doc_id long, a string, b string"
    ).withColumn("apart", fingerprint_distance("a", "b"))
    assert [row["apart"] for row in in_order(result_df)] == [
        reference_distance(*pair) for pair in pairs
    ] + [None]


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng = random.Random(11)
    original = random_words(rng, 400)[:2000]
    replacement = random_words(rng, 400, "es")
    texts = [
        original[: 2000 - num_replaced] + replacement[:num_replaced]
        for num_replaced in (0, 40, 600, 2000)
    ]
    docs_df = with_fingerprint(
        with_fingerprint(make_texts_df(spark, texts)), F.lit(original), "original"
    )
    scores = [
        row["score"]
        for row in in_order(
            docs_df.withColumn(
                "score", fingerprint_similarity("original", "fingerprint")
            )
        )
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] >= 0
