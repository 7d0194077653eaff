"""Test secret scanning against reference regexes and entropy recomputed for each sliding window.

All credentials in this module are dummy test values.
"""

import random
import re
import string
from collections import Counter
from hashlib import sha256
from math import log2

from sessionmart.llm import queries, secret_scan
from sessionmart.llm.secret_scan import CHARACTER_CLASSES, mask_secrets, with_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm_without_a_shuffle,
    in_order,
    make_texts_df,
    with_clashing_columns,
)

RANDOM_KEY = "q8Zr2LxV7bN0aKc5TyW1mJd9HfS3"
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def reference_pattern_spans(text: str) -> list[tuple[int, int, int]]:
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(secret_scan.ASSIGNMENT_PATTERN, text, re.ASCII)
        if len(m[2]) >= 8
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    return spans + [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]


def reference_entropy_spans(text: str) -> list[tuple[int, int, int]]:
    spans = []
    for kind_index, char_class in enumerate(CHARACTER_CLASSES, start=3):
        mask, width = [" "] * len(text), char_class.window
        for start in range(len(text) - width + 1):
            counts = Counter(text[start : start + width])
            entropy = -sum(
                count / width * log2(count / width) for count in counts.values()
            )
            if set(counts) <= set(char_class.alphabet) and entropy >= char_class.bits:
                mask[start : start + width] = "x" * width
        spans += [
            (m.start(), kind_index, m.end()) for m in re.finditer("x+", "".join(mask))
        ]
    return spans


def format_spans(spans: list[tuple[int, int, int]]) -> list[str]:
    kinds = [
        *secret_scan.PATTERN_KINDS,
        *(char_class.kind for char_class in CHARACTER_CLASSES),
    ]
    return [
        f"{kinds[kind_index]}:{start}:{end}" for start, kind_index, end in sorted(spans)
    ]


def scan_texts(spark, texts: list[str | None], **options) -> list[list[str]]:
    rows = in_order(
        with_secrets(
            with_clashing_columns(make_texts_df(spark, texts), "secrets", "start"),
            **options,
        )
    )
    return [
        [f"{span['kind']}:{span['start']}:{span['end']}" for span in row["secrets"]]
        for row in rows
    ]


def test_random_texts_match_brute_force(spark):
    rng = random.Random(3)
    literals = [
        "token",
        "API_KEY",
        "PassWd",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "a" * 30,
        "short",
    ]
    alphabets = [
        "0123456789abcdef",
        string.ascii_uppercase + string.digits,
        string.ascii_letters + "+/_-",
    ]

    def random_fragment() -> str:
        return rng.choice(
            [
                *literals,
                *(
                    "".join(rng.choices(alphabet, k=rng.randint(7, 60)))
                    for alphabet in alphabets
                ),
            ]
        )

    texts = [
        "".join(random_fragment() for _ in range(rng.randint(1, 40)))
        for _ in range(150)
    ]
    assert scan_texts(spark, texts, allow=()) == [
        format_spans(reference_pattern_spans(text) + reference_entropy_spans(text))
        for text in texts
    ]


def test_respects_detection_thresholds_and_allowlist(spark):
    cases = {
        "😀 token=1234567": [],
        "😀 token=12345678": ["assign:2:16"],
        "token: token: abcdefghij": [],
        "AKIA" + "A" * 11: [],
        "AKIA" + "A" * 12: ["access:0:16"],
        "0" * 31: [],
        "0123456789" * 4: ["hex:0:40"],
        f"see {RANDOM_KEY}.": ["entropy_base64:4:32"],
        f"{RANDOM_KEY}EXAMPLE": [],
        HEX_KEY.upper(): ["entropy_hex:0:40"],
        "TheQuickBrownFoxJumpsOverLazyDogs docs/why-jumping-quickly_vexes/2024": [],
    }
    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_handles_edge_cases_and_texts_with_many_secrets(spark):
    actual = scan_texts(spark, [*EDGE_CASE_TEXTS, "secret=abcdefgh " * 5000])
    assert actual[:-1] == [
        ["hex:0:300000"] if text and text.startswith("aaa") else []
        for text in EDGE_CASE_TEXTS
    ]
    assert actual[-1] == [
        f"assign:{start}:{start + 15}" for start in range(0, 80_000, 16)
    ]
    assert scan_texts(spark, []) == []


def test_masks_each_value_once_and_preserves_surrounding_text(spark):
    cases = {
        f'é token = "{HEX_KEY}" and {RANDOM_KEY}': 'é token = "[SECRET]" and [SECRET]',
        f"{HEX_KEY} 😀 passwd:x.{HEX_KEY}.{HEX_KEY}.y end": "[SECRET] 😀 passwd:[SECRET] end",
        f"\ufeff{HEX_KEY}\ufeff\x00{HEX_KEY}\ufeff": "\ufeff[SECRET]\ufeff\x00[SECRET]\ufeff",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    masked_df = make_texts_df(spark, list(cases)).withColumn(
        "text", mask_secrets("text")
    )
    assert [row["text"] for row in in_order(masked_df)] == list(cases.values())


def test_large_credential_dump_is_fully_masked(spark):
    dump_df = make_texts_df(spark, ["usér 😀 secret=abcdefgh\n" * 50_000])
    assert (
        dump_df.select(mask_secrets("text")).first()[0]
        == "usér 😀 secret=[SECRET]\n" * 50_000
    )


def test_sample_corpus_matches_reference_patterns(spark, data_dir):
    source = str(data_dir / "sf0.01")
    result = queries.find_secret_spans(spark, source)
    assert_runs_in_the_jvm_without_a_shuffle(result)
    for row, document in zip(
        in_order(result),
        in_order(queries.read_table(spark, source, "documents")),
        strict=True,
    ):
        expected = format_spans(reference_pattern_spans(document["text"]))
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)
        assert set(expected) <= set(row["spans"].split(","))
