"""Small test corpora. All text is synthetic, including the languages."""

import random

from pyspark.sql import DataFrame, SparkSession

from sessionmart.sources.seeds import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er ing st on ed wh ly".split(),
    "de": "sch er ung st ein ge pf ü".split(),
    "fr": "eau que le é ou ment ç ai".split(),
    "es": "ción que la ñ os ado rr ez".split(),
}

# Edge-case inputs that commonly break text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 345 !",
    "\x00 nul\x00 \x1c\x85\xa0  wide　spaces",
    "naïve İstanbul ǅ 😀😀 é 漢字 <|endoftext|> don't",
    "line\nline\n\n  \nline \nline\r\nline",
    "a" * 300_000,
    "one two three four five " * 20_000,
]


def random_words(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def random_paragraph(rng: random.Random, num_sentences: int, lang: str = "en") -> str:
    return " ".join(
        f"{random_words(rng, rng.randint(6, 14), lang).capitalize()}."
        for _ in range(num_sentences)
    )


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return literal_table(spark, list(enumerate(texts)), "doc_id long, text string")


def with_clashing_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names need quoting or collide with an operator's internal columns."""
    return rows.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in ("dotted.name", *names))
    )


def in_order(rows: DataFrame) -> list[dict]:
    return rows.toArrow().sort_by("doc_id").to_pylist()


def assert_runs_in_the_jvm_without_a_shuffle(rows: DataFrame) -> None:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "Exchange"))
