"""Test URL rules against hand-written cases, and the classifier on unseen hosts. All URLs are synthetic."""

import random

import pytest

from sessionmart.llm import queries
from sessionmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    fit_url_model,
    with_url_verdict,
)
from sessionmart.sources.seeds import literal_table
from tests.llm.corpus import (
    assert_runs_in_the_jvm_without_a_shuffle,
    random_words,
    with_clashing_columns,
)
from tests.support import to_multiset, rows_of

LABELLED_SCHEMA = "url string, verdict string"
PERMISSIVE_MODEL = UrlModel([-1.0])


def make_pages_df(spark, *urls: str | None):
    df = literal_table(spark, [(url,) for url in urls], "url string")
    return with_clashing_columns(df, "host", "rule", "verdict")


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/fr/" + "é" * 200_000
    cases = {
        "https://example.com/en/a": ("example.com", "/en/a", "example.com/en/", BLOCK),
        "https://Blog.EXAMPLE.com/en/?q=/x": (
            "blog.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com?next=https://x.net/es/": ("example.com", "", None, ALLOW),
        "https://É.NET:80/es/\n": ("É.net:80", "/es/\n", None, ALLOW),
        f"x://net{long_path}": ("net", long_path, "net/fr/", BLOCK),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = with_url_verdict(
        make_pages_df(spark, *cases, *cases), PERMISSIVE_MODEL, queries.URL_RULES
    )
    assert rows_of(classified_df, "url", "host", "path", "rule", "verdict") == {
        (url, *expected): 2 for url, expected in cases.items()
    }
    assert with_url_verdict(make_pages_df(spark), PERMISSIVE_MODEL).isEmpty()


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "test", "/ad")]
    assert rows_of(
        with_url_verdict(
            make_pages_df(spark, "http://a.test/ad"), PERMISSIVE_MODEL, rules
        ),
        "verdict",
    ) == to_multiset((BLOCK,))


def test_model_classifies_unseen_hosts_by_lexical_features(spark):
    rng = random.Random(20)
    url_templates = {
        "http://{}casino.test/{}": BLOCK,
        "http://{}.test/free-pills/{}": BLOCK,
        "http://{}news.test/{}": ALLOW,
        "http://{}.test/history-of-the-casino/{}": ALLOW,
    }
    rows = [
        (template.format(*random_words(rng, 2).split()), verdict)
        for _ in range(80)
        for template, verdict in url_templates.items()
    ]
    model = fit_url_model(
        literal_table(
            spark,
            [*rows[:200], (None, BLOCK), ("http://a.test/", None)],
            LABELLED_SCHEMA,
        )
    )
    classified_df = with_url_verdict(
        make_pages_df(spark, *(url for url, _ in rows[200:])), model
    )
    assert rows_of(classified_df, "url", "verdict") == to_multiset(*rows[200:])


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("http://a.test/", BLOCK)], BLOCK)]
)
def test_model_handles_empty_or_single_class_training_data(spark, rows, verdict):
    model = fit_url_model(literal_table(spark, rows, LABELLED_SCHEMA))
    assert rows_of(
        with_url_verdict(make_pages_df(spark, "http://b.test/", None), model), "verdict"
    ) == {(verdict,): 2}


def test_classifies_sample_pages_in_jvm_without_shuffle(spark, data_dir):
    result = queries.classify_urls(spark, str(data_dir / "sf0.001"))
    assert_runs_in_the_jvm_without_a_shuffle(result)
    assert set(rows_of(result, "verdict")) == {(ALLOW,), (BLOCK,)}
