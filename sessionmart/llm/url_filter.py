"""URL filtering with allow/block rules, falling back to logistic regression when no rule matches.

Uses only built-in Spark functions. Features are hashed character n-grams of the host and path. Each training step is a
single aggregation, and scoring is a single row-level expression with no shuffle.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.arrays import bind
from sessionmart.functions.columns import ColumnOrName
from sessionmart.llm.training import sample_per_label
from sessionmart.session import write_scratch_table

ALLOW, BLOCK = "allow", "block"
URLS_PER_LABEL = 2000

_NUM_FEATURES = 1 << 13
_NGRAM_LENGTHS = (3, 4, 5)
# Feature vectors have roughly unit norm, so the loss curvature is at most 1/4 and a learning rate of 4 is stable.
_STEPS, _RATE, _RIDGE = 40, 4.0, 1e-4


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: Sequence[float]

    def block_score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        return bind(_extract_features(host, path, len(self.weights)), self.probability)

    def probability(self, features: Column) -> Column:
        def sum_weights(weights: Column) -> Column:
            return F.aggregate(
                features, F.lit(0.0), lambda acc, feature: acc + weights[feature]
            )

        weights_array = F.from_json(
            F.lit(json.dumps([round(weight, 6) for weight in self.weights])),
            "array<double>",
        )
        return 1 / (
            1 + F.exp(-bind(weights_array, sum_weights) / F.sqrt(F.size(features)))
        )


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host from the first `://` up to `/`, `?` or `#`. Empty if null or without `://`."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL is null or has no `://`."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def label_by_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Return `(url, verdict)` for URLs that match a rule, for training a model that generalises to other URLs."""
    verdict = _longest_matching_rule(
        rules, extract_host(url_col), extract_path(url_col)
    )["verdict"]
    return pages.select(F.col(url_col).alias("url"), verdict.alias("verdict")).dropna()


def fit_url_model(
    labelled_urls: DataFrame,
    max_per_verdict: int = URLS_PER_LABEL,
    url_col: str = "url",
    verdict_col: str = "verdict",
) -> UrlModel:
    """Train on up to `max_per_verdict` URLs per class: allowed and blocked. Nulls and other verdicts are ignored.

    Uses Nesterov accelerated gradient descent. If the training data has only one class, the model always predicts that
    class. With no training data, it allows every URL.
    """
    sample = sample_per_label(
        labelled_urls.filter(F.col(verdict_col).isin(ALLOW, BLOCK)),
        verdict_col,
        url_col,
        max_per_verdict,
    )
    features = _extract_features(
        extract_host("value"), extract_path("value"), _NUM_FEATURES
    )
    examples = sample.select(
        (F.col("label") == BLOCK).cast("double").alias("blocked"),
        features.alias("features"),
    )
    # The sample size is bounded, so coalesce to one partition to avoid a shuffle on each step.
    examples = write_scratch_table(examples, "urls").coalesce(1)
    num_examples = examples.count()

    weights = lookahead = [0.0] * _NUM_FEATURES
    for step in range(_STEPS if num_examples else 0):
        gradient = _compute_loss_gradient(examples, UrlModel(lookahead))
        new_weights = [
            weight - _RATE * (gradient.get(feature, 0) / num_examples + _RIDGE * weight)
            for feature, weight in enumerate(lookahead)
        ]
        lookahead = [
            new + step / (step + 3) * (new - old)
            for new, old in zip(new_weights, weights, strict=True)
        ]
        weights = new_weights
    return UrlModel(weights)


def with_url_verdict(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule` (the longest match, or null), the model's `block_score` and `verdict`.

    A matching rule determines the verdict; otherwise, URLs scoring above `threshold` are blocked. Block rules win ties
    on length. A URL that is null or has no `://` gets an empty host and path and is classified by the model.
    """
    host = F.col("host")
    path = F.col("path")
    score = F.col("block_score")
    rule = _longest_matching_rule(rules, host, path)
    return (
        pages.withColumns(
            {"host": extract_host(url_col), "path": extract_path(url_col)}
        )
        .withColumns(
            {"rule": rule["name"], "block_score": model.block_score(host, path)}
        )
        .withColumn(
            "verdict",
            F.coalesce(
                rule["verdict"], F.when(score > threshold, BLOCK).otherwise(ALLOW)
            ),
        )
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = (
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _compute_loss_gradient(examples: DataFrame, model: UrlModel) -> dict[int, float]:
    """Return the gradient of the total logistic loss for each feature present in `examples`."""
    error = (model.probability(F.col("features")) - F.col("blocked")) / F.sqrt(
        F.size("features")
    )
    feature_errors = examples.withColumn("error", error).select(
        F.explode("features").alias("feature"), "error"
    )
    return dict(feature_errors.groupBy("feature").sum("error").collect())


def _extract_features(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of host and path n-grams, namespaced by part, plus bucket 0 as the intercept."""

    def hash_ngrams(part: str, value: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), value, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(part), ngram), F.lit(num_buckets))
        )

    parts = {"host": host, "path": path}
    hashed_ngrams = [
        hash_ngrams(part, value, length)
        for part, value in parts.items()
        for length in _NGRAM_LENGTHS
    ]
    return F.array_distinct(F.concat(F.array(F.lit(0)), *hashed_ngrams))
