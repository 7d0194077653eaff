"""Two-stage language identification: predict the language family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM that separates two
related languages is trained on only those two, so it wastes no weight on the features they share.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.llm.batches import (
    iter_chunks,
    map_texts,
    offsets_to_segment_ids,
    prepare_workers,
    find_run_starts,
    to_byte_buffer,
)
from sessionmart.llm.training import sample_per_label, sigmoid
from sessionmart.llm.words import hash_multipliers

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 250

# ISO 639-1 language codes grouped by family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "balto-slavic": (
        "be",
        "bg",
        "bs",
        "cs",
        "hr",
        "lt",
        "lv",
        "mk",
        "pl",
        "ru",
        "sk",
        "sl",
        "sr",
        "uk",
    ),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "tl"),
}
_DEFAULT_FAMILY = "other"

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_EPOCHS = 8
_PENALTY = 10.0
_EXCERPT_WORDS = (2, 5, 12)
# Scales the sigmoid so that a text on the SVM margin gets 98% confidence.
_MARGIN_SLOPE = 4.0

# Map every ASCII byte except lowercase letters to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [value if value >= 128 or chr(value).islower() else 32 for value in range(256)],
    np.uint32,
)


class SparseFeatures(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes, in `combinations` order. A positive margin favours the first class."""

    entrants: list[str]
    machines: list[np.ndarray]

    def decide(
        self, features: SparseFeatures, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class and that class's lowest pairwise confidence, which breaks ties."""
        votes = np.zeros((len(self.entrants), n_texts))
        min_confidence = np.ones((len(self.entrants), n_texts))
        for (first, second), weights in zip(
            combinations(range(len(self.entrants)), 2), self.machines, strict=True
        ):
            margins = np.bincount(
                features.rows, weights[features.columns] * features.values, n_texts
            )
            for class_id, class_margins in ((first, margins), (second, -margins)):
                votes[class_id] += class_margins > 0
                min_confidence[class_id] = np.minimum(
                    min_confidence[class_id], sigmoid(_MARGIN_SLOPE * class_margins)
                )
        predictions = np.argmax(2 * votes + min_confidence, axis=0)
        return (
            np.array(self.entrants, object)[predictions],
            min_confidence[predictions, np.arange(n_texts)],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.within:
            return languages, scores
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        features = _extract_features(texts)
        families, family_scores = self.families.decide(features, len(texts))
        for family in set(families[has_letter]):
            in_family = has_letter & (families == family)
            mask = in_family[features.rows]
            labels, confidence = self.within[family].decide(
                SparseFeatures(*(arr[mask] for arr in features)), len(texts)
            )
            languages[in_family], scores[in_family] = (
                labels[in_family],
                (family_scores * confidence)[in_family],
            )
        return languages, scores


def fit_language_model(
    docs: DataFrame,
    max_per_language: int = DOCUMENTS_PER_LANGUAGE,
    families: Mapping[str, Collection[str]] = LANGUAGE_FAMILIES,
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on up to `max_per_language` distinct texts per language, training each SVM in its own task.

    Rows with a null text or label are ignored. Languages missing from `families` are grouped into a default family.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sample = sample_per_label(docs, label_col, text_col, max_per_language)
    languages = sorted(
        name for (name,) in sample.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} has more than {MAX_LANGUAGES} values; are they languages?"
        )

    language_to_family = {
        language: family for family, members in families.items() for language in members
    }
    by_family: dict[str, list[str]] = {}
    for language in languages:
        by_family.setdefault(
            language_to_family.get(language, _DEFAULT_FAMILY), []
        ).append(language)
    class_pairs = list(combinations(by_family.values(), 2))
    class_pairs += [
        ([first], [second])
        for members in by_family.values()
        for first, second in combinations(members, 2)
    ]
    svm_weights = iter(_train_pairwise_svms(sample, class_pairs))

    def build_ovo(classes: list[str]) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            classes, [next(svm_weights) for _ in combinations(classes, 2)]
        )

    return LanguageModel(
        build_ovo(list(by_family)),
        {family: build_ovo(langs) for family, langs in by_family.items()},
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, the product of the family and language confidences.

    Null texts and texts without letters get `und` and 0, as do all texts if the model was trained on no languages.
    Exact ties go to the language that sorts first.
    """
    return docs.withColumns(_prediction_columns(docs.sparkSession, model, text_col))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, predicted as a `wanted` language (default: any trained one) with at least `min_score`."""
    predictions = _prediction_columns(docs.sparkSession, model, text_col)
    known_languages = [
        language
        for classifier in model.within.values()
        for language in classifier.entrants
    ]
    is_wanted = predictions["lang_pred"].isin(
        known_languages if wanted is None else list(wanted)
    )
    return docs.filter(is_wanted & (predictions["score"] >= min_score))


def _prediction_columns(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> dict[str, Column]:
    broadcast_model = spark.sparkContext.broadcast(model)
    fields = {"lang_pred": pa.string(), "score": pa.float64()}
    return map_texts(
        spark, text_col, lambda chunk: broadcast_model.value.predict(chunk), fields
    )


def _extract_features(texts: pa.Array) -> SparseFeatures:
    """Return square roots of byte 2- to 4-gram frequencies, so rows have unit norm and no repeated word dominates."""
    data, offsets = to_byte_buffer(
        pc.utf8_lower(texts), ending=" " * (_MAX_NGRAM_LENGTH - 1)
    )
    normalized = _BYTE_NORMALIZATION_TABLE.take(data)
    row_keys = offsets_to_segment_ids(offsets).astype(np.uint32) << _FEATURE_BITS
    ngrams, keys = np.zeros(len(data), np.uint32), []
    # N-grams are indexed by their last byte, so a text's first n-grams include the previous text's space padding.
    for lag, multiplier in enumerate(
        hash_multipliers(_MAX_NGRAM_LENGTH).astype(np.uint32)
    ):
        ngrams = ngrams << 8 | np.roll(normalized, lag)
        keys.append(row_keys | ((ngrams * multiplier) >> (32 - _FEATURE_BITS)))
    sorted_keys = np.sort(np.concatenate(keys[1:]))
    starts = find_run_starts(sorted_keys)
    unique_keys = sorted_keys[starts]
    rows = (unique_keys >> _FEATURE_BITS).astype(np.intp)
    columns = unique_keys & ((1 << _FEATURE_BITS) - 1)
    frequencies = (
        np.diff(starts, append=len(sorted_keys))
        / ((_MAX_NGRAM_LENGTH - 1) * np.diff(offsets))[rows]
    )
    return SparseFeatures(rows, columns, np.sqrt(frequencies, dtype=np.float32))


def _train_pairwise_svms(
    sample: DataFrame, class_pairs: list[tuple[list[str], list[str]]]
) -> list[np.ndarray]:
    """Train one SVM per pair of language lists and return the weights in the same order."""
    if not class_pairs:
        return []
    pair_labels = [
        {"duel": pair_id, "label": language, "sign": sign}
        for pair_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair, strict=True)
        for language in languages
    ]
    weights_df = (
        sample.join(
            F.broadcast(
                sample.sparkSession.createDataFrame(pa.Table.from_pylist(pair_labels))
            ),
            "label",
        )
        .repartition(len(class_pairs), "duel")
        .groupBy("duel")
        .applyInArrow(_train_svm, "duel long, weights binary")
    )
    return [
        np.frombuffer(weights, np.float32)
        for _, weights in sorted(weights_df.collect())
    ]


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a linear SVM by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).

    The training set is augmented with short excerpts of each text so that margins are meaningful for short texts.
    """
    examples, rng = examples.sort_by(
        [("label", "ascending"), ("value", "ascending")]
    ), np.random.default_rng(0)
    texts = [
        variant
        for text in examples["value"].to_pylist()
        for variant in (text, *_sample_excerpts(text, rng))
    ]
    signs = np.repeat(examples["sign"].to_numpy(), 1 + len(_EXCERPT_WORDS))
    vectors = []
    for chunk in iter_chunks(pa.array(texts)):
        rows, columns, values = _extract_features(chunk)
        split_indices = find_run_starts(rows)[1:]
        vectors += zip(
            np.split(columns, split_indices),
            np.split(values, split_indices),
            strict=True,
        )

    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = np.zeros(len(texts))
    ridge = 1 / (2 * _PENALTY)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(texts)):
            (columns, values), sign, dual = vectors[i], signs[i], duals[i]
            gradient = sign * (weights.take(columns) @ values) - 1 + ridge * dual
            if step := max(-gradient / (1 + ridge), -dual):
                duals[i] += step
                weights[columns] += step * sign * values
    return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})


def _sample_excerpts(text: str, rng: np.random.Generator) -> list[str]:
    words = text.split()
    starts = [
        rng.integers(max(len(words) - length, 0) + 1) for length in _EXCERPT_WORDS
    ]
    return [
        " ".join(words[start : start + length])
        for start, length in zip(starts, _EXCERPT_WORDS, strict=True)
    ]
