"""Toxicity classification with multiple-instance learning: learn sentence-level scores from document-level labels.

A logistic model scores each sentence from its terms (lowercased words and their prefix stems). Sentence probabilities
are combined with noisy-OR, so a document is toxic if any sentence is. Weights are constrained to be non-negative so
that benign text cannot offset toxic terms, and an L1 penalty keeps only the terms that explain many labels.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_texts,
    offsets_to_segment_ids,
)
from sessionmart.llm.training import sample_labelled_texts, adam_minimize, sigmoid
from sessionmart.llm.words import NOT_SPACE, Words, byte_class

DOCUMENTS_PER_LABEL = 4000
MAX_TERMS = 2000

_STEM_BYTES = range(4, 9)
_WORD_BYTES = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_SENTENCE_ENDS = byte_class(b".!?")
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_PREFILTER_MASK = (1 << 18) - 1

_INITIAL_BIAS = -7.0
_STEPS, _RATE, _PENALTY = 400, 0.3, 0.1
_DROPOUT = 0.3

_SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


class Sentences:
    """Sentence boundaries for a batch of texts, split at newlines and at `.`, `!` or `?` followed by whitespace.

    `bounds` holds the sentence offsets of each text, and `word_bounds` holds the word offsets of each sentence.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
            ),
            _WORD_BYTES,
        )
        terminators = np.flatnonzero(_SENTENCE_ENDS.take(words.data))
        breaks = np.concatenate(
            [
                terminators[~NOT_SPACE[words.data[terminators + 1]]],
                np.flatnonzero(words.data == ord("\n")),
            ]
        )
        self.word_bounds = np.union1d(0, np.searchsorted(words.starts, breaks))
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's sentence index and hash. A stem hashes differently from an identical whole word."""
        word_sentence_ids = offsets_to_segment_ids(self.word_bounds)
        term_groups = [(word_sentence_ids, self.words.hashes())]
        for stem_length in _STEM_BYTES:
            longer_word_ids = np.flatnonzero(self.words.lengths > stem_length)
            term_groups.append(
                (
                    word_sentence_ids[longer_word_ids],
                    ~self.words.hashes(stem_length)[longer_word_ids],
                )
            )
        sentence_ids, hashes = map(np.concatenate, zip(*term_groups, strict=True))
        return sentence_ids, hashes.view(np.int64)

    def mentions(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, vocabulary index) pairs in order. `vocabulary` must be sorted."""
        sentence_ids, hashes = self.terms()
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[vocabulary & _PREFILTER_MASK] = True
        candidates = np.flatnonzero(prefilter.take(hashes & _PREFILTER_MASK))
        term_ids = np.searchsorted(vocabulary, hashes[candidates]).clip(
            max=len(vocabulary) - 1
        )
        packed_pairs = (sentence_ids[candidates].astype(np.int64) << 32 | term_ids)[
            vocabulary[term_ids] == hashes[candidates]
        ]
        return np.divmod(np.unique(packed_pairs), 1 << 32)

    def spans(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Return each given sentence's start and end within its text, in code points, from first word to last."""
        words = self.words
        text_starts = words.text_bounds[
            offsets_to_segment_ids(self.bounds)[sentence_ids]
        ]
        first_word_ids = self.word_bounds[sentence_ids]
        last_word_ids = self.word_bounds[sentence_ids + 1] - 1
        offsets = np.array(
            [text_starts, words.starts[first_word_ids], words.ends[last_word_ids]]
        )
        offsets -= np.searchsorted(np.flatnonzero(words.data >> 6 == 0b10), offsets)
        return offsets[1:] - offsets[0]


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(
        self, texts: pa.Array, threshold: float
    ) -> tuple[np.ndarray, pa.ListArray]:
        sentences = Sentences(texts)
        doc_ids = offsets_to_segment_ids(sentences.bounds)
        sentence_ids, term_ids = sentences.mentions(self.vocabulary)
        logits = self.bias + np.bincount(
            sentence_ids, self.weights[term_ids], len(doc_ids)
        )
        doc_scores = -np.expm1(
            -np.bincount(doc_ids, np.logaddexp(0, logits), len(texts)).astype(float)
        )

        sentence_scores = sigmoid(logits)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_ids, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
        )
        flagged_ids = np.flatnonzero(
            (sentence_scores >= cutoffs[doc_ids]) & (logits > self.bias)
        )
        toxic_spans = pa.StructArray.from_arrays(
            [*sentences.spans(flagged_ids), sentence_scores[flagged_ids]],
            fields=list(_SENTENCE_TYPE),
        )
        return doc_scores, to_list_array(
            toxic_spans, np.searchsorted(flagged_ids, sentences.bounds)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = DOCUMENTS_PER_LABEL,
    max_terms: int = MAX_TERMS,
    label_col: str = "toxic",
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on up to `max_per_label` documents per class: toxic (1) and non-toxic (0). Other labels are ignored.

    The vocabulary is limited to the `max_terms` terms most strongly associated with toxic documents. Without toxic
    examples, the model flags nothing.
    """
    sample = sample_labelled_texts(
        docs,
        labels.filter(F.col(label_col).isin(0, 1)),
        label_col,
        max_per_label,
        key_col,
        text_col,
    )
    vocabulary = _select_toxic_terms(sample, max_terms)

    def extract_features(batch: pa.Array) -> tuple:
        sentences = Sentences(batch)
        sentence_ids, term_ids = sentences.mentions(vocabulary)
        offsets = np.searchsorted(sentence_ids, sentences.bounds)
        local_sentence_ids = (
            sentence_ids - sentences.bounds[offsets_to_segment_ids(offsets)]
        )
        return (
            np.diff(sentences.bounds),
            to_list_array(local_sentence_ids, offsets),
            to_list_array(term_ids, offsets),
        )

    fields = {
        "length": pa.int64(),
        "sentences": pa.list_(pa.int32()),
        "terms": pa.list_(pa.int32()),
    }
    features = sample.withColumns(
        map_texts(docs.sparkSession, "text", extract_features, fields)
    )
    parameters = _fit_noisy_or(
        features.drop("text").filter("length > 0").toArrow().sort_by("example"),
        len(vocabulary),
    )
    nonzero_ids = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        vocabulary[nonzero_ids], parameters[nonzero_ids], parameters[-1]
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (probability that any sentence is toxic), `predicted` (1 if `score >= threshold`) and `offending`.

    `offending` lists `(start, end, score)` for each sentence that meets the threshold, with offsets in code points. If
    only the combined score meets it, the highest-scoring sentence is listed. Null texts and texts with no words score 0.
    """
    fields = {"score": pa.float64(), "offending": pa.list_(_SENTENCE_TYPE)}
    prediction_cols = map_texts(
        docs.sparkSession,
        text_col,
        lambda batch: model.predict(batch, threshold),
        fields,
    )
    return docs.withColumns(
        prediction_cols
        | {"predicted": (prediction_cols["score"] >= threshold).cast("int")}
    )


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most associated with toxic documents by log-likelihood ratio and return their sorted hashes."""

    def extract_distinct_terms(batch: pa.Array) -> tuple:
        sentences = Sentences(batch)
        sentence_ids, hashes = sentences.terms()
        order = np.argsort(sentence_ids, kind="stable")
        hashes_by_doc = np.split(
            hashes[order], np.searchsorted(sentence_ids[order], sentences.bounds[1:-1])
        )
        return ([np.unique(doc_hashes) for doc_hashes in hashes_by_doc],)

    base_rate = sample.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    terms = map_texts(
        sample.sparkSession,
        "text",
        extract_distinct_terms,
        {"terms": pa.list_(pa.int64())},
    )["terms"]
    toxic_count = F.col("toxic")
    toxic_rate = F.col("toxic") / F.col("count")
    non_toxic_component = (F.col("count") - toxic_count) * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    log_likelihood_ratio = toxic_count * F.log(toxic_rate / base_rate) + F.coalesce(
        non_toxic_component, F.lit(0.0)
    )
    top_terms = (
        sample.select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("count"))
        .filter((toxic_count >= 2) & (toxic_rate > base_rate))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _fit_noisy_or(bags: pa.Table, term_count: int) -> np.ndarray:
    """Fit the noisy-OR model by L1-penalised maximum likelihood. Return the term weights followed by the bias.

    A frequent toxic term can fully explain a label, which prevents rarer co-occurring terms from being learned. To
    counter this, each step applies seeded dropout to the terms of toxic documents.
    """
    labels = bags["label"].to_numpy()
    offsets = lengths_to_offsets(bags["length"].to_numpy())
    doc_ids, local_sentence_ids = (
        offsets_to_segment_ids(offsets),
        bags["sentences"].combine_chunks(),
    )
    sentence_ids = local_sentence_ids.flatten().to_numpy() + np.repeat(
        offsets[:-1], local_sentence_ids.value_lengths().to_numpy()
    )
    term_ids = bags["terms"].combine_chunks().flatten().to_numpy()
    # Sentences with no vocabulary terms all have a logit equal to the bias, so only their count is needed.
    matched_ids, sentence_ids = np.unique(sentence_ids, return_inverse=True)
    doc_ids = doc_ids[matched_ids]
    unmatched_counts = np.diff(offsets) - np.bincount(doc_ids, minlength=len(labels))
    rng = np.random.default_rng(0)
    dropout_rates = _DROPOUT * (labels[doc_ids[sentence_ids]] == 1)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias = parameters[-1]
        keep_mask = rng.random(len(term_ids)) >= dropout_rates
        logits = bias + np.bincount(
            sentence_ids, parameters[term_ids] * keep_mask, len(matched_ids)
        )
        hazards = np.bincount(
            doc_ids, np.logaddexp(0, logits), len(labels)
        ) + unmatched_counts * np.logaddexp(0, bias)
        hazard_grad = np.where(labels == 1, -1 / np.expm1(hazards.clip(1e-12, 50)), 1)
        logit_grad = hazard_grad[doc_ids] * sigmoid(logits)
        bias_grad = logit_grad.sum() + hazard_grad @ unmatched_counts * sigmoid(bias)
        return np.append(
            np.bincount(term_ids, logit_grad[sentence_ids] * keep_mask, term_count)
            + _PENALTY,
            bias_grad,
        )

    zeros = np.zeros(term_count)
    return adam_minimize(
        compute_gradient,
        np.append(zeros, _INITIAL_BIAS),
        _STEPS,
        _RATE,
        floor=np.append(zeros, -np.inf),
    )
