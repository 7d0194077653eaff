"""Heuristic quality rules and a linear-chain conditional random field (CRF) for boilerplate detection.

A document must first pass a length rule and a repetition rule. The CRF then labels its lines jointly, using both each
line's features and its neighbours, and the fraction of content determines whether the document is kept.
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
    segment_sums,
)
from sessionmart.llm.training import sample_labelled_texts, adam_minimize
from sessionmart.llm.words import WORD_PATTERN, Words, byte_class, mix64, word_count
from sessionmart.operators.lookup import join_lookup

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
DOCUMENTS_PER_LABEL = 2000

# Each line feature is binned at these edges, and each bin has its own weight.
FEATURE_BIN_EDGES = {
    "words": (2, 3, 5, 8, 12, 18, 27, 40, 80),
    "bytes_per_word": (3, 4, 5, 6, 7, 8, 10, 14),
    "sign_share": (0.005, 0.02, 0.04, 0.07, 0.1, 0.2),
    "capital_share": (0.02, 0.05, 0.1, 0.25, 0.5),
    "digit_share": (0.005, 0.05, 0.15, 0.3, 0.5),
    "repeated_word_share": (0.05, 0.2, 0.4, 0.6, 0.8),
    "share_of_text": (0.01, 0.03, 0.1, 0.25, 0.5, 0.9),
    "ends_a_sentence": (1,),
    "is_repeated": (1,),
    "lines_before": (1, 2),
    "lines_after": (1, 2, 3),
}

_BIN_OFFSETS = lengths_to_offsets(
    [len(edges) + 1 for edges in FEATURE_BIN_EDGES.values()]
)
_SYMBOLS = byte_class(b"#*$%&|<>")
_PUNCTUATION = byte_class(string.punctuation.encode()) & ~byte_class(b".,'-")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
_SENTENCE_ENDS = byte_class(b".!?\"'")
_UTF8_CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_TEMPLATE_DOCUMENTS = 3
_FIRST_SENTENCE_PATTERN = r"(?m)^(.{20,}?[.!?]) .{80,}"
_LINES_PER_CHAIN = 50
_STEPS, _RATE, _RIDGE = 80, 0.3, 1.0


class Lines:
    """The non-blank lines in a chunk of texts.

    `bounds` holds each text's line offsets, `word_bounds` each line's word offsets, and `numbers` each line's original
    line number within its text, counting blank lines.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        newlines = np.flatnonzero(words.data == ord("\n"))
        word_offsets = np.concatenate([[0], np.searchsorted(words.starts, newlines)])
        non_blank = np.flatnonzero(np.diff(word_offsets))
        self.word_bounds = np.append(word_offsets[non_blank], len(words.starts))
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.owners = offsets_to_segment_ids(self.bounds)
        self.numbers = (
            non_blank - np.searchsorted(newlines, words.text_bounds)[self.owners]
        )
        self.sizes = segment_sums(words.lengths, self.word_bounds)
        line_codes = (
            pc.split_pattern(texts, "\n")
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()[non_blank]
        )
        self.identities = self.owners.astype(np.int64) << 32 | line_codes

    def count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each line that match `byte_mask`, which must not include whitespace."""
        positions = np.flatnonzero(byte_mask.take(self.words.data))
        return np.diff(
            np.searchsorted(positions, self.words.starts[self.word_bounds[:-1]]),
            append=len(positions),
        )

    def features(self) -> np.ndarray:
        """Return each line's global bin index for every feature in `FEATURE_BIN_EDGES`."""
        words = self.words
        word_counts = np.diff(self.word_bounds)
        line_indices = np.arange(len(self.owners))
        hashes = words.hashes()
        repeats_previous = np.concatenate([[False], hashes[1:] == hashes[:-1]])[
            : len(hashes)
        ]
        repeats_previous[self.word_bounds[:-1]] = False
        raw_features = {
            "words": word_counts,
            "bytes_per_word": self.sizes / word_counts,
            "sign_share": self.count_bytes(_PUNCTUATION) / self.sizes,
            "capital_share": self.count_bytes(_CAPITALS) / self.sizes,
            "digit_share": self.count_bytes(_DIGITS) / self.sizes,
            "repeated_word_share": segment_sums(repeats_previous, self.word_bounds)
            / word_counts,
            "share_of_text": self.sizes
            / segment_sums(self.sizes, self.bounds)[self.owners],
            "ends_a_sentence": _SENTENCE_ENDS[
                words.data[words.ends[self.word_bounds[1:] - 1] - 1]
            ],
            "is_repeated": _is_duplicated(self.identities),
            "lines_before": line_indices - self.bounds[self.owners],
            "lines_after": self.bounds[self.owners + 1] - 1 - line_indices,
        }
        bins = [
            np.searchsorted(edges, raw_features[name], side="right")
            for name, edges in FEATURE_BIN_EDGES.items()
        ]
        return np.column_stack(bins) + _BIN_OFFSETS[:-1]


@dataclass(frozen=True)
class LineModel:
    """CRF over content (0) and boilerplate (1). `weights` score label 1 per bin; `transitions` score label pairs."""

    weights: np.ndarray
    transitions: np.ndarray

    def label(self, lines: Lines) -> np.ndarray:
        """Predict whether each line is boilerplate."""
        scores = self.weights[lines.features()].sum(axis=1).tolist()
        offsets = lines.bounds.tolist()
        paths = (
            self.best_path(scores[start:end])
            for start, end in zip(offsets, offsets[1:], strict=False)
        )
        return np.array([label for path in paths for label in path], bool)

    def best_path(self, scores: list[float]) -> list[bool]:
        """Return the Viterbi path for one text, given each line's boilerplate score. Ties go to content."""
        if not scores:
            return []
        (stay_content, leave_content), (leave_boilerplate, stay_boilerplate) = (
            self.transitions.tolist()
        )
        content_score = 0.0
        boilerplate_score = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_content = (
                content_score + stay_content,
                boilerplate_score + leave_boilerplate,
            )
            to_boilerplate = (
                content_score + leave_content,
                boilerplate_score + stay_boilerplate,
            )
            backpointers.append(
                (to_content[1] > to_content[0], to_boilerplate[1] > to_boilerplate[0])
            )
            content_score = max(to_content)
            boilerplate_score = max(to_boilerplate) + score
        path = [boilerplate_score > content_score]
        for backpointer in reversed(backpointers):
            path.append(backpointer[path[-1]])
        return path[::-1]


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = DOCUMENTS_PER_LABEL,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
) -> LineModel:
    """Fit the CRF on up to `max_per_label` documents each labelled good (1) and bad (0); other labels are ignored.

    Line labels come from weak supervision: every line of a bad document is boilerplate, as is any line shared by at
    least three unrelated documents in the sample. Texts under `MIN_WORDS` are skipped, since their lines may be fine.
    Each good document is augmented with a copy whose long lines are truncated at a sentence boundary, so that texts are
    not penalized just for being short. With no labelled lines, the model predicts content for everything.
    """
    sample = sample_labelled_texts(
        docs,
        labels.filter(F.col(label_col).isin(0, 1)),
        label_col,
        max_per_label,
        key_col,
        text_col,
    )
    truncated = F.when(
        F.col("label") == 1, F.regexp_replace("text", _FIRST_SENTENCE_PATTERN, "$1")
    )
    sample = (
        sample.select(
            "example",
            "label",
            F.posexplode(F.array("text", truncated)).alias("form", "text"),
        )
        .filter(word_count("text") >= MIN_WORDS)
        .withColumn("chain", F.xxhash64("example", "form"))
    )
    lines = sample.select(
        "chain",
        "example",
        "label",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    lines = lines.filter(F.col("line").rlike(WORD_PATTERN)).withColumn(
        "line", F.xxhash64("line")
    )
    doc_frequencies = lines.groupBy("line").agg(
        F.count_distinct("example").alias("documents")
    )
    line_labels = join_lookup(lines, doc_frequencies, ["line"]).selectExpr(
        "chain",
        "number",
        f"int(label = 0 OR documents >= {_TEMPLATE_DOCUMENTS}) AS mark",
    )

    def extract_features(chunk: pa.Array) -> tuple:
        parsed = Lines(chunk)
        features = to_list_array(
            parsed.features().ravel(),
            len(FEATURE_BIN_EDGES) * np.arange(len(parsed.owners) + 1),
        )
        return to_list_array(parsed.numbers, parsed.bounds), to_list_array(
            features, parsed.bounds
        )

    fields = {
        "number": pa.list_(pa.int32()),
        "features": pa.list_(pa.list_(pa.int16())),
    }
    feature_df = sample.withColumns(
        map_texts(docs.sparkSession, "text", extract_features, fields)
    )
    table = (
        feature_df.select("chain", F.inline(F.arrays_zip(*fields)))
        .join(line_labels, ["chain", "number"])
        .toArrow()
    )
    table = table.sort_by([("chain", "ascending"), ("number", "ascending")])
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_BIN_EDGES))
    )
    _, lengths = np.unique(table["chain"].to_numpy(), return_counts=True)
    return fit_crf(features, table["mark"].to_numpy(), lengths_to_offsets(lengths))


def fit_crf(features: np.ndarray, labels: np.ndarray, offsets: np.ndarray) -> LineModel:
    """Fit a CRF to the line sequences delimited by `offsets`, maximizing the L2-regularized conditional likelihood."""
    positions = (
        np.arange(len(labels)) - offsets[offsets_to_segment_ids(offsets)]
    ) % _LINES_PER_CHAIN
    # Forward-backward is vectorized across sequences; long ones are split to limit the number of time steps.
    steps = [
        np.flatnonzero(positions == position)
        for position in range(1, positions.max(initial=0) + 1)
    ]
    non_initial = np.flatnonzero(positions)
    n_bins = _BIN_OFFSETS[-1]
    pair_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        transitions = np.exp(params[n_bins:].reshape(2, 2))
        emissions = np.column_stack(
            [np.ones(len(labels)), np.exp(params[features].sum(axis=1))]
        )
        forward = _normalize_rows(emissions)
        backward = np.ones_like(emissions)
        for idx in steps:
            forward[idx] = _normalize_rows(
                forward[idx - 1] @ transitions * emissions[idx]
            )
        for idx in reversed(steps):
            backward[idx - 1] = _normalize_rows(
                (backward[idx] * emissions[idx]) @ transitions.T
            )
        errors = _normalize_rows(forward * backward)[:, 1] - labels
        pairs = (
            forward[non_initial - 1, :, None]
            * transitions
            * (emissions * backward)[non_initial, None, :]
        )
        weight_grad = np.bincount(
            features.ravel(), np.repeat(errors, features.shape[1]), n_bins
        )
        return (
            np.append(
                weight_grad,
                _normalize_rows(pairs.reshape(-1, 4)).sum(axis=0) - pair_counts,
            )
            + _RIDGE * params
        )

    fitted = adam_minimize(compute_gradient, np.zeros(n_bins + 4), _STEPS, _RATE)
    return LineModel(fitted[:n_bins], fitted[n_bins:].reshape(2, 2))


def with_quality(
    docs: DataFrame, model: LineModel, min_content: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, CRF line labels and the filter decision.

    - `n_words`, `word_chars`, `n_symbols`: counts of whitespace-separated words, their code points, and `#*$%&|<>`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated word 5-gram
    - `boilerplate_lines`: zero-based line numbers; `content_share`: the remaining lines' fraction of `word_chars`
    - `base_failed`: the text has fewer than 10 words, or more than 20% of them are repeated
    - `kept`: the text passes both rules and `content_share` is at least `min_content`

    Null or blank texts get zero for every metric and are not kept.
    """

    def compute_metrics(chunk: pa.Array) -> tuple:
        lines = Lines(chunk)
        is_boilerplate = model.label(lines)
        line_chars = lines.sizes - lines.count_bytes(_UTF8_CONTINUATION_BYTES)
        word_chars = segment_sums(line_chars, lines.bounds)
        return (
            np.diff(lines.words.bounds),
            word_chars,
            segment_sums(lines.count_bytes(_SYMBOLS), lines.bounds),
            np.diff(lines.bounds)
            - np.bincount(np.unique(lines.identities) >> 32, minlength=len(chunk)),
            _count_repeated_words(lines.words),
            to_list_array(
                lines.numbers[is_boilerplate],
                lengths_to_offsets(is_boilerplate)[lines.bounds],
            ),
            segment_sums(line_chars * ~is_boilerplate, lines.bounds)
            / np.maximum(word_chars, 1),
        )

    fields = dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    fields |= {"boilerplate_lines": pa.list_(pa.int32()), "content_share": pa.float64()}
    metrics = map_texts(docs.sparkSession, text_col, compute_metrics, fields)
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
    )
    fails_rules = (metrics["n_words"] < MIN_WORDS) | is_repetitive
    passes_filter = ~fails_rules & (metrics["content_share"] >= min_content)
    return docs.withColumns(
        metrics | {"base_failed": fails_rules, "kept": passes_filter}
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_hashes, is_complete = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(is_complete)
    repeated_starts = starts[
        _is_duplicated(
            (ngram_hashes + mix64(offsets_to_segment_ids(words.bounds)))[starts]
        )
    ]
    is_covered = np.zeros(len(ngram_hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.bounds)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
