"""Finds and masks credentials in text, using only Spark's built-in functions and no shuffle.

Three regexes match known credential formats. Other secrets are detected by entropy: a sliding window scans each long
run of a character class and reports spans of high Shannon entropy, unless the run matches the allow-list.
"""

import codecs
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.arrays import bind, prefix_scan
from sessionmart.functions.columns import ColumnOrName, as_column

# Known credential formats: a value assigned to a sensitive name, a cloud access key, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = r"[0-9a-f]{32,}"
MIN_ASSIGNED_VALUE_LENGTH = 8
PATTERN_KINDS = ("assign", "access", "hex")

MASK = "[SECRET]"

# Entropy uses fixed-point integers (millionths of a bit) so incremental updates do not accumulate rounding error.
_UNITS_PER_BIT = 1_000_000
# Each substring call scans from the start of the string. At four bytes per code point, a slice costs only its length.
_FIXED_WIDTH_ENCODING = "UTF-32"


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags `window` consecutive characters from `alphabet` with at least `bits` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    bits: float


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=32, bits=3.2),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        bits=4.0,
    ),
)

# Known false positives of the entropy scan. Each pattern must match the whole run.
ALLOW_LIST = (
    r"[0-9]+",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(0123456789|abcdefghij|example|placeholder|changeme).*",
    # Identifiers, slugs and paths: words and numbers delimited by a case change or a separator.
    r"([A-Za-z][a-z]{2,20}+|[a-z]{1,2}(?=[/_-])|[A-Z]{2,20}+(?![a-z0-9])|[0-9]{1,8}+(?![A-Za-z])|[/_-])++",
)


def with_secrets(
    docs: DataFrame,
    text: str = "text",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` column with the spans returned by `find_secrets`."""
    return docs.withColumn("secrets", find_secrets(text, char_classes, allow))


def find_secrets(
    text: ColumnOrName,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of `(kind, start, end, value_start)` spans, with zero-based, end-exclusive code point offsets.

    A span covers the whole match; for assignments, `value_start` is the offset of the value. Spans of different kinds
    may overlap. They are sorted by start, then by kind in the order of `PATTERN_KINDS` and `char_classes`. The
    allow-list does not apply to the three credential regexes. Null or empty text has no spans.
    """
    content = F.coalesce(as_column(text), F.lit(""))
    spans_by_kind = [
        _find_assignment_spans(content),
        _find_match_spans(content, ACCESS_KEY_PATTERN),
        _find_match_spans(content, HEX_STRING_PATTERN),
    ]
    spans_by_kind += [
        _find_high_entropy_spans(content, char_class, allow)
        for char_class in char_classes
    ]
    kinds = F.lit([*PATTERN_KINDS, *(char_class.kind for char_class in char_classes)])
    ranked_spans = F.transform(
        F.array(*spans_by_kind),
        lambda spans, rank: F.transform(
            spans, lambda span: _named_struct(start=span.start, rank=rank, span=span)
        ),
    )
    return F.transform(
        F.sort_array(F.flatten(ranked_spans)),
        lambda entry: _named_struct(
            kind=kinds[entry.rank],
            start=entry.start,
            end=entry.span.end,
            value_start=entry.span.value_start,
        ),
    )


def mask_secrets(
    text: ColumnOrName,
    mask: str = MASK,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Replace each secret value, or group of overlapping values, with `mask`. Null input returns null."""
    content = as_column(text)

    def replace_spans(value_spans: Column, running_max_ends: Column) -> Column:
        def build_segment(text_bytes: Column, span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            return F.when(
                span.start >= previous_end,
                F.concat(
                    _decode_substring(text_bytes, previous_end, span.start), F.lit(mask)
                ),
            )

        encoded = F.encode(content, _FIXED_WIDTH_ENCODING)
        segments = bind(
            encoded,
            lambda text_bytes: F.transform(
                value_spans, lambda span, index: build_segment(text_bytes, span, index)
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            F.substr(content, F.array_max(running_max_ends) + 1),
        )

    def apply_mask(value_spans: Column) -> Column:
        masked_text = bind(
            prefix_scan(value_spans.end, F.greatest),
            lambda running_max_ends: replace_spans(value_spans, running_max_ends),
        )
        return F.when(F.size(value_spans) > 0, masked_text).otherwise(content)

    spans = find_secrets(content, char_classes, allow)
    return bind(
        F.sort_array(
            F.transform(
                spans, lambda span: _named_struct(start=span.value_start, end=span.end)
            )
        ),
        apply_mask,
    )


def _decode_substring(text_bytes: Column, start: Column, end: Column) -> Column:
    """Decode a slice of `_FIXED_WIDTH_ENCODING` text. Prepend a byte order mark, since the decoder strips the first."""
    slice_bytes = F.substr(text_bytes, 4 * start + 1, 4 * (end - start))
    return F.decode(
        F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), _FIXED_WIDTH_ENCODING
    )


def _find_assignment_spans(text: Column) -> Column:
    def to_span(match: Column) -> Column:
        return _span_struct(
            match.start,
            match.end,
            match.end - F.length(F.regexp_extract(match.value, ASSIGNMENT_PATTERN, 2)),
        )

    spans = F.transform(_find_matches(text, ASSIGNMENT_PATTERN), to_span)
    return F.filter(
        spans, lambda span: span.end - span.value_start >= MIN_ASSIGNED_VALUE_LENGTH
    )


def _find_match_spans(text: Column, pattern: str) -> Column:
    return F.transform(
        _find_matches(text, pattern), lambda match: _span_struct(match.start, match.end)
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow: Sequence[str]
) -> Column:
    def scan_run(run: Column) -> Column:
        symbols = F.transform(
            F.split(run.value, ""),
            lambda char: F.position(char, F.lit(char_class.alphabet)),
        )
        relative_spans = bind(
            symbols, lambda symbol_ids: _scan_entropy_windows(symbol_ids, char_class)
        )
        return F.transform(
            relative_spans,
            lambda span: _span_struct(run.start + span.start, run.start + span.end),
        )

    runs = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow)
    return F.flatten(
        F.transform(
            F.filter(runs, lambda run: ~run.value.rlike(rf"\A(?:{allow_pattern})\z")),
            scan_run,
        )
    )


def _scan_entropy_windows(symbols: Column, char_class: CharacterClass) -> Column:
    """Return the `(start, end)` spans covered by high-entropy windows in an array of 1-based symbol ids.

    A window of w symbols with counts c has entropy log w - (sum of c log c) / w. The sum is tracked as `mass`, and
    each step updates only the terms for the entering and leaving symbols. The window starts out filled with the
    padding symbol 0.
    """
    window_size = char_class.window
    terms = [
        round(count * log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window_size + 1)
    ]
    term_deltas = F.lit(
        [after - before for before, after in zip(terms, terms[1:], strict=False)]
    )
    max_mass = round(
        window_size * (log2(window_size) - char_class.bits) * _UNITS_PER_BIT
    )

    def advance_window(state: Column, end: Column) -> Column:
        entering = symbols[end - 1]
        leaving = F.coalesce(F.get(symbols, end - 1 - window_size), F.lit(0))
        mass_delta = (
            term_deltas[state.counts[entering]] - term_deltas[state.counts[leaving] - 1]
        )
        mass = state.mass + F.when(entering == leaving, 0).otherwise(mass_delta)
        counts = F.transform(
            state.counts,
            lambda count, symbol: count
            + (symbol == entering).cast("int")
            - (symbol == leaving).cast("int"),
        )
        is_high_entropy = (end >= window_size) & (mass <= max_mass)
        starts_new_span = end - window_size > state.last.end
        current_span = _named_struct(
            start=F.when(starts_new_span, end - window_size).otherwise(
                state.last.start
            ),
            end=end,
        )
        return _named_struct(
            counts=counts,
            mass=mass,
            last=F.when(is_high_entropy, current_span).otherwise(state.last),
            earlier=F.when(
                is_high_entropy & starts_new_span,
                F.concat(state.earlier, F.array(state.last)),
            ).otherwise(state.earlier),
        )

    sentinel_span = _named_struct(start=F.lit(-1), end=F.lit(-1))
    initial_state = _named_struct(
        counts=F.concat(
            F.array(F.lit(window_size)),
            F.array_repeat(F.lit(0), len(char_class.alphabet)),
        ),
        mass=F.lit(terms[window_size]).cast("long"),
        last=sentinel_span,
        earlier=F.array(sentinel_span),
    )
    spans = F.aggregate(
        F.sequence(F.lit(1), F.size(symbols)),
        initial_state,
        advance_window,
        lambda state: F.concat(state.earlier, F.array(state.last)),
    )
    return F.filter(spans, lambda span: span.end > 0)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost, non-overlapping matches as `(value, start, end)`, deriving offsets from match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: _named_struct(
                value=value, start=end - F.length(value), end=end
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _span_struct(
    start: Column, end: Column, value_start: Column | None = None
) -> Column:
    return _named_struct(
        start=start, end=end, value_start=start if value_start is None else value_start
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
