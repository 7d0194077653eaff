"""String cleaning helpers. Trimming removes only spaces, and case conversion is Unicode-aware."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName

# A word starts after ASCII whitespace or punctuation, except an apostrophe, a backtick or an equals sign.
WORD_START_PATTERN = r"(?<=[\s\p{Punct}&&[^'`=]])"


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim a string and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_label(text: ColumnOrName, default: str) -> Column:
    """Lowercase a label and fill nulls with `default`. Padded or empty labels are kept so quality checks flag them."""
    return F.coalesce(F.lower(text), F.lit(default))


def title_case(
    text: ColumnOrName, word_start_pattern: str = WORD_START_PATTERN
) -> Column:
    """Capitalize each word. Unlike Spark's `initcap`, this treats punctuation as a word boundary: `Mary-Jane`."""

    def capitalize(word: Column) -> Column:
        first_char = F.substring(word, 1, 1)
        # Lowercase the whole word, since Unicode case mapping can depend on context and change the string length.
        return F.concat(
            F.upper(first_char),
            F.substr(F.lower(word), F.length(F.lower(first_char)) + 1),
        )

    return F.array_join(F.transform(F.split(text, word_start_pattern), capitalize), "")
