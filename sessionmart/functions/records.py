"""Strict line parsers for source files. Each returns the fields as a string array, or null for a malformed line.

Spark's CSV and JSON readers are permissive: they close unterminated quotes and ignore trailing text after an object.
The bronze layer must contain only what the source actually sent, so malformed lines must be detected, not repaired.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.functions.arrays import bind, prefix_scan
from sessionmart.functions.columns import ColumnOrName, as_column

# An RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes, commas or line breaks.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_line"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# In order: a flat object with no numbers; the text through the next number; one token (string, bracket or other text).
_PLAIN_OBJECT = rf'\A\s*+\{{(?:{_STRING}|[^"\d\[{{]++)*+\z'
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+){_NUMBER}'
_TOKEN = rf'{_STRING}|[\[\]{{}}]|[^"\[\]{{}}]++'
_ESCAPES = {"\\": r"\\", '"': r"\"", "\t": r"\t", "\r": r"\r", "\n": r"\n"}


def parse_csv_fields(line: ColumnOrName, field_count: int) -> Column:
    """Parse a well-formed CSV record with exactly `field_count` fields. Unquoted empty fields become null.

    `line` must exclude its line terminator: any unquoted carriage return, even a trailing one, makes it malformed.
    """

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).when(field != "", field)

    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({CSV_FIELD_PATTERN}),")
    )
    is_valid = line.rlike(
        rf"^{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )
    return F.when(is_valid, F.transform(fields, unquote))


def parse_json_fields(line: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Extract `field_names` from a line containing exactly one JSON object.

    Strings are unescaped, and all other values keep their raw text. Spark's parser reformats numbers and nested values
    and rejects very long numbers, so the line is validated with every number replaced by 0, then parsed with numbers
    and nested values quoted as strings.
    """
    line = as_column(line)
    is_valid = _parse_json_object(
        F.regexp_replace(line, _NEXT_NUMBER, "$1 0 "), field_names
    ).isNotNull()
    return _parse_json_object(
        F.when(line.rlike(_PLAIN_OBJECT), line).when(
            is_valid, _quote_json_values(line)
        ),
        field_names,
    )


def _quote_json_values(valid_json: Column) -> Column:
    """Quote each top-level number, array and object value as a string, preserving its raw text."""

    def depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )

    def rewrite_token(token: Column, depth_after: Column) -> Column:
        escaped = token
        for character, escape in _ESCAPES.items():
            escaped = F.replace(escaped, F.lit(character), F.lit(escape))
        return (
            F.when(
                (depth_after == 2) & (depth_delta(token) == 1),
                F.concat(F.lit('"'), token),
            )
            .when(
                (depth_after == 1) & (depth_delta(token) == -1),
                F.concat(token, F.lit('"')),
            )
            .when(depth_after >= 2, escaped)
            .when(token.startswith('"'), token)
            .otherwise(F.regexp_replace(token, _NUMBER, '"$0"'))
        )

    def rebuild_json(tokens: Column) -> Column:
        return F.array_join(
            F.zip_with(
                tokens,
                prefix_scan(F.transform(tokens, depth_delta), operator.add),
                rewrite_token,
            ),
            "",
        )

    return bind(F.regexp_extract_all(valid_json, F.lit(_TOKEN), 0), rebuild_json)


def _parse_json_object(line: Column, field_names: Sequence[str]) -> Column:
    """Parse `[<line>, <sentinel>]`. The sentinel is the second element only if the line contains exactly one value."""
    schema_ddl = ", ".join(
        f"`{name}`: string" for name in [*field_names, _END_SENTINEL]
    )

    def parse(text: Column) -> Column:
        sentinel = F.xxhash64(text).cast("string")
        wrapped = F.concat(
            F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"'), sentinel, F.lit('"}]')
        )

        def extract_fields(parsed: Column) -> Column:
            record = F.get(parsed, 0)
            is_single_object = record.isNotNull() & (
                F.get(parsed, 1)[_END_SENTINEL] == sentinel
            )
            return F.when(
                is_single_object, F.array(*(record[name] for name in field_names))
            )

        return bind(
            F.from_json(wrapped, f"array<struct<{schema_ddl}>>", _STRICT_JSON_OPTIONS),
            extract_fields,
        )

    return bind(line, parse)
