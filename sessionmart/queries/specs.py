"""Reference SQL for each query, used by the tests to compute expected results.

The files in `sql/` use the DuckDB dialect and read the raw tables by name. They use naive approaches (windows over
whole groups, range joins, recursion), which keeps them independent of the Spark implementation.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMEZONE_PATTERN = rf"(Z|[+-]{_HOUR_MINUTE_PATTERN})"
_TIMESTAMP_PATTERN = rf"\d\d\d\d-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}(:[0-5]\d(\.\d{{1,9}})?)?{_TIMEZONE_PATTERN}?)?"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Macros that the SQL files call as `$name(argument, ...)`; `#1` is the placeholder for the first argument.
_SQL_MACROS = {
    "today": "DATE '2026-07-01'",
    "run_time": "TIMESTAMP '2026-07-01 12:00:00'",
    "key_text": "coalesce(#1, '_dbt_utils_surrogate_key_null_')",
    "key": "md5(coalesce(#1, '_dbt_utils_surrogate_key_null_'))",
    "time": (
        f"(CASE WHEN regexp_full_match(trim(#1, ' '), '{_TIMESTAMP_PATTERN}') AND trim(#1, ' ') >= '0001' "
        f"THEN try_cast(left(regexp_replace(trim(#1, ' '), '{_TIMEZONE_PATTERN}$', ''), 26) AS TIMESTAMP) END)"
    ),
    "number": (
        f"(CASE WHEN regexp_full_match(trim(#1, ' '), '{_NUMBER_PATTERN}') "
        "THEN try_cast(trim(#1, ' ') AS DECIMAL(#2, #3)) END)"
    ),
    # Decimal division returns a double in DuckDB, so ratios are rounded with integer arithmetic.
    "ratio": (
        "(sign(#1) * ((abs(#1 * 200)::HUGEINT * (10 ** #3)::BIGINT + #2 * 100) // (nullif(#2, 0) * 200))"
        "::DECIMAL(30, 0) * (10 ** (-#3))::DECIMAL(5, 4))::DECIMAL(38, #3)"
    ),
}

# Matches a relation name after FROM or JOIN. A suffix like `_until_20260101` limits it to data loaded before that date.
_RELATION_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+?)(_until_\d{8})?\b")


def render_sql(name: str) -> str:
    """Render `sql/<name>.sql` as a self-contained query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(name, "", ctes)
    clauses = ",\n".join(
        f"{relation} AS (\n{body}\n)" for relation, body in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _add_cte(name: str, cutoff_suffix: str, ctes: dict[str, str]) -> str:
    """Add the relation's CTE, if it needs one, after its dependencies. Return the name to reference it by."""
    sql_path = _SQL_DIR / f"{name}.sql"
    if sql_path.exists():
        body = re.sub(
            r"\$(\w+)\(([^()]*)\)", _expand_macro, sql_path.read_text().strip()
        )
        body = _RELATION_PATTERN.sub(
            lambda match: f"{match[1]} {_add_cte(match[2], match[3] or cutoff_suffix, ctes)}",
            body,
        )
        if cutoff_suffix:
            body = body.replace(_SQL_MACROS["today"], _cutoff_date_sql(cutoff_suffix))
    elif cutoff_suffix and name.startswith("raw_") and name != "raw_calendar":
        body = (
            f"SELECT * FROM {name} WHERE _loaded_at < {_cutoff_date_sql(cutoff_suffix)}"
        )
    else:
        return name
    ctes.setdefault(name + cutoff_suffix, body)
    return name + cutoff_suffix


def _cutoff_date_sql(cutoff_suffix: str) -> str:
    return f"strptime('{cutoff_suffix[-8:]}', '%Y%m%d')::DATE"


def _expand_macro(call: re.Match) -> str:
    arguments = call[2].split(", ")
    return re.sub(
        r"#(\d)",
        lambda placeholder: arguments[int(placeholder[1]) - 1],
        _SQL_MACROS[call[1]],
    )
