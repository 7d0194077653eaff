"""Helpers for writing small raw tables and comparing results."""

import uuid
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from sessionmart.plans.builds import AUDIT_COLUMNS
from sessionmart.sources.feeds import FEEDS, Feed

_LINES_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "line_no": pa.int64(),
        "feed": pa.string(),
        "delivered_at": pa.timestamp("us"),
        "line_text": pa.string(),
    }
)


def version(
    raw_id: str | None,
    loaded: str = "2026-06-30T00:00",
    file: str = "a",
    **values: str | None,
) -> dict:
    """Build one version of a raw record. Omitted columns are written as null."""
    return {
        "raw_id": raw_id,
        "_loaded_at": datetime.fromisoformat(loaded),
        "_filename": file,
        **values,
    }


def make_delivery(
    object_key: str, lines: list[str], delivered_at: str = "2026-07-01T10:00"
) -> list[dict]:
    """Build the `landing_lines` rows for one file. The feed name is the first path segment of `object_key`."""
    metadata = {
        "object_key": object_key,
        "feed": object_key.partition("/")[0],
        "delivered_at": datetime.fromisoformat(delivered_at),
    }
    return [
        {**metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def append_feed(source_dir: Path | str, feed: Feed, rows: list[dict]) -> None:
    columns = {
        **dict.fromkeys(feed.columns, pa.string()),
        "_loaded_at": pa.timestamp("us"),
        "_filename": pa.string(),
    }
    _append_parquet(
        source_dir, feed.table, pa.Table.from_pylist(rows, pa.schema(columns))
    )


def append_lines(source_dir: Path | str, lines: list[dict]) -> None:
    _append_parquet(
        source_dir, "landing_lines", pa.Table.from_pylist(lines, _LINES_SCHEMA)
    )


def write_source(
    source_dir: Path, lines: list[dict] | None = None, **rows_by_feed: list[dict]
) -> str:
    """Write a complete source directory with the given rows per feed and a 2020-2030 calendar, and return its path."""
    for feed in FEEDS:
        append_feed(source_dir, feed, rows_by_feed.get(feed.name, []))
    append_lines(source_dir, lines or [])
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(4018)]
    _append_parquet(
        source_dir,
        "raw_calendar",
        pa.Table.from_pylist([_calendar_row(day) for day in days]),
    )
    return str(source_dir)


def rows_of(frame: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    return _arrow_to_multiset((frame.select(*columns) if columns else frame).toArrow())


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring audit columns."""
    actual = actual.drop(*AUDIT_COLUMNS)
    expected = expected.drop(*AUDIT_COLUMNS)
    assert actual.dtypes == expected.dtypes
    assert rows_of(actual) == rows_of(expected)


def run_sql(source_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in a source directory."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(frame: DataFrame, source_dir: Path | str, sql: str) -> None:
    actual = frame.toArrow()
    expected = run_sql(source_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = _arrow_to_multiset(actual)
    expected_rows = _arrow_to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"over {source_dir}: surplus {unexpected[:3]}, missing {missing[:3]}"


def get_final_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_plan_metric(frame: DataFrame, operator: str, metric: str) -> int:
    """Execute the DataFrame and sum `metric` over all nodes named `operator` in its final plan."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        children = node.children()
        node_value = node.metrics().apply(metric).value() if name == operator else 0
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    frame.collect()
    return sum_subtree(frame._jdf.queryExecution().executedPlan())


def capture_write_metrics(monkeypatch, operator: str, metric: str) -> list[int]:
    """Patch Parquet writes to append each DataFrame's `sum_plan_metric` result to the returned list."""
    totals = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        totals.append(sum_plan_metric(writer._df, operator, metric))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return totals


def _arrow_to_multiset(table: pa.Table) -> Counter:
    """Convert an Arrow table to a multiset of tuples, rounding floats to 12 significant digits for comparison."""
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return Counter(
        tuple(
            float(f"{cell:.12g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )


def _append_parquet(source_dir: Path | str, table_name: str, table: pa.Table) -> None:
    table_dir = Path(source_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(table, table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def _calendar_row(day: date) -> dict[str, str]:
    values = {
        "date_key": f"{day:%Y%m%d}",
        "date_value": day,
        "year": day.year,
        "quarter_num": (day.month + 2) // 3,
        "month_num": day.month,
        "week_num": day.isocalendar().week,
        "day_of_week": day.isoweekday(),
        "is_weekend": day.isoweekday() > 5,
        "month_name": f"{day:%B}",
        "year_month": f"{day:%Y-%m}",
    }
    return {name: str(value) for name, value in values.items()}
