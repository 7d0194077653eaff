"""Profiling of raw string data: missing values, value frequencies and nonstandard timestamp formats."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmart.functions.casts import safe_timestamp
from sessionmart.functions.time_formats import detect_timestamp
from sessionmart.sources.bronze import Bronze
from sessionmart.sources.feeds import FEEDS, Feed


def profile_text(df: DataFrame, table_name: str) -> DataFrame:
    """Compute the null count, blank count and maximum length of each string column in a single pass."""
    profile_exprs = [f"""named_struct(
            'column_name', '{name}',
            'row_count', count(*),
            'null_count', count(*) - count(`{name}`),
            'blank_count', count_if(trim(`{name}`) = ''),
            'max_length', max(length(`{name}`))
        )""" for name, dtype in df.dtypes if dtype == "string"]
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").selectExpr(
        f"'{table_name}' AS table_name", "inline(profiles)"
    )


def profile_raw_values(df: DataFrame, cleaners: Mapping[str, Column]) -> DataFrame:
    """Return each distinct raw value in the given columns with its cleaned value and row count.

    `cleaners` maps each column name to an expression over that column, evaluated per distinct value rather than per row.
    """
    value_counts_df = (
        df.unpivot([], list(cleaners), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumns(dict.fromkeys(cleaners, F.col("raw_value")))
    )
    clean_value = F.coalesce(
        *(
            F.when(F.col("column_name") == name, cleaner)
            for name, cleaner in cleaners.items()
        )
    )
    return value_counts_df.select(
        "column_name", "raw_value", clean_value.alias("clean_value"), "row_count"
    )


def recover_timestamps(bronze: Bronze, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the non-null raw timestamps that silver cannot parse, with their detected format and parsed value.

    There is one row per table, column and distinct raw value, so the result can be joined to bronze as a repair lookup.
    """
    raw_value_dfs = [
        bronze.read(feed)
        .unpivot(
            [], [*feed.time_columns, *feed.date_columns], "column_name", "raw_value"
        )
        .selectExpr(f"'{feed.table}' AS table_name", "*")
        for feed in feeds
    ]
    group_keys = ["table_name", "column_name", "raw_value"]
    return (
        reduce(DataFrame.union, raw_value_dfs)
        .filter(F.isnotnull("raw_value") & safe_timestamp("raw_value").isNull())
        .groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"))
        .withColumn("reading", detect_timestamp("raw_value"))
        .select(*group_keys, "reading.*", "row_count")
    )
