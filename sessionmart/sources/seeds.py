"""Small static tables: CSV lookup files with declared types, and rows defined in code."""

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionmart.functions.casts import (
    safe_boolean,
    safe_date,
    safe_decimal,
    safe_integer,
    safe_timestamp,
)

# By default Spark also reads quoted empty fields as null. A sentinel that appears in no file keeps the two distinct.
_NULL_SENTINEL = "\uffff"

_TYPE_PARSERS = {
    "string": F.col,
    "int": lambda column: safe_integer(column).try_cast("int"),
    "bigint": safe_integer,
    "boolean": safe_boolean,
    "date": safe_date,
    "timestamp_ntz": safe_timestamp,
}


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header as raw strings, without schema inference. Cast it with `with_declared_types`.

    Empty fields are null unless quoted, and quoted fields may contain line breaks.
    """
    return spark.read.csv(
        path, header=True, escape='"', multiLine=True, nullValue=_NULL_SENTINEL
    )


def with_declared_types(
    raw_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Select the declared columns case-insensitively and cast them to their types. Invalid values become null."""
    source_columns = {name.lower(): name for name in raw_df.columns}
    if missing_columns := [
        name for name in column_types if name.lower() not in source_columns
    ]:
        raise ValueError(f"The seed lacks the columns {', '.join(missing_columns)}.")
    return raw_df.select(
        *(
            _parse_as_type(f"`{source_columns[name.lower()]}`", data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def _parse_as_type(column: str, data_type: str) -> Column:
    if decimal_match := re.fullmatch(r"decimal\((\d+), *(\d+)\)", data_type):
        return safe_decimal(column, int(decimal_match[1]), int(decimal_match[2]))
    if data_type not in _TYPE_PARSERS:
        raise ValueError(f"A seed column cannot have the type {data_type}.")
    return _TYPE_PARSERS[data_type](column)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan so reading them starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
