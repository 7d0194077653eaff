"""Surrogate keys. Each key is a hash of the source ID, so foreign keys can be computed without a lookup join."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.functions.columns import ColumnOrName, as_column

# Null placeholder and delimiter for the hash input. Changing either would break keys already in use downstream.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"

_HASH_FUNCTIONS = {"md5": F.md5, "sha256": lambda text: F.sha2(text, 256)}


def surrogate_key(
    *id_cols: ColumnOrName,
    algorithm: Literal["md5", "sha256"] = "md5",
    null_token: str = NULL_TOKEN
) -> Column:
    """Return the hex digest of one or more ID columns, without normalizing them. The result is never null."""
    parts = [
        F.coalesce(as_column(id_col).cast("string"), F.lit(null_token))
        for id_col in id_cols
    ]
    return _HASH_FUNCTIONS[algorithm](
        parts[0] if len(parts) == 1 else F.concat_ws(SEPARATOR, *parts)
    )


def nullable_surrogate_key(source_id: ColumnOrName) -> Column:
    """Return the surrogate key for an optional foreign key, preserving nulls."""
    return F.when(as_column(source_id).isNotNull(), surrogate_key(source_id))
