"""Deletion masks for Parquet files: one bit marks each deleted row, so the rest need no rewrite or shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

POSITION_COLUMNS = ("_file_id", "_row_in_file")
MASK_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in ("_mask_file", "_mask_word", "_mask_bits")
    ]
)

_WORD = "shiftright(_row_in_file, 6)"
_BIT = "shiftleft(1L, int(_row_in_file & 63))"


def with_row_position(scan_df: DataFrame) -> DataFrame:
    """Add `POSITION_COLUMNS`. The file id hashes only the file and parent directory names, so a table can be moved."""
    file_id = "xxhash64(substring_index(_metadata.file_path, '/', -2))"
    return scan_df.selectExpr(
        "*", f"{file_id} AS _file_id", "_metadata.row_index AS _row_in_file"
    )


def build_deletion_mask(deleted_df: DataFrame) -> DataFrame:
    """Pack the row positions of `deleted_df` into a bitmap of 64-bit words."""
    grouped_by_word = deleted_df.groupBy(
        F.expr("_file_id AS _mask_file"), F.expr(f"{_WORD} AS _mask_word")
    )
    return grouped_by_word.agg(F.expr(f"bit_or({_BIT}) AS _mask_bits"))


def apply_deletion_masks(df: DataFrame, masks_df: DataFrame) -> DataFrame:
    """Filter out rows whose position is set in any deletion mask.

    The file id and word index are combined into one join key, and the file id is checked afterwards. With two join
    keys, every broadcast would allocate a full memory page on the driver (tens of megabytes), even for a few entries.
    """
    word_condition = f"(_file_id ^ {_WORD}) = (_mask_file ^ _mask_word) AND (_file_id ^ _mask_file) = 0"
    return df.join(
        masks_df,
        F.expr(f"{word_condition} AND (_mask_bits & {_BIT}) != 0"),
        "left_anti",
    )
