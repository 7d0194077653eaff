"""Apply vectorized NumPy kernels to a text column in small batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sessionmart.functions.columns import ColumnOrName, as_column
from sessionmart.session import new_scratch_path
from sessionmart.sources.folders import Folder

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20

# NumPy uses tens of bytes per input byte; this chunk size keeps the working set in the CPU cache.
CHUNK_BYTES = 256 << 10
CHUNK_ROWS = 4096

_PACKAGE_DIR = Path(__file__).parents[1]
_package_shipped_to = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _MAX_BATCH_BYTES)
    # If the package is not a directory, it was loaded from a `--py-files` archive that the workers already have.
    if spark.sparkContext in _package_shipped_to or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = new_scratch_path(spark, "code")
    folder = Folder(spark, path)
    archive_name = f"{path.rpartition('/')[2]}.zip"
    folder.create_bytes(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.address()}/{archive_name}")
    _package_shipped_to.add(spark.sparkContext)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of about `CHUNK_BYTES` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES)),
            start + CHUNK_ROWS,
        )
        yield texts[start:stop]
        start = stop


def map_texts(
    spark: SparkSession,
    text_col: ColumnOrName,
    kernel: Callable[[pa.Array], tuple],
    fields: dict[str, pa.DataType],
) -> dict[str, Column]:
    """Return the output columns of `kernel` by name. It runs once per text, regardless of how many columns are used.

    The kernel takes a chunk of texts and returns one sequence per entry in `fields`, each with one value per text.
    """
    prepare_workers(spark)

    @F.arrow_udf(from_arrow_type(pa.struct(fields)))
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(
                        kernel(chunk), fields.values(), strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(columns, list(fields))

    result = apply_kernel(as_column(text_col).cast("string"))
    return {name: result[name] for name in fields}


def to_byte_buffer(
    texts: pa.Array, ending: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each terminated by `ending`, and return the UTF-8 buffer and the text offsets."""
    terminated = pc.binary_join_element_wise(texts, ending, "")
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
