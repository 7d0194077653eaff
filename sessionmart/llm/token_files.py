"""Writes a corpus as one stream of token ids in compact binary files, and reads it back.

Each task writes one file for a range of document keys. A file is a series of frames that hold whole documents:

    header      b"PFOR", document count (u32), null key count (u32), CRC-32 of the body (u32)
    documents   document keys (i64 each), then token counts (i64 each)
    ids         token ids in the `packed_blocks` format

The Parquet table `manifest` lists the frames in order, each with the stream offset of its first token. It is written
last and file names are unique per task attempt, so orphaned files from a lost executor are never read.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionmart.llm import packed_blocks
from sessionmart.llm.batches import to_list_array, lengths_to_offsets, prepare_workers
from sessionmart.llm.token_ids import ID_TYPE, WordCache, pack_ids
from sessionmart.operators.running import with_preceding_aggregate
from sessionmart.session import write_scratch_table
from sessionmart.sources.folders import Folder

IDS_PER_FRAME = 1 << 19

_MAGIC = b"PFOR"
_HEADER = struct.Struct("<4sIII")
_MANIFEST_SCHEMA = "part long, file string, offset long, length long, n_tokens long"

Document = tuple[int | None, bytes]


class TextEncoder:
    """Encodes text with a tokenizer from the `tokenizers` library, without adding special tokens.

    Set `word_by_word` if the tokenizer discards whitespace and encodes each word independently. Each distinct word is
    then encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, path: str, word_by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = word_by_word
        self._remembered = WordCache()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        if not self._word_by_word:
            return self._encode_each(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._remembered.get, distinct_words))
        cache_misses = [index for index, packed in enumerate(ids) if packed is None]
        for index, packed in zip(
            cache_misses,
            self._encode_each([distinct_words[index] for index in cache_misses]),
            strict=True,
        ):
            ids[index] = packed
            self._remembered.remember(distinct_words[index], packed)
        return pc.binary_join(
            to_list_array(
                pa.array(ids, pa.binary()).take(words.indices), word_lists.offsets
            ),
            b"",
        ).to_pylist()

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        # Avoid CPU oversubscription: Spark runs one task per core, and the library would add a thread per core to each.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            pack_ids(encoding.ids)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    percentile: float = packed_blocks.PERCENTILE,
    ids_per_frame: int = IDS_PER_FRAME,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write each document's token ids followed by `end_id` to a new directory, in ascending order of an integer key.

    Null or empty text produces only `end_id`. Null keys sort first, and rows with duplicate keys are all written,
    ordered by text hash. Other columns are ignored. Executors must be able to access `path` through an Arrow filesystem.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = Folder(spark, path)
    if folder.has("manifest"):
        raise FileExistsError(f"{path} already holds token files.")
    uri = folder.uri()
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    packed_end_id = pack_ids([end_id])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
        for batch in batches:
            ids = (
                packed + packed_end_id
                for packed in broadcast_encoder.value.encode(
                    batch["text"].fill_null("")
                )
            )
            yield from zip(batch["key"].to_pylist(), ids, strict=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if entries := _write_file(
            uri, _batch_into_frames(encode_batches(batches), ids_per_frame), percentile
        ):
            yield pa.RecordBatch.from_pylist(entries)

    keyed_texts = docs.select(
        F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")
    )
    sort_cols = ["key", F.xxhash64("text")]
    sorted_texts = keyed_texts.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    frames = write_scratch_table(
        sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA), "frames"
    )
    manifest = with_preceding_aggregate(
        frames,
        "start",
        F.sum,
        "n_tokens",
        keys=[],
        order=["offset"],
        slices=[F.col("part")],
    )
    manifest.fillna({"start": 0}).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its token offset in the stream), `n_tokens` and `ids`.

    `ids` is an array, or little-endian uint32 bytes if `packed` is set. A corrupt frame raises an error.
    """
    prepare_workers(spark)
    uri = Folder(spark, path).uri()

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                keys, token_counts, ids = _parse_frame(
                    file.read_at(entry["length"], entry["offset"])
                )
            offsets = lengths_to_offsets(token_counts)
            if packed:
                ids_array = pa.array(
                    [
                        token_ids.tobytes()
                        for token_ids in np.split(ids.astype(ID_TYPE), offsets[1:-1])
                    ]
                )
            else:
                ids_array = to_list_array(ids.astype(np.int64), offsets)
            starts = entry["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": keys,
                    "start": starts,
                    "n_tokens": token_counts,
                    "ids": ids_array,
                }
            )

    manifest = spark.read.parquet(f"{path}/manifest").repartition(
        4 * spark.sparkContext.defaultParallelism
    )
    ids_type = "binary" if packed else "array<long>"
    return manifest.mapInArrow(
        read_frames, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _batch_into_frames(
    documents: Iterable[Document], ids_per_frame: int
) -> Iterator[list[Document]]:
    frame, n_bytes = [], 0
    for document in documents:
        frame.append(document)
        n_bytes += len(document[1])
        if n_bytes >= ids_per_frame * ID_TYPE.itemsize:
            yield frame
            frame, n_bytes = [], 0
    if frame:
        yield frame


def _write_file(
    uri: str, frames: Iterator[list[Document]], percentile: float
) -> list[dict]:
    """Write this task's frames, if any, and return their manifest entries."""
    documents = next(frames, None)
    if documents is None:
        return []
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:12]}.pfor"
    entries = []
    with fs.open_output_stream(f"{root}/{file_name}") as file:
        while documents:
            frame, n_tokens = _build_frame(documents, percentile)
            entries.append(
                dict(
                    part=partition_id,
                    file=file_name,
                    offset=file.tell(),
                    length=len(frame),
                    n_tokens=n_tokens,
                )
            )
            file.write(frame)
            documents = next(frames, None)
    return entries


def _build_frame(documents: list[Document], percentile: float) -> tuple[bytes, int]:
    keys, packed_docs = zip(*documents, strict=True)
    ids = np.frombuffer(b"".join(packed_docs), ID_TYPE)
    doc_table = np.array(
        [
            [key or 0 for key in keys],
            [len(packed) // ID_TYPE.itemsize for packed in packed_docs],
        ],
        "<i8",
    )
    body = doc_table.tobytes() + packed_blocks.pack(ids, percentile)
    return _HEADER.pack(
        _MAGIC, len(keys), keys.count(None), zlib.crc32(body)
    ) + body, len(ids)


def _parse_frame(frame: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    magic, n_docs, n_null_keys, checksum = _HEADER.unpack_from(frame)
    body = memoryview(frame)[_HEADER.size :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("A frame of token ids is damaged.")
    doc_table = np.frombuffer(body, "<i8", 2 * n_docs).reshape(2, n_docs)
    keys = pa.array(doc_table[0], mask=np.arange(n_docs) < n_null_keys)
    return keys, doc_table[1], packed_blocks.unpack(body[doc_table.nbytes :])
