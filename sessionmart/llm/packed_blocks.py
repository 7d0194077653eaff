"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block stores deltas from its minimum, using the smallest bit width that fits
a given percentile of them. The high bits of outliers go in an exception list. The layout is little-endian throughout:

    header      number of values (u32), bytes in an exception's high part (u8)
    index       one entry per block plus an end sentinel: minimum, first plane, first exception (u32 each)
    planes      one 16-byte bit plane per bit of each block's width, holding that bit of all 128 deltas
    exceptions  position in the block (u8), then the bits above the block's width

The index lets a reader unpack any range of values without touching the other blocks.
"""

import struct
from math import ceil

import numpy as np

from sessionmart.llm.batches import lengths_to_offsets, offsets_to_segment_ids

BLOCK_SIZE = 128
PERCENTILE = 95.0

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER = struct.Struct("<IB")
_INDEX_ENTRY = np.dtype(
    [("minimum", "<u4"), ("first_plane", "<u4"), ("first_exception", "<u4")]
)


def pack(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    bit_widths = np.frexp(
        sorted_blocks[:, ceil(BLOCK_SIZE * percentile / 100) - 1] - minima
    )[1].astype(np.uint32)
    deltas = blocks - minima[:, None]

    plane_offsets = lengths_to_offsets(bit_widths)
    planes = np.empty((plane_offsets[-1], _PLANE_BYTES), np.uint8)
    for bit in range(bit_widths.max(initial=0)):
        active_blocks = np.flatnonzero(bit_widths > bit)
        planes[plane_offsets[active_blocks] + bit] = np.packbits(
            deltas & (1 << bit) != 0
        ).reshape(-1, _PLANE_BYTES)[active_blocks]

    high_parts = (deltas >> bit_widths[:, None]).ravel()
    outlier_indices = np.flatnonzero(high_parts != 0)
    high_bytes = np.min_scalar_type(high_parts.max(initial=0)).itemsize
    exceptions = np.rec.fromarrays(
        [outlier_indices % BLOCK_SIZE, high_parts[outlier_indices]],
        _exception_dtype(high_bytes),
    )
    exception_offsets = np.searchsorted(
        outlier_indices, BLOCK_SIZE * np.arange(len(blocks) + 1)
    )
    index = np.rec.fromarrays(
        [np.append(minima, 0), plane_offsets, exception_offsets], _INDEX_ENTRY
    )
    return (
        _HEADER.pack(len(values), high_bytes)
        + index.tobytes()
        + planes.tobytes()
        + exceptions.tobytes()
    )


def unpack(
    data: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the output of `pack`, optionally limited to the slice `[start:stop]`."""
    count, high_bytes = _HEADER.unpack_from(data)
    start, stop, _ = slice(start, stop).indices(count)
    index = np.frombuffer(
        data, _INDEX_ENTRY, ceil(count / BLOCK_SIZE) + 1, _HEADER.size
    )
    _, plane_count, exception_count = index[-1].tolist()
    planes_start = _HEADER.size + index.nbytes
    planes = np.frombuffer(
        data, np.uint8, plane_count * _PLANE_BYTES, planes_start
    ).reshape(-1, _PLANE_BYTES)
    exceptions = np.frombuffer(
        data,
        _exception_dtype(high_bytes),
        exception_count,
        planes_start + planes.nbytes,
    )

    index = index[start // BLOCK_SIZE : ceil(max(start, stop) / BLOCK_SIZE) + 1]
    bit_widths = np.diff(index["first_plane"])
    blocks = np.zeros((len(bit_widths), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(bit_widths.max(initial=0))):
        plane = (
            planes.take(index["first_plane"][:-1] + bit, axis=0, mode="clip")
            * (bit_widths > bit)[:, None]
        )
        blocks <<= 1
        blocks |= np.unpackbits(plane).reshape(-1, BLOCK_SIZE)

    patches = exceptions[index["first_exception"][0] : index["first_exception"][-1]]
    patch_block_ids = offsets_to_segment_ids(index["first_exception"])
    blocks[patch_block_ids, patches["position"]] |= (
        patches["high"].astype(np.uint32) << bit_widths[patch_block_ids]
    )
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: max(stop - start, 0)]


def _exception_dtype(high_bytes: int) -> np.dtype:
    return np.dtype([("position", "u1"), ("high", f"<u{high_bytes}")])
