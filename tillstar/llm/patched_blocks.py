"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are grouped into blocks of 128. Each block stores its minimum and each value's delta from it,
bit-packed at a width that covers a chosen percentile of the deltas. The high bits of wider deltas
go in an exception list. A directory records where each block starts, so any range can be decoded
independently.

Segment layout (little-endian throughout):

    header      ``PFR1``, number of values (u64), bytes per exception's high part (u8)
    directory   per block, plus an end sentinel: minimum, first plane, first exception (u32)
    planes      one 16-byte bit plane per bit of a block's width, least significant bit first
    positions   each exception's position within its block (u8)
    high parts  each exception's bits above its block's width
"""

from __future__ import annotations

import struct
from math import ceil

import numpy as np

from tillstar.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 128

_MAGIC = b"PFR1"
_HEADER = struct.Struct("<4sQB")
_DIRECTORY_DTYPE = np.dtype(
    [("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def pack(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode ``values`` as a single segment."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must lie in (0, 100]")
    padded = np.pad(
        values.astype(np.uint32, copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    )
    blocks = padded.reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    deltas = deltas.astype(np.min_scalar_type(deltas.max(initial=256)))
    _, widths = np.frexp(
        np.sort(deltas)[:, ceil(BLOCK_SIZE * percentile / 100) - 1].astype(float)
    )

    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(deltas & (1 << bit) != 0).reshape(-1, _PLANE_BYTES)
    planes = planes[np.arange(planes.shape[1]) < widths[:, None]]

    max_deltas = ((1 << widths.astype(np.int64)) - 1).astype(deltas.dtype)
    block_indices, positions = np.divmod(
        np.flatnonzero(deltas > max_deltas[:, None]), BLOCK_SIZE
    )
    high_parts = deltas[block_indices, positions] >> widths[block_indices]
    high_dtype = np.min_scalar_type(high_parts.max(initial=0)).newbyteorder("<")

    directory = np.zeros(len(blocks) + 1, _DIRECTORY_DTYPE)
    directory["minimum"][:-1] = minima
    directory["plane"] = lengths_to_offsets(widths)
    directory["exception"] = np.searchsorted(block_indices, np.arange(len(directory)))
    sections = (
        directory,
        planes,
        positions.astype(np.uint8),
        high_parts.astype(high_dtype),
    )
    header = _HEADER.pack(_MAGIC, len(values), high_dtype.itemsize)
    return b"".join([header, *(section.tobytes() for section in sections)])


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
    magic, count, high_bytes = _HEADER.unpack_from(segment)
    if magic != _MAGIC:
        raise ValueError("not a segment of patched blocks")
    directory = np.frombuffer(
        segment, _DIRECTORY_DTYPE, ceil(count / BLOCK_SIZE) + 1, _HEADER.size
    )
    _, n_planes, n_exceptions = directory[-1].tolist()
    body = np.frombuffer(segment, np.uint8, offset=_HEADER.size + directory.nbytes)
    planes, positions, high_parts = np.split(
        body, np.cumsum([n_planes * _PLANE_BYTES, n_exceptions])
    )
    if len(body) != n_planes * _PLANE_BYTES + n_exceptions * (1 + high_bytes):
        raise ValueError("the segment is cut short or overlong")

    start, stop, _ = slice(start, stop).indices(count)
    if start >= stop:
        return np.empty(0, np.uint32)
    entries = directory[start // BLOCK_SIZE : ceil(stop / BLOCK_SIZE) + 1]
    widths = np.diff(entries["plane"])
    block_planes = np.zeros((len(widths), widths.max(), _PLANE_BYTES), np.uint8)
    is_stored = np.arange(widths.max()) < widths[:, None]
    block_planes[is_stored] = planes.reshape(-1, _PLANE_BYTES)[
        slice(*entries["plane"][[0, -1]])
    ]
    low_dtype = np.min_scalar_type((1 << int(widths.max())) - 1)
    low_parts = np.zeros(len(widths) * BLOCK_SIZE, low_dtype)
    for bit in reversed(range(block_planes.shape[1])):
        low_parts += low_parts
        low_parts += np.unpackbits(block_planes[:, bit])

    blocks = low_parts.reshape(-1, BLOCK_SIZE) + entries["minimum"][:-1, None]
    block_indices = np.repeat(np.arange(len(widths)), np.diff(entries["exception"]))
    exceptions = slice(*entries["exception"][[0, -1]])
    blocks[block_indices, positions[exceptions]] += (
        high_parts.view(f"<u{high_bytes}")[exceptions] << widths[block_indices]
    )
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]
