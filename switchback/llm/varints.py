"""Varint encoding of ragged arrays of non-negative integers as binary columns.

Each byte stores seven bits, so small values take less space in a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from switchback.llm import arrays

_LAST_BYTE_FLAG = 0x80


def pack(
    values: np.ndarray, bounds: np.ndarray, *, ascending: bool = False
) -> pa.Array:
    """Encode each row as one binary value. With `ascending`, rows must be sorted and are delta-encoded."""
    if ascending:
        row_starts = bounds[:-1][np.diff(bounds) > 0]
        first_values = values[row_starts]
        values = np.diff(values, prepend=0)
        values[row_starts] = first_values
    offsets = arrays.sizes_to_bounds(
        1 + np.searchsorted(1 << np.arange(7, 63, 7), values, "right")
    )
    data = np.empty(offsets[-1], np.uint8)
    write_pos = offsets[:-1]
    while len(values):
        data[write_pos] = values & 0x7F
        has_more_bytes = values > 0x7F
        values = values[has_more_bytes] >> 7
        write_pos = write_pos[has_more_bytes] + 1
    data[offsets[1:] - 1] |= _LAST_BYTE_FLAG
    buffers = [None, pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(
    packed: pa.ChunkedArray, *, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into the original values and row bounds."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    offsets = np.append(0, np.flatnonzero(data >= _LAST_BYTE_FLAG) + 1)
    values = (data[offsets[:-1]] & 0x7F).astype(np.int64)
    pending_idx = np.flatnonzero(np.diff(offsets) > 1)
    byte_idx = 1
    while len(pending_idx):
        byte = data[offsets[pending_idx] + byte_idx]
        values[pending_idx] |= (byte & 0x7F).astype(np.int64) << 7 * byte_idx
        pending_idx = pending_idx[byte < _LAST_BYTE_FLAG]
        byte_idx = byte_idx + 1
    bounds = np.searchsorted(
        offsets, arrays.sizes_to_bounds(pc.binary_length(packed).to_numpy())
    )
    if ascending:
        prefix_sums = arrays.sizes_to_bounds(values)
        values = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return values, bounds
