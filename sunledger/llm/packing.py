"""Serialization of multiple flat arrays into a single compressed binary value."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from sunledger.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

# A numeric NumPy array or an Arrow array of byte strings.
Values = np.ndarray | pa.Array

# Each array's header holds its encoding, NumPy type code and length.
_HEADER_FORMAT = "<c3sq"
_PLAIN, _STEPS, _STRINGS = b"p", b"d", b"s"

# Delta-encode integers when at most this fraction of them decrease, since the deltas are much smaller.
_MAX_DECREASING_FRACTION = 0.01


def _encode_array(values: Values) -> Iterator[tuple[bytes, np.ndarray]]:
    if isinstance(values, pa.Array):
        data, offsets = flatten_binary_array(values)
        yield from _encode_array(np.diff(offsets))
        yield _STRINGS, data
    elif values.dtype.kind == "i" and len(values):
        encoding = _PLAIN
        if np.count_nonzero(values[1:] < values[:-1]) <= _MAX_DECREASING_FRACTION * len(
            values
        ):
            deltas = np.diff(values.astype(np.int64, copy=False), prepend=0)
            encoding = _STEPS
            values = (deltas << 1) ^ (deltas >> 63)
        yield encoding, (
            values.astype(np.min_scalar_type(values.max()))
            if values.min() >= 0
            else values
        )
    else:
        yield _PLAIN, values


def pack(*arrays: Values) -> bytes:
    """Compress arrays one byte plane at a time, since the high bytes of small numbers are repetitive."""
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = []
    for encoding, array in (
        part for values in arrays for part in _encode_array(values)
    ):
        parts.append(
            stream.compress(
                struct.pack(
                    _HEADER_FORMAT, encoding, array.dtype.str.encode(), len(array)
                )
            )
        )
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            parts += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> list[Values]:
    """Deserialize the output of ``pack``, returning all integers as int64 and all strings as binary."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    arrays, position = [], 0
    while position < len(data):
        encoding, dtype_code, length = struct.unpack_from(
            _HEADER_FORMAT, data, position
        )
        array = np.empty(length, dtype_code.decode())
        position += struct.calcsize(_HEADER_FORMAT)
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            plane[:] = np.frombuffer(data, np.uint8, length, position)
            position += length
        if encoding == _STRINGS:
            array = to_binary_array(array, lengths_to_offsets(arrays.pop()))
        elif encoding == _STEPS:
            zigzag = array.astype(np.uint64)
            array = np.cumsum(
                (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
            )
        elif array.dtype.kind in "iu":
            array = array.astype(np.int64)
        arrays.append(array)
    return arrays
