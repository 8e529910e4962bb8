"""Text columns as flat NumPy arrays: words, their hashes and their documents.

Tasks receive Arrow batches. These helpers look at the UTF-8 bytes of a whole
batch at once, in slices of bounded size, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000
PAD = 8

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values end far apart."""
    x = (x ^ (x >> np.uint64(32))) * _M2
    x ^= x >> np.uint64(29)
    x *= _M1
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows holding up to ``limit`` bytes of text (one row at least).

    Gives (first row, end row, bytes followed by ``PAD`` zeros, row offsets
    into them). A null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        part = np.zeros(at[end] - at[first] + PAD, np.uint8)
        part[:-PAD] = raw[at[first] : at[end]]
        yield first, end, part, at[first : end + 1] - at[first]
        first = end


def unaligned(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one 64-bit value."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, 0, (1,))


def spaces(data: np.ndarray) -> np.ndarray:
    return _IS_SPACE[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the words of a slice, and each row's first word.

    A word is a run of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return; words never cross rows.
    """
    inside = ~_IS_SPACE[data[: len(data) - PAD]]
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(inside), bool), np.ones(len(inside), bool)
    np.logical_not(inside[:-1], out=before[1:])
    np.logical_not(inside[1:], out=after[:-1])
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes at a step."""
    eight = unaligned(data)
    out = mix(lengths.astype(np.uint64) + _M2)
    active, step = np.flatnonzero(lengths > 0), 0
    while active.size:
        left = lengths[active] - step
        part = eight[starts[active] + step] & _KEEP[np.minimum(left, 8)]
        out[active] = mix((out[active] ^ part) * _M1)
        active, step = active[left > 8], step + 8
    return out


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a slice, and each row's first word."""
    starts, lengths, first = words(data, offsets)
    return hash_spans(lower(data), starts, lengths), first


def binary_column(parts: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    return pa.array([np.ascontiguousarray(x).tobytes() for x in parts], pa.binary())
