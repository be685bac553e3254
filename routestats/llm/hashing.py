"""Vectorised hashing of words and byte ranges of whole Arrow text columns.

A text column is one long byte buffer with row offsets. Prefix sums of a
polynomial hash over that buffer give the hash of any byte range in constant
time, so words, shingles and fixed-length windows are hashed without a Python
loop over characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = 0x9E3779B97F4A7C15

#: Each byte, with A-Z as a-z.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

WHITE_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def stream(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=U64) + U64(seed << 32)) * U64(_STEP))


BYTE_VALUES = stream(256)
FOLDED_BYTE_VALUES = BYTE_VALUES[FOLD]


#: Powers of the two bases, grown as longer buffers need them and kept between batches.
_POWERS = {base: np.ones(1, U64) for base in (_BASE, _BASE_INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS[base]
    while len(known) < n:
        known = np.concatenate([known, known * U64(pow(base, len(known), 2**64))])
    _POWERS[base] = known
    return known


class RangeHash:
    """Hashes of ranges of one buffer; equal bytes give equal hashes wherever they lie. A buffer of 64-bit hashes is taken as it is."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum((data if data.dtype == U64 else values[data]) * _powers(_BASE, len(data))[:len(data)], out=self._sums[1:])
        self._undo = _powers(_BASE_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._undo[start])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column as one array, and the row offsets in it. NULL counts as empty."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"") if binary else pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def release_memory() -> None:
    """Give freed memory back to the system. Python workers wait for later tasks and would hold it meanwhile."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slabs(batches: Iterator[pa.RecordBatch], column: int, slab_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``slab_bytes``, to bound memory."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slab_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    release_memory()


def separator_table(separators: bytes) -> np.ndarray:
    """A lookup by byte value: whether the byte ends a word."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and per row the index of its first word (one entry more than rows)."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = offsets[:-1], offsets[1:]
    begins, ends = begins[begins < ends], ends[begins < ends] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


class Lookup:
    """Values by 64-bit key, for keys that are known to be there and below 2^64 - 1.

    A key has one slot in each table. Keys that find theirs taken go to the next
    table, so most lookups take a single step.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._tables, self._kind = [], values.dtype
        while len(keys):
            bits = (2 * len(keys)).bit_length()
            factor = stream(1, seed=len(self._tables) + 11)[0] | U64(1)
            slots = (keys * factor) >> U64(64 - bits)
            own_keys, own_values, first = np.full(1 << bits, ~U64(0)), np.zeros(1 << bits, values.dtype), np.zeros(1 << bits, np.int64)
            first[slots] = np.arange(len(keys))
            placed = first[slots] == np.arange(len(keys))
            own_keys[slots[placed]], own_values[slots[placed]] = keys[placed], values[placed]
            self._tables.append((factor, U64(64 - bits), own_keys, own_values))
            keys, values = keys[~placed], values[~placed]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, open_ = np.zeros(len(keys), self._kind), None
        for factor, shift, own_keys, own_values in self._tables:
            slots = (keys * factor) >> shift
            found = own_keys[slots] == keys
            if open_ is None:
                out, open_ = own_values[slots], np.flatnonzero(~found)
            else:
                out[open_[found]] = own_values[slots[found]]
                open_ = open_[~found]
            keys = keys[~found]
            if not len(keys):
                break
        return out
