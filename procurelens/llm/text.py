"""Whole-batch byte operations on text columns: words, word hashes, shingles and key lookup.

Words are maximal runs of characters outside space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. Everything works on the bytes of an Arrow string
column at once, so no Python object is made per word or character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
SLICE_BYTES = 1 << 19

_U64 = np.uint64
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = SPACE

_rng = np.random.default_rng(20240601)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | _U64(1)
_STEP = 0x9E3779B97F4A7C15
_SHINGLE_STEPS = _rng.integers(1, 1 << 63, 16, dtype=np.uint64) | _U64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd step and of its inverse modulo 2**64, for positions below n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each row's begin (one more entry than rows)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(table: pa.RecordBatch | pa.Table, column: str = "text", limit: int = SLICE_BYTES) -> Iterator:
    """The rows in order, in runs whose text is about ``limit`` bytes; a longer text stands alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(table[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(size):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
        yield table.slice(start, stop - start)
        start = stop


class Words:
    """The words of each row: ``rows[i]:rows[i + 1]`` are row i's words, ``starts``/``ends`` their bytes in ``low``."""

    def __init__(self, texts: pa.Array):
        data, offsets = raw_bytes(texts)
        self.low = _FOLD[data]
        solid = self.low != SPACE
        before = np.zeros(len(solid), bool)
        before[1:] = solid[:-1]
        inner = offsets[offsets < len(solid)]
        before[inner] = False
        after = np.zeros(len(solid), bool)
        after[:-1] = solid[1:]
        after[offsets[offsets > 0] - 1] = False
        self.offsets = offsets
        self.starts = np.flatnonzero(solid & ~before)
        self.ends = np.flatnonzero(solid & ~after) + 1
        self.rows = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        power, inverse = _power_tables(len(self.low) + 1)
        total = np.zeros(len(self.low) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.low] * power[: len(self.low)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * inverse[self.starts])

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row as its words with one space between them and a zero byte at the end, and the row bounds."""
        size = np.maximum(row_sums(self.ends - self.starts + 1, self.rows), 1)
        bounds = np.concatenate([[0], np.cumsum(size)])
        text = np.full(bounds[-1], SPACE, np.uint8)
        wordless = np.diff(self.rows) == 0
        earlier = np.cumsum(wordless) - wordless
        solid = np.ones(len(text), bool)
        solid[np.cumsum(self.ends - self.starts + 1) + np.repeat(earlier, np.diff(self.rows)) - 1] = False
        solid[bounds[:-1][wordless]] = False
        text[solid] = self.low[self.low != SPACE]
        text[bounds[1:] - 1] = 0
        return text, bounds


def window_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` bytes."""
    if len(text) < width:
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[text] * power[: len(text)], out=total[1:])
    return (total[width:] - total[:-width]) * inverse[: len(text) - width + 1]


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words in each row, and each row's first one.

    A row with fewer words has one shingle, of its whole sequence; a row without words has none.
    """
    count = np.diff(rows)
    full = np.zeros(max(0, len(words)), np.uint64)
    length = np.minimum(np.repeat(count, count), width)
    place = np.arange(len(words)) - np.repeat(rows[:-1], count)
    for k in range(width):
        part = words[k:] * _SHINGLE_STEPS[k]
        if k:
            part = np.where(length[: len(part)] > k, part, _U64(0))
        full[: len(part)] += part
    keep = place <= np.repeat(np.maximum(count - width, 0), count)
    made = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    return mix(full[keep] + _U64(width)), np.concatenate([[0], np.cumsum(made)])


def distinct_in_rows(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and the new row bounds."""
    out, bounds = [], [0]
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        part = np.sort(values[a:b])
        if b - a > 1:
            part = part[np.concatenate([[True], part[1:] != part[:-1]])]
        out.append(part)
        bounds.append(bounds[-1] + len(part))
    return np.concatenate(out) if out else values[:0], np.array(bounds)


def tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys ascending, with their number or the sum of their weights."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    if weights is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(weights, first)


class Lookup:
    """Values by 64-bit key: one probe of a direct table, a binary search for the few keys that share a slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = min(22, max(8, int(np.ceil(np.log2(len(keys) + 1))) + 3))
        self.shift = _U64(64 - bits)
        self.slots = np.zeros(1 << bits, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _U64(_STEP)) >> self.shift).view(np.int64)

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default, self.values.dtype)
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        found = self.values[at]
        if len(missed):
            near = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
            found[missed] = np.where(self.keys[near] == keys[missed], self.values[near], default)
        return found


def release_memory() -> None:
    """Give freed memory back to the system, since a Python worker lives on and waits beside the next stages' workers."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only GNU's C library has it
    if trim:
        trim(0)


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of each row's values; 0 for a row without any."""
    total = np.zeros(len(rows) - 1, values.dtype)
    some = np.flatnonzero(np.diff(rows) > 0)
    if len(some):
        total[some] = np.add.reduceat(values, rows[:-1][some])
    return total
