"""Word hashes of many texts at once, as numpy arrays.

An Arrow batch is cut into slices of about a megabyte of text, so memory
stays flat however many or however long the texts are; one longer text forms
a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# A polynomial hash modulo 2^64: an odd base has an inverse, so the hash of any
# stretch follows from one running sum over the text.
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, length: int) -> np.ndarray:
    """base^0 .. base^(length-1) modulo 2^64, kept for the next slice."""
    if len(_powers[base]) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-dependent hash of two hashes."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive hashes, by doubling the length."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, covered, level, size = None, 0, hashes, 1
    while n:
        if n & 1:
            part = level[covered:covered + count]
            out = part if out is None else combine(out, part)
            covered += size
        n >>= 1
        if n:
            level = combine(level[:-size], level[size:])
            size *= 2
    return out


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of each ``n`` consecutive values, by doubling the length."""
    size = 1
    while size * 2 <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (n - size)], values[n - size:])


@dataclass
class Words:
    """Words of some texts: those of text i stand at offsets[i]:offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def room(self) -> np.ndarray:
        """Per word, how many words its text has from there on."""
        last = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return last - np.arange(len(self.hashes))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; a null text has none. ``lower`` folds A-Z."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw if raw is not None else b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    size = len(data)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[bounds < size]] = False
    after[bounds[bounds > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    running = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, size), out=running[1:])
    hashes = mix((running[ends] - running[starts]) * _power_table(_INVERSE, size + 1)[starts])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data)


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)
