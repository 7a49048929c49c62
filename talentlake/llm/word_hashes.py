"""64-bit hashes of the words in Arrow text columns, and of runs of consecutive words.

All words of a batch are found and hashed with array operations over its bytes.  Separators are
ASCII characters, so multi-byte characters never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes hashed at once; a longer word is hashed whole.
SLICE = 1 << 16
_random = np.random.default_rng(20240501)
_BYTE_KEYS = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a batch in text order: row, byte range in ``data`` (A-Z lowered) and hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        steps = np.full(max(size, SLICE), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


def separator_table(word_bytes: np.ndarray) -> np.ndarray:
    """Lookup of bytes that belong to words; bytes of non-ASCII characters always do."""
    table = np.zeros(256, bool)
    table[word_bytes] = True
    table[128:] = True
    return table


def find_words(texts: pa.Array, in_word: np.ndarray) -> Words:
    """Words of each text after lowering A-Z; null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw and len(texts) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside[1:-1] & ~inside[:-2]
    begins[edges] = inside[1:-1][edges]
    finishes = inside[1:-1] & ~inside[2:]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE, "right")))
        low, high = int(starts[at]), int(ends[stop - 1])
        terms = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[data[low:high]] * _power(_BASE, high - low), out=terms[1:])
        hashes[at:stop] = (terms[ends[at:stop] - low] - terms[starts[at:stop] - low]) * \
            _power(_INVERSE, high - low)[starts[at:stop] - low]
        at = stop
    return Words(np.searchsorted(offsets, starts, "right") - 1, starts, ends, mix(hashes), data)


def hash_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (of first words) and hashes of all runs of ``length`` words within one text."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.rows[:count] == words.rows[length - 1:])
    total = np.full(len(at), length, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words.hashes[at + i]
    return at, mix(total)


def small_batches(batch: pa.RecordBatch, column: int, limit: int = 4 * SLICE) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``limit`` bytes of text, or a single row."""
    sizes = np.cumsum(pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(at, stop - at)
        at = stop
