"""Vectorised word and shingle hashing over Arrow batches of UTF-8 texts.

The functions work on the bytes of many texts at once, so Python tasks spend
their time in numpy.  A word is a maximal run of bytes other than the six
ASCII white-space characters.  Hashes are 64 bits wide and depend on nothing
but the word's bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; bounds the temporary arrays of one step.
CHUNK_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES[_LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), _BASE if which == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column end to end, and each text's bounds; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds.astype(np.int64) - int(bounds[0])


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``limit`` bytes of text each; a longer text comes alone."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    part = np.cumsum(lengths) // limit
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(lengths)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (one more entry than texts)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span, with A-Z read as a-z if ``lower``.  Slices name all places in them."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * _power_table("up", n)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", n + 1)[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each text, and the number of runs before each text.

    ``first`` counts the words before each text.  A text with fewer words
    gives one run of all its words; a text without words gives none.
    """
    count = np.diff(first)
    total = np.full(max(len(words) - width + 1, 0), width, np.uint64)
    for k in range(width):
        total ^= words[k:k + len(total)]
        total *= np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    runs = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    bounds = np.r_[0, np.cumsum(runs)]
    inside = np.repeat(first[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    out = np.zeros(bounds[-1], np.uint64)
    whole = inside < len(total)
    out[whole] = total[inside[whole]]
    for i in np.flatnonzero((count > 0) & (count < width)):
        value = int(count[i])
        for word in words[first[i]:first[i + 1]].tolist():
            value = ((value ^ word) * _BASE) & 0xFFFFFFFFFFFFFFFF
            value ^= value >> 29
        out[bounds[i]] = value
    return mix(out), bounds


def shingle_sets(part: pa.RecordBatch, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct run hashes in ascending order, end to end, and where each text's begin."""
    data, bounds = text_bytes(part.column(text))
    starts, ends, first = word_bounds(data, bounds)
    grams, bounds = shingle_hashes(span_hashes(data, starts, ends), first, width)
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = grams[1:] != grams[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return grams[new], np.r_[0, np.cumsum(new)][bounds]
