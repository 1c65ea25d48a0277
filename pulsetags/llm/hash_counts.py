"""Which 64-bit hashes occur more than once in a corpus, as bitmaps of fixed size.

Hashes are counted exactly up to the 42 leading bits that the exchange keeps;
the bitmaps then hold 26 of them.  A hash that occurs often is never missed.
One that does not may be reported, more so the larger the corpus, so callers
use the answer only to leave out work, never to decide a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Hashes are dealt to tasks by their leading bits.
BLOCK_BITS = 10
# Bits that number the places of a bitmap: 8 MB, however large the corpus is.
MAP_BITS = 26


def equal_runs(blocks: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal values in a sorted array."""
    cuts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1], True]) if len(blocks) else []
    for a, b in zip(cuts, cuts[1:]):
        yield int(blocks[a]), slice(a, b)


def repeated_hashes(docs: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                    common: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bitmaps: hashes that occur twice or more, and those that occur ``common`` times or more.

    ``hashes`` turns batches of the text column into arrays of hashes.
    """
    low = np.uint64(64 - BLOCK_BITS - 32)

    def count(batches):
        for found in hashes(batches):
            if len(found):
                grams, times = np.unique(found, return_counts=True)
                times = np.minimum(times, 255).astype(np.uint8)
                short = ((grams >> low) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                parts = list(equal_runs(grams >> np.uint64(64 - BLOCK_BITS)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in parts], pa.int32()), pa.array([short[s].tobytes() for _, s in parts]),
                     pa.array([times[s].tobytes() for _, s in parts])], ["block", "grams", "times"])

    def merge(batches):
        gathered = {}
        for batch in batches:
            for block, grams, times in zip(*(batch.column(k).to_pylist() for k in range(3))):
                gathered.setdefault(block, []).append((grams, times))
        for block, parts in gathered.items():
            grams = np.frombuffer(b"".join(g for g, _ in parts), np.uint32)
            times = np.frombuffer(b"".join(t for _, t in parts), np.uint8)
            order = np.argsort(grams, kind="stable")
            grams = grams[order]
            first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
            total = np.add.reduceat(times[order].astype(np.int64), first)
            bits = grams[first] >> np.uint32(32 - MAP_BITS + BLOCK_BITS)
            maps = np.zeros((2, 1 << (MAP_BITS - BLOCK_BITS)), dtype=bool)
            maps[0, bits[total > 1]] = True
            maps[1, bits[total >= common]] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), *(pa.array([np.packbits(m).tobytes()]) for m in maps)],
                ["block", "repeated", "common"])

    counted = docs.select("text").mapInArrow(count, "block int, grams binary, times binary")
    maps = np.zeros((2, 1 << BLOCK_BITS, 1 << (MAP_BITS - BLOCK_BITS - 3)), np.uint8)
    for block, *bits in (counted.repartition("block")
                         .mapInArrow(merge, "block int, repeated binary, common binary").toLocalIterator()):
        maps[:, block] = [np.frombuffer(b, np.uint8) for b in bits]
    return maps[0].reshape(-1), maps[1].reshape(-1)


def is_set(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether the bitmap reports each hash."""
    at = grams >> np.uint64(64 - MAP_BITS)
    return (bitmap[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
