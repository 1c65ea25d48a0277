"""Small dictionaries turned into Spark literals, behind a checked size bound.

Watchlists, topic dictionaries, modifier words and sentiment lexicons are
dimension tables of bounded size.  When a dictionary is within the bound it is
collected once and inlined into the plan as a literal, so the per-row lookup
runs inside whole-stage code generation with no join and no shuffle.  Above
the bound callers take their join-based path instead.

A Spark map lookup scans the map's keys, so a large dictionary is split into
hash buckets: ``buckets[pmod(hash(key), n)][key]`` touches a handful of keys
whatever the dictionary size.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dictionary inlined into a plan as a literal.
MAX_LITERAL_ENTRIES = 200_000
# Target number of keys per hash bucket for a bucketed map literal.
KEYS_PER_BUCKET = 4


class DictionaryTooLarge(RuntimeError):
    """The dictionary exceeds the literal bound; use the join-based path."""


def collect_bounded(df: DataFrame, limit: int = MAX_LITERAL_ENTRIES) -> list:
    """Collect a dictionary table, refusing one with more than ``limit`` rows.

    Only ``limit + 1`` rows are fetched, so an oversized table is detected
    without pulling it to the driver.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DictionaryTooLarge(f"dictionary has more than {limit} rows")
    return rows


def string_set(values) -> Column:
    """An array literal of distinct strings, sorted for a stable plan."""
    return F.array(*[F.lit(v) for v in sorted(set(values))]).cast("array<string>")


def is_member(values) -> Callable[[Column], Column]:
    """A test whether a string is one of ``values``; its cost does not grow with their number."""
    values = sorted({v for v in values if v is not None})
    if len(values) <= KEYS_PER_BUCKET:
        return lambda key: F.array_contains(string_set(values), key)
    return MapLookup(dict.fromkeys(values, 1), "int").contains


def bucket_count(entries: int) -> int:
    """Number of hash buckets for a dictionary of ``entries`` keys."""
    return 1 if entries <= 16 else max(1, entries // KEYS_PER_BUCKET)


def bucket_of(key: Column, buckets: int) -> Column:
    """The hash bucket in which a key is looked up."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def place_key(key: str, buckets: int) -> int:
    """The bucket :func:`bucket_of` computes, found on the Python side.

    Spark's ``xxhash64`` is XXH64 over the UTF-8 bytes with seed 42.
    """
    import xxhash

    h = xxhash.xxh64_intdigest(key.encode("utf-8"), seed=42)
    if h >= 1 << 63:
        h -= 1 << 64
    return h % buckets


class MapLookup:
    """A string-keyed dictionary inlined as hash-bucketed map literals.

    The literal is written as one JSON text and parsed by ``from_json``, which
    constant folding evaluates once while planning, so building the plan costs
    one call however large the dictionary is.
    """

    def __init__(self, mapping: dict, value_type: str):
        self.value_type = value_type
        self.mapping = {k: v for k, v in mapping.items() if k is not None}
        self.buckets = bucket_count(len(self.mapping))
        groups = [{} for _ in range(self.buckets)]
        for key, value in self.mapping.items():
            groups[place_key(key, self.buckets)][key] = value
        self._literal = F.from_json(F.lit(json.dumps(groups, sort_keys=True)),
                                    f"array<map<string,{value_type}>>")

    @classmethod
    def from_df(cls, df: DataFrame, key: str, value: str, value_type: str,
                limit: int = MAX_LITERAL_ENTRIES) -> "MapLookup":
        """Collect ``key -> value`` (keys unique) after checking the size bound."""
        rows = collect_bounded(df.select(key, value), limit)
        return cls({r[0]: r[1] for r in rows}, value_type)

    def __len__(self):
        return len(self.mapping)

    def __call__(self, key: Column) -> Column:
        """Value for ``key``, or null when absent."""
        if self.buckets == 1:
            return F.try_element_at(F.get(self._literal, F.lit(0)), key)
        return F.try_element_at(F.get(self._literal, bucket_of(key, self.buckets)), key)

    def contains(self, key: Column) -> Column:
        return self(key).isNotNull()
