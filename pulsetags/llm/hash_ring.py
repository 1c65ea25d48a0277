"""Even shards by consistent hashing with bounded loads.

A ring of fixed points carries virtual nodes of every shard.  A row belongs to
the point that its key hashes to and goes to the next virtual node clockwise.
Each shard has room for its even share of rows and no more: what overflows
continues clockwise to the next shard with room.  Row counts therefore differ
by one at most, and when a shard is added most rows stay where they were.

Only counts per ring point reach the driver, at most ``RING_POINTS`` of them.
The rows themselves are numbered in two levels, point and lane, so that a key
that a large part of the rows share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.llm.ranking import inline_rows, number_rows
from pulsetags.sources.tables import table_path

RING_POINTS = 4096
VIRTUAL_NODES = 64
# Groups of rows into which each ring point is split for numbering.
LANES = 32


def ring_nodes(shards: int) -> list[tuple[int, int]]:
    """(point, shard) of every virtual node in clockwise order; a shard's nodes do not depend on the others."""
    place = lambda s, v: int.from_bytes(hashlib.sha256(f"{s}/{v}".encode()).digest()[:8], "big") % RING_POINTS
    return sorted((place(s, v), s) for s in range(shards) for v in range(VIRTUAL_NODES))


def fill_ring(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(point, first, last, shard, slot): where rows first..last of each point go, and the slot of the first.

    Every shard first takes the rows of its own stretches of the ring, then
    the overflow of each point walks on to shards that still have room.
    """
    nodes = ring_nodes(shards)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, moves, over = [0] * shards, [], []

    def place(point: int, first: int, last: int, shard: int) -> int:
        take = min(last - first + 1, room[shard] - used[shard])
        if take > 0:
            moves.append((point, first, first + take - 1, shard, used[shard]))
            used[shard] += take
        return first + max(take, 0)

    for point, count in sorted(counts.items()):
        at = bisect_left(nodes, (point, -1)) % len(nodes)
        rest = place(point, 0, count - 1, nodes[at][1])
        if rest < count:
            over.append((point, rest, count - 1, at))
    for point, first, last, at in over:
        while first <= last:
            at = (at + 1) % len(nodes)
            first = place(point, first, last, nodes[at][1])
    return moves


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2, ... within the shard).

    Shard row counts differ by one at most.  Null keys share one ring point;
    rows with equal keys are placed one by one, so any number of them fits.
    Columns named shard or slot are replaced; an empty table stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("shard", "slot")]
    point = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(RING_POINTS)).cast("int")
    ranked = number_rows(df.select(F.struct(*kept).alias("row"), point.alias("point")), "point", LANES)
    counts = {r["point"]: r["n"] for r in ranked.groupBy("point").agg(F.max("rank").alias("n")).toLocalIterator()}
    moves = inline_rows(df, fill_ring({p: n + 1 for p, n in counts.items()}, shards),
                        "at: int, first: bigint, last: bigint, shard: int, start: bigint")
    here = (F.col("point") == F.col("at")) & F.col("rank").between(F.col("first"), F.col("last"))
    return ranked.join(F.broadcast(moves), here).select(
        "row.*", "shard", (F.col("start") + F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of equal row counts, with each text's size and checksum."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
