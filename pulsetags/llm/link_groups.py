"""Groups of nodes that links connect, in few rounds over the links.

Every round joins up the links within each partition first, which takes no
exchange, and then merges each node into the first of the roots that its
partitions found.  Links between different merged nodes go on to the next
round.  Each round uses a fresh random order, so long chains of links take
logarithmically many rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsetags.llm.tokens import mix
from pulsetags.operators.graph import EDGES_PER_PARTITION, cut_lineage


def first_roots(a: np.ndarray, b: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All nodes of the links (a, b), the node of each one's group that comes first in a random order, and its place."""
    nodes = np.unique(np.concatenate((a, b)))
    place = mix(nodes.view(np.uint64) + np.uint64(salt))
    order = np.argsort(place)
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    a, b = rank[np.searchsorted(nodes, a)], rank[np.searchsorted(nodes, b)]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while True:
            further = root[root]
            if (further == root).all():
                break
            root = further
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    found = order[root[rank]]
    return nodes, nodes[found], place[found]


def link_groups(links: DataFrame) -> DataFrame:
    """node, component: a common node of its group for every node of ``links`` (src, dst, both bigint)."""
    live = cut_lineage(links.select("src", "dst"))
    parts = live.sparkSession.sparkContext.defaultParallelism + live.count() // EDGES_PER_PARTITION
    steps = []
    while not live.isEmpty():
        salt = len(steps) * 0x9E3779B9

        def join_up(batches, salt=salt):
            held = [(batch.column("src").to_numpy(), batch.column("dst").to_numpy()) for batch in batches]
            if held:
                nodes, roots, places = first_roots(*(np.concatenate(x) for x in zip(*held)), salt)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots), pa.array(places.view(np.int64))], ["src", "dst", "place"])

        pairs = cut_lineage(live.coalesce(parts).mapInArrow(join_up, "src bigint, dst bigint, place bigint"))
        # Places are unsigned; flipping the top bit makes signed numbers sort alike.
        step = cut_lineage(pairs.groupBy("src").agg(F.min(F.struct(
            F.col("place").bitwiseXOR(F.lit(-1 << 63)).alias("place"), "dst")).alias("first")).select("src", F.col("first.dst").alias("to"))
            .coalesce(parts))
        steps.append(step)
        ends = step.select(F.col("src").alias("dst"), F.col("to").alias("dst_to"))
        live = cut_lineage(pairs.where("src != dst").select("src", "dst").join(step, "src").join(ends, "dst").where("to != dst_to")
                           .select(F.col("to").alias("src"), F.col("dst_to").alias("dst")).coalesce(parts))
    if not steps:
        return live.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    last = steps.pop().select("src", F.col("to").alias("end"))
    for step in reversed(steps):
        last = step.join(last.withColumnRenamed("src", "to"), "to", "left").select("src", F.coalesce("end", "to").alias("end"))
    return cut_lineage(last.select(F.col("src").alias("node"), F.col("end").alias("component")).coalesce(parts))
