"""Iterative graph operators on edge DataFrames.

Every round is a join and an aggregation over the edge list, so rounds stay
distributed however large the graph grows.  Lineage is cut every few rounds
with ``DataFrame.checkpoint`` (the session's shared checkpoint folder), so a
long loop neither grows its plan nor loses its progress with an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsetags.session import checkpoint_root

# Rounds between lineage cuts in iterative loops.
CHECKPOINT_EVERY = 4
# Edges that one more partition is given for.
EDGES_PER_PARTITION = 1 << 18


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = None) -> DataFrame:
    """Both directions of each edge: src, dst[, w]."""
    cols = [F.col(src).alias("src"), F.col(dst).alias("dst")]
    back = [F.col(dst).alias("src"), F.col(src).alias("dst")]
    if weight:
        cols.append(F.col(weight).alias("w"))
        back.append(F.col(weight).alias("w"))
    return edges.select(*cols).unionByName(edges.select(*back))


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node label reachable from each node.

    Randomised contraction: every round gives the nodes a fresh random order,
    merges each node into the first of itself and its neighbours in that
    order, and keeps only the edges between different merged nodes.  Each
    round removes a constant share of the nodes on average, whatever the
    graph's diameter, so long chains take logarithmically many rounds.  The
    partitions of every round follow the number of edges, because a round's
    cost on a small graph is the number of files that its exchanges write.
    """
    both = cut_lineage(undirected(edges))
    parts = both.sparkSession.sparkContext.defaultParallelism + both.count() // EDGES_PER_PARTITION
    both = both.coalesce(parts)
    nodes = both.select(F.col("src").alias("node")).distinct()
    live = cut_lineage(both.where(F.col("src") != F.col("dst")).distinct().coalesce(parts))
    steps = []
    while True:
        order = lambda name: F.xxhash64(F.lit(len(steps)), F.col(name))
        first = live.groupBy("src").agg(F.min(F.struct(order("dst").alias("o"), F.col("dst").alias("dst"))).alias("m"))
        step = cut_lineage(first.select("src", F.when(F.col("m.o") < order("src"), F.col("m.dst"))
                                        .otherwise(F.col("src")).alias("to")).coalesce(parts))
        if step.isEmpty():
            break
        steps.append(step)
        ends = step.select(F.col("src").alias("dst"), F.col("to").alias("dst_to"))
        live = cut_lineage(live.join(step, "src").coalesce(parts).join(ends, "dst").where(F.col("to") != F.col("dst_to"))
                           .select(F.col("to").alias("src"), F.col("dst_to").alias("dst")).coalesce(parts)
                           .distinct().coalesce(parts))
    # Each step maps the nodes that were left to fewer ones; follow them from the last to the first.
    last = nodes.select(F.col("node").alias("src"), F.col("node").alias("end")).limit(0)
    for done, step in enumerate(reversed(steps), 1):
        last = step.join(last.withColumnRenamed("src", "to"), "to", "left").select(
            "src", F.coalesce("end", "to").alias("end")).coalesce(parts)
        if done % CHECKPOINT_EVERY == 0:
            last = cut_lineage(last)
    merged = cut_lineage(nodes.join(last.withColumnRenamed("src", "node"), "node", "left")
                         .select("node", F.coalesce("end", "node").alias("end")).coalesce(parts))
    labels = merged.groupBy("end").agg(F.min("node").alias("component"))
    return merged.join(labels, "end").select("node", "component").coalesce(parts)


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
                      rounds_per_check: int = 8) -> DataFrame:
    """node, rank: the fixed point of weighted PageRank on an undirected graph.

    ``edges`` holds each undirected edge once as src, dst, w.  Every node of
    the edge list has at least one edge, so there is no dangling mass and the
    ranks sum to 1.  Iteration starts from the weighted-degree distribution,
    which is the fixed point without teleportation on an undirected graph and
    so already close to the answer.  ``rounds_per_check`` rounds run as one
    plan between convergence checks; the loop stops once no rank moved by
    more than ``tol`` times the average rank over a whole check.
    """
    both = cut_lineage(undirected(edges, weight="w"))
    out_w = both.groupBy("src").agg(F.sum("w").alias("total_w"))
    transitions = cut_lineage(both.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("total_w")).alias("p")))
    degree = cut_lineage(out_w.select(F.col("src").alias("node"), F.col("total_w").cast("double").alias("wd")))
    n, total = degree.agg(F.count(F.lit(1)), F.sum("wd")).first()
    ranks = cut_lineage(degree.select("node", (F.col("wd") / F.lit(total)).alias("rank")))
    while True:
        new = ranks
        for _ in range(rounds_per_check):
            # Every node has an edge, so every node receives flow: the
            # aggregated inflow already lists all nodes.
            new = (transitions.join(new, transitions.src == new.node)
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
                   .select(F.col("dst").alias("node"),
                           (F.lit((1 - damping) / n) + F.lit(damping) * F.col("inflow")).alias("rank")))
        new = cut_lineage(new)
        delta = new.join(ranks.withColumnRenamed("rank", "old"), "node") \
                   .agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new
        if delta is None or delta <= tol / n:
            return ranks


def propagate_labels(edges: DataFrame, seeds: DataFrame, priorities: DataFrame) -> DataFrame:
    """node, label, round: labels spread from seeds to unlabelled neighbours, round by round.

    ``edges`` holds undirected weighted edges once (src, dst, w); ``seeds``
    holds node, label for round 0; ``priorities`` holds label, priority.  In
    each round an unlabelled node next to labelled nodes takes the label with
    the largest summed edge weight, ties to the lower priority and then the
    label name.  Labels never change once set.
    """
    both = cut_lineage(undirected(edges, weight="w"))
    graph_nodes = both.select(F.col("src").alias("node")).distinct()
    labelled = seeds.join(graph_nodes, "node", "left_semi").withColumn("round", F.lit(0))
    labelled = cut_lineage(labelled)
    rnd = 0
    while True:
        rnd += 1
        frontier = (both.join(labelled.select(F.col("node").alias("src"), "label"), "src")
                    .join(labelled.select(F.col("node").alias("dst")), "dst", "left_anti"))
        votes = frontier.groupBy("dst", "label").agg(F.sum("w").alias("weight")).join(priorities, "label")
        best = votes.groupBy("dst").agg(F.min_by(
            "label", F.struct((-F.col("weight")).alias("w"), F.col("priority"), F.col("label"))).alias("label"))
        new = best.select(F.col("dst").alias("node"), "label", F.lit(rnd).alias("round"))
        new = cut_lineage(new)
        if new.limit(1).count() == 0:
            return labelled
        labelled = cut_lineage(labelled.unionByName(new))


def follow_to_root(parents: DataFrame) -> DataFrame:
    """node, root, depth: the end of each node's parent chain, by pointer jumping.

    ``parents`` holds node, parent (null for a root); every parent is itself a
    node.  Each round replaces a node's pointer by its pointer's pointer, so a
    chain of length L resolves in about log2(L) rounds.  Only nodes that have
    a parent take part in the joins: the many roots would all meet under one
    null key.  Nodes whose chain runs into a cycle never reach a root and get
    null root and depth.
    """
    parents = cut_lineage(parents)
    state = cut_lineage(parents.where(F.col("parent").isNotNull()).select(
        "node", F.col("parent").alias("ptr"), F.lit(1).cast("bigint").alias("dist"), F.lit(False).alias("done")))
    n = state.count()
    while True:
        # A pointer that no node with a parent answers to names a root; a cycle is
        # proven once the jump distance exceeds the number of nodes with a parent.
        hop = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("dist").alias("d2"), F.col("done").alias("done2"))
        state = cut_lineage(state.where(~F.col("done")).join(hop, "ptr", "left").select(
            "node", F.coalesce("ptr2", "ptr").alias("ptr"), (F.col("dist") + F.coalesce("d2", F.lit(0))).alias("dist"),
            (F.col("ptr2").isNull() | F.col("done2")).alias("done")).unionByName(state.where("done")))
        if state.where(~F.col("done") & (F.col("dist") <= n)).isEmpty():
            break
    ends = parents.where(F.col("parent").isNull()).select("node", F.col("node").alias("root"), F.lit(0).alias("depth"))
    return ends.unionByName(state.select("node", F.when(F.col("done"), F.col("ptr")).alias("root"),
                                         F.when(F.col("done"), F.col("dist")).cast("int").alias("depth")))
