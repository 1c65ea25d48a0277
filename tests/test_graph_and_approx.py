"""Iterative and approximate jobs against brute-force answers computed in the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pulsetags.operators import graph as graph_operators
from pulsetags.operators.graph import follow_to_root
from pulsetags.plans import approx, archive, graph, relay, sentiment
from pulsetags.plans.graph import MIN_EDGE_POSTS


def _edges(spark, data_dir):
    co = graph.hashtag_cooccurrence(spark, data_dir).where(F.col("posts") >= MIN_EDGE_POSTS).collect()
    return [(r.tag_a, r.tag_b, r.posts) for r in co]


def test_clusters_match_union_find(spark, sf01):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, _ in _edges(spark, sf01):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.hashtag: (r.cluster, r.size) for r in graph.hashtag_clusters(spark, sf01).collect()}
    assert got == expected


def test_rank_is_the_pagerank_fixed_point(spark, sf01):
    edges = _edges(spark, sf01)
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, p in edges:
        w[idx[a], idx[b]] += p
        w[idx[b], idx[a]] += p
    transition = w / w.sum(axis=1, keepdims=True)
    n = len(nodes)
    exact = np.linalg.solve(np.eye(n) - 0.85 * transition.T, np.full(n, 0.15 / n))
    got = {r.hashtag: r.rank for r in graph.hashtag_rank(spark, sf01).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - exact[idx[k]]) for k in nodes) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_label_propagation_rounds(spark, sf01):
    edges = _edges(spark, sf01)
    vocab = {r.tag: (r.topic, r.priority) for r in relay.topic_vocabulary(spark, sf01).collect()}
    prio = {}
    for t, p in vocab.values():
        prio[t] = min(p, prio.get(t, p))
    adj = {}
    for a, b, p in edges:
        adj.setdefault(a, []).append((b, p))
        adj.setdefault(b, []).append((a, p))
    label = {n: (vocab[n][0], 0) for n in adj if n in vocab}
    rnd = 0
    while True:
        rnd += 1
        new = {}
        for n in adj:
            if n in label:
                continue
            votes = {}
            for m, p in adj[n]:
                if m in label:
                    votes[label[m][0]] = votes.get(label[m][0], 0) + p
            if votes:
                new[n] = (min(votes, key=lambda t: (-votes[t], prio[t], t)), rnd)
        if not new:
            break
        label.update(new)
    got = {r.hashtag: (r.topic, r.round) for r in graph.topic_label_propagation(spark, sf01).collect()}
    assert got == label


def test_follow_to_root_handles_chains_cycles_and_missing_parents(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, 5), (8, None)]
    links = spark.createDataFrame(rows, "node long, parent long")
    got = {r.node: (r.root, r.depth) for r in follow_to_root(links).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (None, None), 6: (None, None),
                   7: (None, None), 8: (8, 0)}


def test_roots_do_not_gather_in_one_partition(spark, monkeypatch):
    largest = []
    cut = graph_operators.cut_lineage

    def watched_cut(df):
        done = cut(df)
        largest.append(max(done.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()))
        return done

    monkeypatch.setattr(graph_operators, "cut_lineage", watched_cut)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        links = spark.range(8000).select(F.col("id").alias("node"), F.when(F.col("id") % 20 == 1, F.col("id") - 1).alias("parent"))
        got = follow_to_root(links).groupBy("depth").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {r["depth"]: r["count"] for r in got} == {0: 7600, 1: 400}
    assert max(largest) < 2000


def test_approximate_jobs_within_stated_error(spark, sf01):
    exact_distinct = archive.first_seen_hashtags(spark, sf01).count()
    est = approx.approx_distinct_hashtags(spark, sf01).first()[0]
    assert abs(est - exact_distinct) <= 0.05 * exact_distinct

    daily_exact = {r.day: r.n for r in archive.archive(spark, sf01).groupBy(F.to_date("created_at").alias("day"))
                   .agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in approx.approx_daily_active_users(spark, sf01).collect():
        assert abs(r.users - daily_exact[r.day]) <= 0.05 * daily_exact[r.day]

    counts = {r.hashtag: r.mentions for r in relay.count_by(
        relay.hash_occurrences(archive.archive(spark, sf01).select("text"), "text"), "hashtag").collect()}
    total = sum(counts.values())
    top = {r.hashtag: r.mentions for r in approx.approx_top_hashtags(spark, sf01).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * total} <= set(top)
    assert all(counts[t] >= 0.005 * total and abs(m - counts[t]) <= 0.02 * counts[t] for t, m in top.items())


def test_quantiles_within_rank_error(spark, sf01):
    from pulsetags.plans.common import archive as archive_posts, on_topic_lines, scorer, topics
    lines = scorer(spark, sf01).score(on_topic_lines(archive_posts(spark, sf01).select("text"),
                                                      topics(spark, sf01)), "line")
    scores = {}
    for r in lines.select("topic", "compound").collect():
        scores.setdefault(r.topic, []).append(r.compound)
    for r in approx.approx_sentiment_quantiles(spark, sf01).collect():
        xs = sorted(scores[r.topic])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_topic_shares_add_up(spark, sf01):
    shares = sentiment.topic_share_of_voice(spark, sf01).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-9
