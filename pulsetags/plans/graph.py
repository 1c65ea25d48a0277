"""Hashtag graph jobs: co-occurrence edges, clusters, centrality, topic expansion, reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.functions.text import text_tokens
from pulsetags.operators.graph import connected_components, follow_to_root, propagate_labels, weighted_pagerank
from pulsetags.operators.topics import topic_vocabulary
from pulsetags.plans.common import archive
from pulsetags.plans.reference_sql import hash_tokens
from pulsetags.sources.tables import read_table

# Shared posts an edge needs to join two hashtags in the graph.
MIN_EDGE_POSTS = 3


def post_hashtag_sets(posts: DataFrame) -> DataFrame:
    """post_id, tags: the sorted set of lower-cased '#'-tokens of each distinct post.

    Copies of a post share its text, so any copy gives the same set.
    """
    one = posts.select("post_id", "text").dropDuplicates(["post_id"])
    tags = F.array_sort(F.array_distinct(F.filter(
        F.transform(text_tokens(F.col("text")), lambda t: F.lower(t)), lambda t: t.contains("#"))))
    return one.select("post_id", tags.alias("tags"))


def cooccurrence(posts: DataFrame) -> DataFrame:
    """tag_a, tag_b, posts: distinct posts holding both tags, tag_a < tag_b.

    Pairs are formed inside each post's own tag set and counted with a partial
    aggregation, so a pair shared by many posts never gathers in one task.
    """
    sets = post_hashtag_sets(posts)
    pairs = F.flatten(F.transform(F.col("tags"), lambda a, i: F.transform(
        F.slice(F.col("tags"), i + 2, F.greatest(F.size("tags") - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (sets.where(F.size("tags") >= 2).select(F.inline(pairs))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))


def hashtag_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """src, dst, w: co-occurrence edges with at least MIN_EDGE_POSTS shared posts."""
    co = cooccurrence(archive(spark, data_dir))
    return co.where(F.col("posts") >= MIN_EDGE_POSTS).select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("posts").alias("w"))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """tag_a, tag_b, posts over the archive."""
    return cooccurrence(archive(spark, data_dir))


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, cluster, size: connected groups of frequently co-occurring hashtags."""
    comp = connected_components(hashtag_edges(spark, data_dir))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("hashtag"), F.col("component").alias("cluster"), "size")


def hashtag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, rank: weighted PageRank centrality in the co-occurrence graph."""
    ranks = weighted_pagerank(hashtag_edges(spark, data_dir))
    return ranks.select(F.col("node").alias("hashtag"), "rank")


def topic_label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, topic, round: the topic dictionary extended through the graph."""
    topic_tags = read_table(spark, data_dir, "topic_tags")
    vocab = topic_vocabulary(topic_tags)
    seeds = vocab.select(F.col("tag").alias("node"), F.col("topic").alias("label"))
    priorities = topic_tags.groupBy(F.col("topic").alias("label")).agg(F.min("priority").alias("priority"))
    labelled = propagate_labels(hashtag_edges(spark, data_dir), seeds, priorities)
    return labelled.select(F.col("node").alias("hashtag"), F.col("label").alias("topic"),
                           F.col("round").cast("int").alias("round"))


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, root_id, depth, thread_size: where each reply chain starts."""
    posts = archive(spark, data_dir).select("post_id", "reply_to").dropDuplicates(["post_id"])
    known = posts.select(F.col("post_id").alias("reply_to"))
    parents = posts.join(known, "reply_to", "left_semi").select("post_id", "reply_to")
    links = posts.select(F.col("post_id").alias("node")).join(
        parents.select(F.col("post_id").alias("node"), F.col("reply_to").alias("parent")), "node", "left")
    roots = follow_to_root(links)
    sizes = roots.where(F.col("root").isNotNull()).groupBy("root").agg(F.count(F.lit(1)).alias("thread_size"))
    return roots.join(sizes, "root", "left").select(
        F.col("node").alias("post_id"), F.col("root").alias("root_id"), "depth", "thread_size")


# Reference SQL (DuckDB) for the results above.
HASHTAG_COOCCURRENCE_SQL = f"""
WITH one AS (SELECT post_id, any_value(text) AS text FROM post_archive GROUP BY post_id),
{hash_tokens("one", "text", "occ", "post_id")},
s AS (SELECT DISTINCT post_id, hashtag FROM occ)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM s a JOIN s b ON a.post_id = b.post_id AND a.hashtag COLLATE "C" < b.hashtag COLLATE "C"
GROUP BY 1, 2"""

REPLY_THREAD_ROOTS_SQL = """
WITH RECURSIVE p AS (SELECT post_id, any_value(reply_to) AS reply_to FROM post_archive GROUP BY post_id),
par AS (SELECT p.post_id, CASE WHEN EXISTS (SELECT 1 FROM p q WHERE q.post_id = p.reply_to)
                               THEN p.reply_to END AS parent FROM p),
walk(post_id, cur, depth) AS (
  SELECT post_id, post_id, 0 FROM par
  UNION ALL
  SELECT w.post_id, par.parent, w.depth + 1 FROM walk w JOIN par ON par.post_id = w.cur
  WHERE par.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM par)),
ends AS (SELECT w.post_id, w.cur AS root_id, w.depth FROM walk w JOIN par ON par.post_id = w.cur
         WHERE par.parent IS NULL),
r AS (SELECT par.post_id, e.root_id, CAST(e.depth AS INTEGER) AS depth
      FROM par LEFT JOIN ends e ON e.post_id = par.post_id)
SELECT post_id, root_id, depth,
       CASE WHEN root_id IS NOT NULL THEN count(*) OVER (PARTITION BY root_id) END AS thread_size
FROM r"""
