"""Approximate answers with bounded memory and stated error, from Spark's sketches.

Sketch aggregates are mergeable: each task builds a small sketch of its rows,
the shuffle moves sketches rather than rows, and a hot key costs one sketch
per partition.  Sketches can also be stored and merged later (for example
per day into per month) without rereading the posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.functions.times import utc_day
from pulsetags.operators.aggregates import hash_occurrences, watched_occurrences
from pulsetags.plans.common import archive, on_topic_lines, scorer, topics, watchlist_tags

# HyperLogLog precision: 2^14 registers give about 0.8% relative standard error.
HLL_LG_K = 14
# KLL sketch size: normalised rank error about 0.2% at k = 1000 (single-sided).
KLL_K = 1000
# Items tracked by the frequent-items sketch behind heavy-hitter detection.
TOP_ITEMS_TRACKED = 100_000
# Heavy hitters: report tags estimated at this share of all occurrences or more,
# between the must-report share (1%) and the must-not share (0.5%).
HEAVY_SHARE = 0.0075
# The most heavy hitters that can reach HEAVY_SHARE.
MAX_HEAVY = int(1 / HEAVY_SHARE) + 1


def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """distinct_hashtags: HyperLogLog estimate of the archive's distinct '#'-tokens."""
    occ = hash_occurrences(archive(spark, data_dir).select("text"), "text")
    return occ.agg(F.hll_sketch_estimate(F.hll_sketch_agg("hashtag", HLL_LG_K)).cast("double")
                   .alias("distinct_hashtags"))


def approx_users_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, users: HyperLogLog estimate of distinct accounts per watched tag."""
    posts = archive(spark, data_dir).select("user_id", "text")
    occ = watched_occurrences(posts, watchlist_tags(spark, data_dir), "text", keep=["user_id"])
    return occ.groupBy("hashtag").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("users"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """day, users: HyperLogLog estimate of distinct posting accounts per UTC day."""
    posts = archive(spark, data_dir).select(utc_day("created_at").alias("day"), "user_id")
    return posts.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("users"))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, mentions: heavy-hitter '#'-tokens from a frequent-items sketch.

    The sketch tracks at most TOP_ITEMS_TRACKED items per task and merges
    across tasks; the total number of occurrences is counted exactly in the
    same pass.
    """
    occ = hash_occurrences(archive(spark, data_dir).select("text"), "text")
    summary = occ.agg(
        F.expr(f"approx_top_k(hashtag, {MAX_HEAVY}, {TOP_ITEMS_TRACKED})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    items = summary.select(F.explode("top").alias("t"), "n")
    return items.where(F.col("t.count") >= F.col("n") * HEAVY_SHARE).select(
        F.col("t.item").alias("hashtag"), F.col("t.count").cast("double").alias("mentions"))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, p50, p90: KLL-sketch quantiles of the compound score of on-topic lines."""
    lines = scorer(spark, data_dir).score(
        on_topic_lines(archive(spark, data_dir).select("text"), topics(spark, data_dir)), "line")
    sk = lines.groupBy("topic").agg(F.kll_sketch_agg_double("compound", KLL_K).alias("sk"))
    return sk.select("topic",
                     F.kll_sketch_get_quantile_double("sk", F.lit(0.5)).alias("p50"),
                     F.kll_sketch_get_quantile_double("sk", F.lit(0.9)).alias("p90"))
