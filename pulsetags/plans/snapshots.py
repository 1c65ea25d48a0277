"""Replays of the streaming dashboards: the running totals after every batch.

A micro-batch of the live jobs holds the lines received in one trigger
interval.  These jobs rebuild, from the stored line stream, what each batch
published: batch_start is the line's arrival time rounded down to the
interval, and every batch that received a line shows the running totals of
all keys seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.functions.lookup import string_set
from pulsetags.functions.times import utc_day
from pulsetags.operators.aggregates import mean_polarity, watched_occurrences
from pulsetags.operators.windows import bucket_start, running_sums
from pulsetags.plans.common import relay, relay_line_rows, scorer, topics, watchlist_tags

TRENDING_INTERVAL_S = 3
SENTIMENT_INTERVAL_S = 2


def _grid(batches: DataFrame, keys: list[str], key: str) -> DataFrame:
    """Every batch with input paired with every dictionary key (a bounded list)."""
    return batches.select("batch_start", F.explode(string_set(keys)).alias(key))


def trending_hashtag_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_start, hashtag, mentions: running watched-tag totals after each 3 s batch."""
    rows = relay(spark, data_dir).withColumn("batch_start", bucket_start("received_at", TRENDING_INTERVAL_S))
    watched = watchlist_tags(spark, data_dir)
    batches = rows.select("batch_start").distinct()
    counts = watched_occurrences(rows, watched, "line", keep=["batch_start"]) \
        .groupBy("batch_start", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    grid = _grid(batches, watched, "hashtag").join(counts, ["batch_start", "hashtag"], "left").fillna(0, ["n"])
    run = running_sums(grid, "hashtag", "batch_start", ["n"], utc_day("batch_start"))
    return run.where(F.col("running_n") > 0).select(
        "batch_start", "hashtag", F.col("running_n").cast("bigint").alias("mentions"))


def topic_sentiment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_start, topic, avg_sentiment: running per-topic mean polarity after each 2 s batch."""
    rows = relay(spark, data_dir).withColumn("batch_start", bucket_start("received_at", SENTIMENT_INTERVAL_S))
    dictionary = topics(spark, data_dir)
    batches = rows.select("batch_start").distinct()
    lines = dictionary.assign(relay_line_rows(rows.select("batch_start", "line")), "line", "topic") \
        .where(F.col("topic").isNotNull())
    scored = scorer(spark, data_dir).score_polarity(lines, "line")
    per = scored.groupBy("batch_start", "topic").agg(F.sum("polarity").alias("ps"),
                                                     F.count(F.lit(1)).alias("n"))
    names = sorted(set(dictionary.lookup.mapping.values()))
    grid = _grid(batches, names, "topic").join(per, ["batch_start", "topic"], "left").fillna(0, ["ps", "n"])
    run = running_sums(grid, "topic", "batch_start", ["ps", "n"], utc_day("batch_start"))
    return run.where(F.col("running_n") > 0).select(
        "batch_start", "topic", mean_polarity(F.col("running_ps"), F.col("running_n")).alias("avg_sentiment"))


