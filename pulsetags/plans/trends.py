"""Trending hashtags (query A) and its relatives over the feed and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.functions.times import utc_day, utc_hour
from pulsetags.operators.aggregates import (
    chart_payload, count_by, hash_occurrences, ranked_top_k, top_k, watched_occurrences)
from pulsetags.operators.filters import filter_language
from pulsetags.plans.common import archive, feed_posts, watchlist_tags
from pulsetags.plans.reference_sql import FEED_POSTS, WATCHED, hash_tokens, watched_tokens

TOP_K = 10


def trending_from_posts(posts: DataFrame, watched, k: int = TOP_K) -> DataFrame:
    """hashtag, mentions: the ``k`` most mentioned watched tags of English posts."""
    english = filter_language(posts, ["en"])
    counts = count_by(watched_occurrences(english, watched, "text"), "hashtag")
    return top_k(counts, k)


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query A over the raw feed: top ten watched hashtags of English posts."""
    return trending_from_posts(feed_posts(spark, data_dir), watchlist_tags(spark, data_dir))


def archive_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query A as a backfill over the stored post archive."""
    posts = archive(spark, data_dir).select("lang", "text")
    return trending_from_posts(posts, watchlist_tags(spark, data_dir))


def hashtag_dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trending result as the dashboard's aligned arrays and form fields."""
    return chart_payload(trending_hashtags(spark, data_dir), "hashtag", "mentions", "bigint")


def trending_all_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank, hashtag, mentions: top ten of every '#'-token of the archive, no watchlist."""
    counts = count_by(hash_occurrences(archive(spark, data_dir).select("text"), "text"), "hashtag")
    return ranked_top_k(counts, TOP_K)


def hourly_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """window_start, hashtag, mentions: watched tags per tumbling hour of post time."""
    posts = archive(spark, data_dir).select("created_at", "text")
    occ = watched_occurrences(posts, watchlist_tags(spark, data_dir), "text", keep=["created_at"])
    return count_by(occ.select(utc_hour("created_at").alias("window_start"), "hashtag"),
                    "window_start", "hashtag")


def sliding_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """window_start, hashtag, mentions: one-hour windows sliding every 15 minutes."""
    posts = archive(spark, data_dir).select("created_at", "text")
    occ = watched_occurrences(posts, watchlist_tags(spark, data_dir), "text", keep=["created_at"])
    # Count per 15-minute slice first, then spread each slice to its four
    # windows: the expansion works on counts, not on occurrences.
    slices = count_by(occ.select(F.window("created_at", "15 minutes").start.alias("slice"), "hashtag"),
                      "slice", "hashtag", out="n")
    spread = slices.select(
        F.explode(F.array(*[F.col("slice") - F.expr(f"INTERVAL {15 * i} MINUTES") for i in range(4)]))
        .alias("window_start"), "hashtag", "n")
    return spread.groupBy("window_start", "hashtag").agg(F.sum("n").cast("bigint").alias("mentions"))


def hashtag_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """day, hashtag, mentions, prev_mentions, growth: day-over-day change per watched tag."""
    posts = archive(spark, data_dir).select("created_at", "text")
    occ = watched_occurrences(posts, watchlist_tags(spark, data_dir), "text", keep=["created_at"])
    daily = count_by(occ.select(utc_day("created_at").alias("day"), "hashtag"), "day", "hashtag")
    prev = daily.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("mentions").alias("prev_mentions"))
    joined = daily.join(prev, ["day", "hashtag"], "left").fillna(0, ["prev_mentions"])
    growth = F.when(F.col("prev_mentions") > 0,
                    F.col("mentions") / F.col("prev_mentions") - F.lit(1.0))
    return joined.select("day", "hashtag", "mentions", F.col("prev_mentions").cast("bigint"),
                         growth.cast("double").alias("growth"))


# Reference SQL (DuckDB) for the results above.
TRENDING_HASHTAGS_SQL = f"""
WITH {FEED_POSTS}, {WATCHED},
en AS (SELECT text FROM feed_posts WHERE lang = 'en'),
{watched_tokens("en", "occ")}
SELECT hashtag, count(*) AS mentions FROM occ GROUP BY hashtag
ORDER BY mentions DESC, hashtag LIMIT 10"""

ARCHIVE_TRENDING_HASHTAGS_SQL = f"""
WITH {WATCHED},
en AS (SELECT text FROM post_archive WHERE lang = 'en'),
{watched_tokens("en", "occ")}
SELECT hashtag, count(*) AS mentions FROM occ GROUP BY hashtag
ORDER BY mentions DESC, hashtag LIMIT 10"""

HASHTAG_DASHBOARD_PAYLOAD_SQL = f"""
WITH {FEED_POSTS}, {WATCHED},
en AS (SELECT text FROM feed_posts WHERE lang = 'en'),
{watched_tokens("en", "occ")},
res AS (SELECT hashtag, count(*) AS mentions FROM occ GROUP BY hashtag
        ORDER BY mentions DESC, hashtag LIMIT 10),
one AS (SELECT coalesce(list(hashtag ORDER BY mentions DESC, hashtag), []::VARCHAR[]) AS labels,
               coalesce(list(mentions ORDER BY mentions DESC, hashtag), []::BIGINT[]) AS vals FROM res)
SELECT labels, vals AS "values",
  '[' || array_to_string(list_transform(labels, lambda x: chr(39) || x || chr(39)), ', ') || ']' AS label_field,
  '[' || array_to_string(vals, ', ') || ']' AS data_field
FROM one"""

TRENDING_ALL_HASHTAGS_SQL = f"""
WITH {hash_tokens("post_archive", "text", "occ")},
c AS (SELECT hashtag, count(*) AS mentions FROM occ GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, hashtag COLLATE "C") AS INTEGER) AS rank, hashtag, mentions
FROM c ORDER BY mentions DESC, hashtag COLLATE "C" LIMIT 10"""

HOURLY_HASHTAG_COUNTS_SQL = f"""
WITH {WATCHED},
{watched_tokens("post_archive", "occ", "created_at")}
SELECT date_trunc('hour', created_at) AS window_start, hashtag, count(*) AS mentions
FROM occ GROUP BY ALL"""

SLIDING_HASHTAG_COUNTS_SQL = f"""
WITH {WATCHED},
{watched_tokens("post_archive", "occ", "created_at")},
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - INTERVAL (15 * k) MINUTE AS window_start, hashtag
      FROM occ, range(0, 4) AS r(k))
SELECT window_start, hashtag, count(*) AS mentions FROM w GROUP BY ALL"""

HASHTAG_GROWTH_SQL = f"""
WITH {WATCHED},
{watched_tokens("post_archive", "occ", "created_at")},
d AS (SELECT CAST(created_at AS DATE) AS day, hashtag, count(*) AS mentions FROM occ GROUP BY ALL)
SELECT a.day, a.hashtag, a.mentions, coalesce(b.mentions, 0) AS prev_mentions,
  CASE WHEN coalesce(b.mentions, 0) > 0 THEN a.mentions / b.mentions - 1.0 END AS growth
FROM d a LEFT JOIN d b ON b.hashtag = a.hashtag AND b.day = a.day - INTERVAL 1 DAY"""
