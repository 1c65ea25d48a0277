"""Topic sentiment (query B) and its breakdowns over the feed and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.functions.times import utc_day
from pulsetags.operators.aggregates import chart_payload, topic_sentiment as mean_by_topic
from pulsetags.operators.filters import DECLARED_BOX, filter_bbox
from pulsetags.plans.common import (
    archive, feed_posts, on_topic_lines, scored_topic_lines, scorer, topics)
from pulsetags.plans.reference_sql import FEED_POSTS, VOCAB, line_scores, line_topics, lines_of, round2, tracked


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query B over the raw feed: mean line polarity per topic, 2 decimals."""
    lines = scored_topic_lines(feed_posts(spark, data_dir).select("text"), topics(spark, data_dir),
                               scorer(spark, data_dir))
    return mean_by_topic(lines)


def archive_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query B as a backfill over the stored post archive."""
    lines = scored_topic_lines(archive(spark, data_dir).select("text"), topics(spark, data_dir),
                               scorer(spark, data_dir))
    return mean_by_topic(lines)


def sentiment_dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic sentiment result as the dashboard's aligned arrays and form fields."""
    return chart_payload(topic_sentiment(spark, data_dir), "topic", "avg_sentiment", "double")


def topic_sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """lang, topic, mentions, avg_sentiment over the archive (null lang is a group)."""
    lines = scored_topic_lines(archive(spark, data_dir).select("lang", "text"), topics(spark, data_dir),
                               scorer(spark, data_dir), keep=["lang"])
    return mean_by_topic(lines, "lang", with_mentions=True)


def topic_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """day, topic, mentions, positive, negative, avg_sentiment by the UTC day written."""
    posts = archive(spark, data_dir).select(utc_day("created_at").alias("day"), "text")
    lines = scored_topic_lines(posts, topics(spark, data_dir), scorer(spark, data_dir), keep=["day"])
    p = F.col("polarity")
    agg = lines.groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count(F.when(p == 1, 1)).alias("positive"),
        F.count(F.when(p == -1, 1)).alias("negative"))
    from pulsetags.operators.aggregates import mean_polarity
    return agg.select("day", "topic", "mentions", "positive", "negative",
                      mean_polarity(F.col("positive") - F.col("negative"), F.col("mentions"))
                      .alias("avg_sentiment"))


def geo_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, mentions, avg_sentiment over posts inside the declared location box."""
    posts = filter_bbox(archive(spark, data_dir).select("lon", "lat", "text"), *DECLARED_BOX)
    lines = scored_topic_lines(posts.select("text"), topics(spark, data_dir), scorer(spark, data_dir))
    return mean_by_topic(lines, with_mentions=True)


def topic_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, mentions, share: each topic's part of all on-topic archive lines."""
    lines = on_topic_lines(archive(spark, data_dir).select("text"), topics(spark, data_dir))
    counts = lines.groupBy("topic").agg(F.count(F.lit(1)).alias("mentions"))
    # The per-topic table is as small as the dictionary, so the total is a
    # window over a handful of rows.
    from pyspark.sql import Window
    total = F.sum("mentions").over(Window.partitionBy())
    return counts.select("topic", "mentions", (F.col("mentions") / total).cast("double").alias("share"))


def distinct_users_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, users, posts, mentions: breadth of each topic's audience."""
    lines = on_topic_lines(archive(spark, data_dir).select("post_id", "user_id", "text"),
                           topics(spark, data_dir), keep=["post_id", "user_id"])
    return lines.groupBy("topic").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("post_id").alias("posts"),
        F.count(F.lit(1)).alias("mentions"))


def _scored_lines_sql(posts: str, cols: str = "") -> str:
    """CTEs ending in ``sl``: on-topic lines of tracked ``posts`` with polarity."""
    sel = f"{cols}, " if cols else ""
    return f"""{VOCAB},
{tracked(posts, "tp")},
{lines_of("tp", "ln", cols)},
{line_topics("ln", "lt")},
tl AS (SELECT ln.lid, {"".join("ln." + c.strip() + ", " for c in cols.split(",") if c.strip())}ln.line, lt.topic
       FROM ln JOIN lt ON ln.lid = lt.lid),
{line_scores("tl", "sc")},
sl AS (SELECT {sel}tl.topic, sc.compound, sc.polarity FROM tl JOIN sc ON tl.lid = sc.lid)"""


# Reference SQL (DuckDB) for the results above.
TOPIC_SENTIMENT_SQL = f"""
WITH {FEED_POSTS},
{_scored_lines_sql("feed_posts")}
SELECT topic, {round2("sum(polarity) / count(*)")} AS avg_sentiment FROM sl GROUP BY topic"""

ARCHIVE_TOPIC_SENTIMENT_SQL = f"""
WITH {_scored_lines_sql("post_archive")}
SELECT topic, {round2("sum(polarity) / count(*)")} AS avg_sentiment FROM sl GROUP BY topic"""

SENTIMENT_DASHBOARD_PAYLOAD_SQL = f"""
WITH {FEED_POSTS},
{_scored_lines_sql("feed_posts")},
res AS (SELECT topic, {round2("sum(polarity) / count(*)")} AS v FROM sl GROUP BY topic),
one AS (SELECT coalesce(list(topic ORDER BY v DESC, topic), []::VARCHAR[]) AS labels,
               coalesce(list(v ORDER BY v DESC, topic), []::DOUBLE[]) AS vals FROM res)
SELECT labels, vals AS "values",
  '[' || array_to_string(list_transform(labels, lambda x: chr(39) || x || chr(39)), ', ') || ']' AS label_field,
  '[' || array_to_string(list_transform(vals, lambda x: CAST(x AS VARCHAR)), ', ') || ']' AS data_field
FROM one"""

TOPIC_SENTIMENT_BY_LANGUAGE_SQL = f"""
WITH {_scored_lines_sql("post_archive", "lang")}
SELECT lang, topic, count(*) AS mentions, {round2("sum(polarity) / count(*)")} AS avg_sentiment
FROM sl GROUP BY lang, topic"""

TOPIC_SENTIMENT_DAILY_SQL = f"""
WITH pa AS (SELECT CAST(created_at AS DATE) AS day, text FROM post_archive),
{_scored_lines_sql("pa", "day")}
SELECT day, topic, count(*) AS mentions, count(*) FILTER (WHERE polarity = 1) AS positive,
  count(*) FILTER (WHERE polarity = -1) AS negative, {round2("sum(polarity) / count(*)")} AS avg_sentiment
FROM sl GROUP BY day, topic"""

GEO_TOPIC_SENTIMENT_SQL = f"""
WITH geo AS (SELECT text FROM post_archive WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50),
{_scored_lines_sql("geo")}
SELECT topic, count(*) AS mentions, {round2("sum(polarity) / count(*)")} AS avg_sentiment FROM sl GROUP BY topic"""

TOPIC_SHARE_OF_VOICE_SQL = f"""
WITH {VOCAB},
{tracked("post_archive", "tp")},
{lines_of("tp", "ln")},
{line_topics("ln", "lt")},
c AS (SELECT topic, count(*) AS mentions FROM lt GROUP BY topic)
SELECT topic, mentions, mentions / sum(mentions) OVER () AS share FROM c"""

DISTINCT_USERS_PER_TOPIC_SQL = f"""
WITH {VOCAB},
{tracked("post_archive", "tp")},
{lines_of("tp", "ln", "post_id, user_id")},
{line_topics("ln", "lt")}
SELECT lt.topic, count(DISTINCT ln.user_id) AS users, count(DISTINCT ln.post_id) AS posts, count(*) AS mentions
FROM lt JOIN ln ON lt.lid = ln.lid GROUP BY lt.topic"""
