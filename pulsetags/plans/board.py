"""The daily topic board: volume, audience, mood and leading hashtag per day and topic, refreshed in steps.

A refresh scores only the days whose posts changed.  What each day holds is
known by a checksum of its posts and of the dictionaries, so late posts
rebuild their own day, and new dictionaries rebuild all.  Running values come
from the stored sums of all days, a table of one row per day and topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsetags.functions.times import utc_day
from pulsetags.operators.aggregates import hash_occurrences, mean_polarity
from pulsetags.operators.graph import cut_lineage
from pulsetags.plans.common import scored_topic_lines, scorer, topics
from pulsetags.plans.feed import feed_archive_merge, stored_feed
from pulsetags.plans.reference_sql import FEED_POSTS, hash_tokens, round2
from pulsetags.plans.sentiment import _scored_lines_sql
from pulsetags.sources.tables import read_table
from pulsetags.streaming.kept import VersionedTable, kept_dir

DAY_CODES = "day date, posts bigint, code decimal(38,0)"
DAY_FACTS = "topic string, posts bigint, accounts bigint, mentions bigint, polarity_sum bigint, top_hashtag string, day date"


def day_facts(posts: DataFrame, dictionary, sc) -> DataFrame:
    """What each (day, topic) holds by itself, from posts (day, post_id, user_id, text) with one row per post."""
    lines = scored_topic_lines(posts, dictionary, sc, keep=["day", "post_id", "user_id"])
    facts = lines.groupBy("day", "topic").agg(
        F.count_distinct("post_id").alias("posts"), F.count_distinct("user_id").alias("accounts"),
        F.count(F.lit(1)).alias("mentions"), F.sum("polarity").cast("long").alias("polarity_sum"))
    tags = hash_occurrences(lines, "line", keep=["day", "topic"]).groupBy("day", "topic", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    top = tags.groupBy("day", "topic").agg(F.min_by("hashtag", F.struct(-F.col("n"), "hashtag")).alias("top_hashtag"))
    return facts.join(top, ["day", "topic"], "left").select("topic", "posts", "accounts", "mentions", "polarity_sum", "top_hashtag", "day")


def refresh_board(posts: DataFrame, dictionary, sc, rules: int, folder: str) -> DataFrame:
    """The stored facts of all days in ``folder``, after rebuilding the days whose posts changed.

    ``posts`` holds one row per post; ``rules`` is a checksum of the
    dictionaries.  A refresh that was cut off is done again by the next one.
    """
    spark = posts.sparkSession
    days, facts = VersionedTable(f"{folder}/days", DAY_CODES), VersionedTable(f"{folder}/facts", DAY_FACTS, split_by="day")
    dated = posts.where(F.col("created_at").isNotNull()).select(utc_day("created_at").alias("day"), "post_id", "user_id", "text")
    code = F.sum(F.xxhash64(F.lit(rules), "post_id", "user_id", "text").cast("decimal(20,0)")).cast("decimal(38,0)")
    now = cut_lineage(dated.groupBy("day").agg(F.count(F.lit(1)).alias("posts"), code.alias("code")))
    same = cut_lineage(now.join(days.read(spark), ["day", "posts", "code"], "left_semi").select("day"))
    if same.count() < now.count() or days.read(spark).count() > now.count():
        changed = day_facts(dated.join(same, "day", "left_anti"), dictionary, sc)
        kept = facts.read(spark).join(same, "day", "left_semi")
        facts.replace(cut_lineage(kept.select(changed.columns).unionByName(changed)))
        days.replace(now)
    return facts.read(spark)


def served_board(facts: DataFrame) -> DataFrame:
    """The board itself: facts with the mean of each day and of all days up to it."""
    earlier = Window.partitionBy("topic").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = mean_polarity(F.sum("polarity_sum").over(earlier), F.sum("mentions").over(earlier))
    return facts.select("day", "topic", "posts", "accounts", "mentions", mean_polarity(F.col("polarity_sum"), F.col("mentions")).alias("avg_sentiment"),
                        running.alias("running_sentiment"), "top_hashtag")


def daily_topic_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """day, topic, posts, accounts, mentions, avg_sentiment, running_sentiment, top_hashtag over archive and feed."""
    stored_feed(spark, data_dir)
    tables = [read_table(spark, data_dir, name) for name in ("topic_tags", "lexicon", "modifier_words")]
    rules = sum(int(t.agg(F.coalesce(F.sum(F.xxhash64(*t.columns).cast("decimal(20,0)")), F.lit(0))).first()[0]) for t in tables) % (1 << 62)
    facts = refresh_board(feed_archive_merge(spark, data_dir), topics(spark, data_dir), scorer(spark, data_dir), rules,
                          kept_dir(spark, data_dir, "topic_board"))
    return served_board(facts)


DAILY_TOPIC_BOARD_SQL = f"""
WITH {FEED_POSTS},
candidates AS (
  SELECT post_id, created_at, received_at, user_id, text, 0 AS o FROM post_archive
  UNION ALL SELECT post_id, created_at, received_at, user_id, text, 1 FROM feed_posts WHERE post_id IS NOT NULL),
merged AS (
  SELECT CAST(created_at AS DATE) AS day, post_id, user_id, text
  FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, o) AS rn FROM candidates)
  WHERE rn = 1 AND created_at IS NOT NULL),
{_scored_lines_sql("merged", "day, post_id, user_id")},
{hash_tokens("tl", "line", "ht", "day, topic")},
top AS (
  SELECT day, topic, hashtag FROM (
    SELECT day, topic, hashtag, row_number() OVER (PARTITION BY day, topic ORDER BY count(*) DESC, hashtag) AS rn
    FROM ht GROUP BY day, topic, hashtag) WHERE rn = 1),
facts AS (
  SELECT day, topic, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS accounts, count(*) AS mentions, sum(polarity) AS s
  FROM sl GROUP BY day, topic)
SELECT day, topic, posts, accounts, mentions, {round2("s / mentions")} AS avg_sentiment,
  {round2("sum(s) OVER w / sum(mentions) OVER w")} AS running_sentiment, hashtag AS top_hashtag
FROM facts LEFT JOIN top USING (day, topic) WINDOW w AS (PARTITION BY topic ORDER BY day)"""
