"""Pipeline pieces shared by the trend and sentiment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.functions.sentiment import SentimentScorer
from pulsetags.operators.filters import explode_lines, filter_tracked, tracked_terms, watched_tags
from pulsetags.operators.topics import TopicDictionary
from pulsetags.sources.feed import parse_posts
from pulsetags.sources.tables import read_table


def feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable posts parsed from the raw feed (re-delivered copies kept)."""
    return parse_posts(read_table(spark, data_dir, "feed_messages"))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_archive")


def relay(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relay_lines")


def watchlist_tags(spark: SparkSession, data_dir: str, lower: bool = True) -> list[str]:
    return watched_tags(read_table(spark, data_dir, "watchlist"), lower=lower)


def topics(spark: SparkSession, data_dir: str) -> TopicDictionary:
    return TopicDictionary(read_table(spark, data_dir, "topic_tags"))


def scorer(spark: SparkSession, data_dir: str) -> SentimentScorer:
    return SentimentScorer(read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "modifier_words"))


def on_topic_lines(posts: DataFrame, dictionary: TopicDictionary, keep=(), track: bool = True) -> DataFrame:
    """Lines of (tracked) posts labelled with their topic; lines without one drop.

    ``keep`` names post columns carried along with ``line`` and ``topic``.
    """
    if track:
        posts = filter_tracked(posts, dictionary.tags)
    lines = explode_lines(posts.select(*keep, "text"), "text", "line")
    return dictionary.assign(lines, "line", "topic").where(F.col("topic").isNotNull())


def relay_line_rows(lines: DataFrame) -> DataFrame:
    """Relay rows framed into lines: a CR inside a row is a further break."""
    return explode_lines(lines, "line", "line")


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch input to as many tasks as the session setting ``pulsetags.scoringPartitions`` names.

    For tables in few row groups, whose scan would keep the per-line scoring
    on few cores.  Without the setting, lines are scored where they are read.
    """
    parts = df.sparkSession.conf.get("pulsetags.scoringPartitions", None)
    return df if df.isStreaming or not parts else df.repartition(int(parts))


def scored_topic_lines(posts: DataFrame, dictionary: TopicDictionary, sc: SentimentScorer,
                       keep=(), track: bool = True) -> DataFrame:
    """On-topic lines with ``compound`` and ``polarity``; only these are scored."""
    return sc.score_polarity(spread(on_topic_lines(posts, dictionary, keep, track)), "line")
