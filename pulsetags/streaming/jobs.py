"""Continuous jobs: the trend and sentiment dataflows over a line or feed stream.

Each job is one streaming aggregation whose state Spark checkpoints, so a
restart on the same checkpoint resumes where it stopped: files already read
are not read again, and totals are neither lost nor counted twice.  The whole
current result (a bounded table: watched tags or topics) is published to the
sinks after every micro-batch in complete mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsetags.functions.sentiment import SentimentScorer
from pulsetags.operators.aggregates import count_by, hash_occurrences, mean_polarity, top_k, watched_occurrences
from pulsetags.operators.filters import explode_lines, filter_tracked
from pulsetags.operators.topics import TopicDictionary
from pulsetags.operators.windows import bucket_start
from pulsetags.sources.feed import parse_posts

TRENDING_TRIGGER = "3 seconds"
SENTIMENT_TRIGGER = "2 seconds"


def trending_state(lines: DataFrame, watched) -> DataFrame:
    """hashtag, mentions: running watched-tag occurrences of a line stream."""
    return count_by(watched_occurrences(lines, watched, "line"), "hashtag")


def trending_result(state: DataFrame, k: int = 10) -> DataFrame:
    """The published trending snapshot: the top ``k`` of the running totals."""
    return top_k(state, k)


def topic_state(lines: DataFrame, dictionary: TopicDictionary, scorer: SentimentScorer,
                line: str = "line") -> DataFrame:
    """topic, polarity_sum, mentions: the running state of the sentiment job.

    One aggregation keeps both measures, which is what makes the job valid as
    a stream (joining two separately aggregated streams is not).
    """
    framed = explode_lines(lines.select(line), line, "line")
    topical = dictionary.assign(framed, "line", "topic").where(F.col("topic").isNotNull())
    scored = scorer.score_polarity(topical, "line")
    return scored.groupBy("topic").agg(F.sum("polarity").cast("bigint").alias("polarity_sum"),
                                       F.count(F.lit(1)).alias("mentions"))


def sentiment_result(state: DataFrame, with_mentions: bool = False) -> DataFrame:
    """The published sentiment snapshot: topic, [mentions,] avg_sentiment."""
    cols = ["topic"] + (["mentions"] if with_mentions else [])
    return state.select(*cols, mean_polarity(F.col("polarity_sum"), F.col("mentions")).alias("avg_sentiment"))


def deduplicated_posts(messages: DataFrame) -> DataFrame:
    """Posts of a feed stream with re-delivered copies of a post_id dropped.

    Seen ids live in checkpointed state.  Posts without an id cannot be
    matched and all pass.
    """
    posts = parse_posts(messages)
    with_id = posts.where(F.col("post_id").isNotNull()).dropDuplicates(["post_id"])
    return with_id.unionByName(posts.where(F.col("post_id").isNull()))


def dedup_topic_state(messages: DataFrame, dictionary: TopicDictionary, scorer: SentimentScorer) -> DataFrame:
    """topic, polarity_sum, mentions over de-duplicated, tracked feed posts."""
    posts = filter_tracked(deduplicated_posts(messages).select("text"), dictionary.tags)
    return topic_state(posts.withColumnRenamed("text", "line"), dictionary, scorer)


def batch_hashtag_counts(lines: DataFrame, interval_s: int = 3) -> DataFrame:
    """hashtag, mentions, last_seen for one batch of lines (all '#'-tokens)."""
    rows = lines.withColumn("batch_start", bucket_start("received_at", interval_s))
    occ = hash_occurrences(rows, "line", keep=["batch_start"])
    return occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("mentions"), F.max("batch_start").alias("last_seen"))


def windowed_counts(posts: DataFrame, watched, delay: str = "10 minutes", size: str = "1 hour") -> DataFrame:
    """window_start, window_end, hashtag, mentions by event time, late posts dropped.

    The watermark trails the newest post time by ``delay``; a window is
    emitted once the watermark passes its end, and posts older than the
    watermark no longer change any window.
    """
    occ = watched_occurrences(posts.withWatermark("created_at", delay), watched, "text", keep=["created_at"])
    agg = occ.groupBy(F.window("created_at", size), "hashtag").agg(F.count(F.lit(1)).alias("mentions"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "hashtag", "mentions")


def start(df: DataFrame, checkpoint: str, foreach_batch=None, output_mode: str = "complete",
          trigger: str | None = None, available_now: bool = False, sink_path: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a checkpointed stream: ``foreach_batch`` or a Parquet ``sink_path``."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
        return w.start()
    return w.format("parquet").option("path", sink_path).start()
