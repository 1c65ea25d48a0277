"""The topic dictionary: one vocabulary of tags, and topic assignment per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsetags.functions.lookup import DictionaryTooLarge, MapLookup
from pulsetags.functions.once import computed_once
from pulsetags.functions.text import clean_tokens, cleaned_words


def topic_vocabulary(topic_tags: DataFrame) -> DataFrame:
    """One row per lower-cased tag: the winning topic and priority, and flags.

    A tag listed under several topics belongs to the topic with the lowest
    priority (ties go to the topic name in code point order).  ``topics``
    counts the distinct topics listing the tag, and ``matchable`` is false for
    tags that cleaning changes (anything besides a-z and '#'), which can
    therefore never match a cleaned line.
    """
    tags = topic_tags.select("topic", F.lower("tag").alias("tag"), "priority")
    return (tags.groupBy("tag")
            .agg(F.min_by(F.struct("topic", "priority"), F.struct("priority", "topic")).alias("win"),
                 F.count_distinct("topic").alias("topics"))
            .select("tag", F.col("win.topic").alias("topic"), F.col("win.priority").alias("priority"),
                    F.col("topics").cast("bigint").alias("topics"),
                    F.col("tag").rlike("^[a-z#]*$").alias("matchable")))


class TopicDictionary:
    """Tag -> topic lookup inlined into the plan (the dictionary is bounded)."""

    def __init__(self, topic_tags: DataFrame):
        vocab = topic_vocabulary(topic_tags)
        self.lookup = MapLookup.from_df(vocab, "tag", "topic", "string")

    @property
    def tags(self) -> list[str]:
        return sorted(self.lookup.mapping)

    def topic_of(self, line: Column) -> Column:
        """Topic of the leftmost cleaned, lower-cased token that is a dictionary tag."""
        # Empty tokens matter only to a dictionary that lists an empty tag.
        tokens = clean_tokens(line) if "" in self.lookup.mapping else cleaned_words(line)
        hits = F.filter(F.transform(tokens, lambda t: self.lookup(t)), lambda x: x.isNotNull())
        return F.try_element_at(hits, F.lit(1))

    def assign(self, df: DataFrame, line: str = "line", out: str = "topic") -> DataFrame:
        """Add ``out``; null when the line holds no dictionary tag."""
        return df.withColumn(out, computed_once(self.topic_of(F.col(line))))


def assign_topic_by_join(lines: DataFrame, key: str, line: str, topic_tags: DataFrame) -> DataFrame:
    """Topic per line for dictionaries of any size: ``key``, ``topic``.

    Cleaned tokens are exploded with their position and joined to the
    vocabulary; the leftmost hit wins.  Lines without a hit are absent.
    """
    vocab = topic_vocabulary(topic_tags).select("tag", "topic")
    tokens = lines.select(key, F.posexplode(clean_tokens(F.col(line))).alias("pos", "tag"))
    hits = tokens.join(vocab, "tag")
    return hits.groupBy(key).agg(F.min_by("topic", "pos").alias("topic"))


def topic_dictionary(spark, topics: dict) -> DataFrame:
    """Build a (topic, tag, priority) table from per-topic tag lists in order."""
    rows = [(topic, tag, i) for i, (topic, tags) in enumerate(topics.items(), start=1) for tag in tags]
    return spark.createDataFrame(rows, "topic string, tag string, priority int").select(
        "topic", F.lower("tag").alias("tag"), "priority")


__all__ = ["topic_vocabulary", "TopicDictionary", "assign_topic_by_join", "topic_dictionary",
           "DictionaryTooLarge"]
