"""Declared schemas of the feed, archive and dictionary tables, and their readers.

Tables are read with their schema declared rather than inferred, so a job's
plan does not depend on what a file happens to contain, and streaming readers
(which require a schema) share the same definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_MESSAGES = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

POST_ARCHIVE = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("reply_to", T.LongType()),
    T.StructField("client", T.StringType()),
])

RELAY_LINES = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

RATED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])

WATCHLIST = T.StructType([T.StructField("tag", T.StringType())])

TOPIC_TAGS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIER_WORDS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("role", T.StringType()),
])

SCHEMAS = {
    "feed_messages": FEED_MESSAGES,
    "post_archive": POST_ARCHIVE,
    "relay_lines": RELAY_LINES,
    "rated_lines": RATED_LINES,
    "watchlist": WATCHLIST,
    "topic_tags": TOPIC_TAGS,
    "lexicon": LEXICON,
    "modifier_words": MODIFIER_WORDS,
}

# Posts as typed rows: the archive's columns without reply_to and client.
POST_COLUMNS = ["post_id", "created_at", "received_at", "user_id", "handle", "lang",
                "lon", "lat", "text", "reply_to", "client"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, stream: bool = True) -> DataFrame:
    """``line``: the lines of newline-delimited UTF-8 text files, as a stream or as a table.

    CR LF, a lone CR and a lone LF each end a line; nothing follows the last one.
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).withColumnRenamed("value", "line")
