"""Sessionisation: split each key's events at gaps of silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_up(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Unite the parts of sessions (session_start, session_end, posts) that follow each other within the gap."""
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    silence = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(w))
    starts = parts.withColumn("_new", F.when(silence < gap_seconds * 1_000_000, 0).otherwise(1))
    numbered = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("posts").cast("bigint").alias("posts")).drop("_sid")


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """key, session_start, session_end, posts: sessions separated by ``gap_seconds`` or more.

    Sessions are built within every hour of a key first and joined up across
    hours afterwards, so no task sorts the whole history of a busy key: the
    second step sees a few rows for each hour.
    """
    points = events.select(key, F.floor(F.unix_micros(ts) / 3_600_000_000).alias("_hour"), F.col(ts).alias("session_start"),
                           F.col(ts).alias("session_end"), F.lit(1).alias("posts"))
    return _join_up(_join_up(points, [key, "_hour"], gap_seconds).drop("_hour"), [key], gap_seconds)
