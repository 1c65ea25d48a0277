"""Streams equal their batch answers, resume after stops, and tolerate failing sinks."""

from __future__ import annotations

import pytest

import tempfile

from pyspark.sql import functions as F

from pulsetags.plans import relay, snapshots, streams, trends
from pulsetags.plans.common import relay as relay_table, scorer, topics, watchlist_tags
from pulsetags.streaming.sinks import DashboardSink, SnapshotStore, publisher
from pulsetags.streaming.totals import MergedTotals
from tests.conftest import normalise


def _stage(spark, rows_df, folder, parts):
    """Write the rows as ``parts`` Parquet files, one per arrival-ordered slice."""
    ordered = rows_df.withColumn("_slice", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_trending_stream_resumes_without_loss_or_double_count(spark, sf001):
    src = tempfile.mkdtemp(prefix="relay-src-")
    run = tempfile.mkdtemp(prefix="relay-run-")
    lines = relay_table(spark, sf001)
    _stage(spark, lines, src, 4)
    watched = watchlist_tags(spark, sf001)
    # First run sees two files, then stops.
    q, store = streams.run_trending(spark, f"{src}/part00[12]", watched, run)
    q.awaitTermination()
    first = normalise(store.read(spark).collect())
    # Restart on the same checkpoint with all four files present.
    q, store = streams.run_trending(spark, f"{src}/part00[12]", watched, run)
    q.awaitTermination()
    assert normalise(store.read(spark).collect()) == first
    q, store = streams.run_trending(spark, f"{src}/part*", watched, run, max_files_per_trigger=1)
    q.awaitTermination()
    expected = trends.top_k(trends.count_by(trends.watched_occurrences(lines, watched, "line"), "hashtag"), 10)
    assert normalise(store.read(spark).collect()) == normalise(expected.collect())


def test_sentiment_stream_equals_batch_and_last_snapshot(spark, sf001):
    src = tempfile.mkdtemp(prefix="relay-src-")
    _stage(spark, relay_table(spark, sf001), src, 3)
    q, store = streams.run_sentiment(spark, f"{src}/part*", topics(spark, sf001), scorer(spark, sf001),
                                     tempfile.mkdtemp(prefix="relay-run-"), max_files_per_trigger=1)
    q.awaitTermination()
    got = normalise(store.read(spark).collect())
    totals = relay.topic_totals(spark, sf001).select(
        "topic", (F.col("polarity_sum") / F.col("mentions")).alias("m"))
    from pulsetags.functions.text import round_half_even
    expected = normalise(totals.select("topic", round_half_even(F.col("m")).alias("a")).collect())
    assert got == expected
    snaps = snapshots.topic_sentiment_snapshots(spark, sf001)
    last = snaps.agg(F.max("batch_start")).first()[0]
    assert normalise(snaps.where(F.col("batch_start") == last).drop("batch_start").collect()) == expected


def test_snapshot_store_replay_and_empty_read(spark):
    store = SnapshotStore(tempfile.mkdtemp(prefix="store-"), "hashtag string, mentions bigint")
    assert store.read(spark).count() == 0
    a = spark.createDataFrame([("#a", 2)], "hashtag string, mentions bigint")
    b = spark.createDataFrame([("#a", 3), ("#b", 1)], "hashtag string, mentions bigint")
    store.write(a, 1)
    store.write(b, 2)
    store.write(b, 2)
    assert sorted(store.read(spark).collect()) == sorted(b.collect())


def test_publisher_tolerates_failing_sink_and_records_payload(spark):
    sent = []

    def record(url, fields):
        sent.append((url, fields))
        return 201

    def broken(df, batch_id, batch_time):
        raise RuntimeError("sink down")

    refused = DashboardSink("http://dashboard/update", "hashtag", "mentions", "bigint", transport=lambda u, f: 400)
    dash = DashboardSink("http://dashboard/update", "hashtag", "mentions", "bigint", transport=record)
    df = spark.createDataFrame([("#hawks", 4), ("#tide", 2)], "hashtag string, mentions bigint")
    publisher([broken, refused, dash])(df, 3)
    assert sent == [("http://dashboard/update", {"label": "['#hawks', '#tide']", "data": "[4, 2]"})]


def test_merged_totals_apply_a_batch_once(spark):
    t = MergedTotals(tempfile.mkdtemp(prefix="totals-"), compact_every=2)
    schema = "hashtag string, mentions bigint, last_seen timestamp"
    import datetime as dt
    d1, d2 = dt.datetime(2026, 3, 2, 0, 0, 3), dt.datetime(2026, 3, 2, 0, 0, 6)
    t.merge(spark.createDataFrame([("#a", 2, d1)], schema), 0)
    t.merge(spark.createDataFrame([("#a", 1, d2), ("#b", 1, d2)], schema), 1)
    t.merge(spark.createDataFrame([("#a", 1, d2), ("#b", 1, d2)], schema), 1)
    t.merge(spark.createDataFrame([("#c", 5, d2)], schema), 2)
    got = {r.hashtag: (r.mentions, r.last_seen) for r in t.read(spark).collect()}
    assert got == {"#a": (3, d2), "#b": (1, d2), "#c": (5, d2)}


def test_hashtag_totals_merge_equals_batch_counts(spark, sf001):
    got = {r.hashtag: r.mentions for r in streams.hashtag_totals_merge(spark, sf001).collect()}
    exp = {r.hashtag: r.mentions for r in relay.all_hashtag_counts(spark, sf001).collect()}
    assert got == exp


def test_dedup_stream_counts_each_post_once(spark, sf001):
    from pulsetags.plans.common import feed_posts, scored_topic_lines
    from pulsetags.operators.aggregates import topic_sentiment
    posts = feed_posts(spark, sf001)
    once = posts.where(F.col("post_id").isNotNull()).dropDuplicates(["post_id"]).unionByName(
        posts.where(F.col("post_id").isNull()))
    expected = topic_sentiment(scored_topic_lines(once.select("text"), topics(spark, sf001), scorer(spark, sf001)),
                               with_mentions=True)
    assert normalise(streams.dedup_topic_sentiment_stream(spark, sf001).collect()) == normalise(expected.collect())


def test_a_failed_store_fails_the_batch_and_a_failed_display_does_not(spark):
    from pulsetags.streaming.sinks import publisher

    seen = []

    class Store:
        required = True
        works = True

        def __call__(self, df, batch_id, batch_time):
            if not self.works:
                raise OSError("disk full")
            seen.append(batch_id)

    def display(df, batch_id, batch_time):
        raise OSError("no screen")

    store = Store()
    run = publisher([display, store])
    run(spark.range(1), 4)
    assert seen == [4]
    store.works = False
    with pytest.raises(OSError, match="disk full"):
        run(spark.range(1), 5)


def test_days_and_hours_are_utc_in_any_session(spark):
    from pulsetags.functions.times import utc_day, utc_hour

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.sql("SELECT timestamp_micros(1772413260000000) AS t").select(
            utc_day("t").cast("string"), (utc_hour("t").cast("long"))).first()
        assert tuple(row) == ("2026-03-02", 1772413200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
