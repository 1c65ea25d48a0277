"""What the feed leaves behind between runs, and how results are published. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pulsetags.operators.filters import filter_tracked, tracked_pattern
from pulsetags.plans import feed, sentiment, streams, trends
from pulsetags.plans.common import relay, scorer, topics, watchlist_tags
from pulsetags.sources.tables import FEED_MESSAGES, POST_ARCHIVE, read_lines, table_path
from pulsetags.streaming.sinks import HeldPayloads
from tests.conftest import normalise

START = dt.datetime(2026, 3, 2, 12)


def minutes(n):
    return START + dt.timedelta(minutes=n)


def write_feed(spark, folder, values):
    rows = [(i, minutes(i), v if isinstance(v, str) else json.dumps(v)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FEED_MESSAGES).write.mode("overwrite").parquet(table_path(folder, "feed_messages"))


def test_quarantine_and_posts_last_and_grow(spark, tmp_path):
    data = str(tmp_path)
    assert_rows = lambda df, expected: sorted(map(tuple, df.collect())) == sorted(expected)
    values = [{"id": 1, "text": "a"}, "", "{\"text\":", {"limit": {}}, {"id": 1, "text": "a"}, {"text": None}]
    write_feed(spark, data, values)
    rejects = [(1, "", "malformed"), (2, "{\"text\":", "malformed"), (3, '{"limit": {}}', "notice"), (5, '{"text": null}', "null_text")]
    for _ in range(2):
        assert assert_rows(feed.feed_quarantine(spark, data).select("arrival_seq", "value", "reason"), rejects)
        assert assert_rows(feed.feed_ingest(spark, data).select("arrival_seq", "post_id", "text"), [(0, 1, "a"), (4, 1, "a")])
    write_feed(spark, data, [*values, "[]", {"id": 2, "text": "b"}])
    assert assert_rows(feed.feed_quarantine(spark, data).select("arrival_seq", "value", "reason"), [*rejects, (6, "[]", "not_object")])
    assert assert_rows(feed.feed_ingest(spark, data).select("arrival_seq", "post_id"), [(0, 1), (4, 1), (7, 2)])


def test_withdrawn_posts_stay_out(spark, tmp_path):
    data = str(tmp_path)
    notice = lambda i: {"delete": {"status": {"id": i}}}
    post = lambda i: (i, START, START, 7, "x", "en", None, None, "t", None, None)
    spark.createDataFrame([post(1), post(1), post(2), post(3)], POST_ARCHIVE).write.parquet(table_path(data, "post_archive"))
    values = [{"id": 1, "text": "a"}, notice(1), {"id": 1, "text": "a"}, notice(1), notice(9), notice("2"), {"text": "no id"},
              {"text": "not a notice", **notice(3)}]
    write_feed(spark, data, values)
    archive, posts = feed.cleaned_tables(spark, data)
    for _ in range(2):
        assert sorted(map(tuple, feed.purge_withdrawn_posts(spark, data).collect())) == [(1, minutes(1), 2, 2), (9, minutes(4), 0, 0)]
        assert sorted(r["post_id"] for r in archive.read(spark).collect()) == [2, 3]
        assert sorted(r["text"] for r in posts.read(spark).collect()) == ["no id", "not a notice"]
        assert archive.versions.completed_keys(spark) == posts.versions.completed_keys(spark) == [0]
    # The notice is gone from the feed, yet it still bars copies that come later.
    write_feed(spark, data, [*(v for v in values if v != notice(9)), {"id": 9, "text": "late"}, {"id": 9, "text": "late"}, {"id": 4, "text": "new"}])
    feed.purge_withdrawn_posts(spark, data)
    assert "late" not in {r["text"] for r in posts.read(spark).collect()}


def test_both_dashboards_survive_a_restart(spark, sf001, tmp_path):
    lines = relay(spark, sf001)
    middle = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    source, run = str(tmp_path / "lines"), str(tmp_path / "run")
    arguments = (watchlist_tags(spark, sf001), topics(spark, sf001), scorer(spark, sf001), run, "dashboard:")
    refused = HeldPayloads(lambda url, fields: 400)
    lines.where(F.col("received_at") < middle).write.parquet(source)
    assert streams.run_dashboards(spark, source, *arguments, refused)["trending"]["label"] != "[]" and not refused.held
    lines.where(F.col("received_at") >= middle).write.mode("append").parquet(source)
    streams.run_dashboards(spark, source, *arguments, HeldPayloads(), max_files_per_trigger=1)
    # Nothing new arrives for the last run, which shows the stored results again.
    held = streams.run_dashboards(spark, source, *arguments, HeldPayloads())
    assert normalise((job, f["label"], f["data"]) for job, f in held.items()) == normalise(streams.live_dashboard(spark, sf001).collect())


def test_relayed_text_gives_the_answers_of_the_feed(spark, sf001, tmp_path):
    received = streams.feed_text_relay(spark, sf001)
    for job, expected in (("trending", trends.trending_hashtags), ("sentiment", sentiment.topic_sentiment)):
        folder = str(tmp_path / job)
        received.where(F.col("job") == job).select("line").write.text(folder)
        source = read_lines(spark, folder)
        q, store = (streams.run_trending(spark, source, watchlist_tags(spark, sf001), f"{folder}-run") if job == "trending" else
                    streams.run_sentiment(spark, source, topics(spark, sf001), scorer(spark, sf001), f"{folder}-run"))
        q.awaitTermination()
        found = store.read(spark)
        assert normalise(found.collect()) == normalise(expected(spark, sf001).select(found.columns).collect())


def test_lines_of_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("one\r\ntwo\rthrée\n\n\tfour".encode())
    assert [r["line"] for r in read_lines(spark, str(tmp_path), stream=False).collect()] == ["one", "two", "thrée", "", "\tfour"]


def test_watermark_drops_late_posts_and_closes_the_last_window(spark, tmp_path):
    posts = [(minutes(0), minutes(0), "#hawks"), (minutes(90), minutes(100), "#hawks"),
             (minutes(85), minutes(200), "#hawks in time"), (minutes(5), minutes(290), "#hawks too late"), (minutes(300), minutes(300), "#hawks")]
    rows = spark.createDataFrame(posts, "created_at timestamp, received_at timestamp, text string")
    got = streams.watermarked_windows(rows, ["#hawks"], str(tmp_path), batches=4).orderBy("window_start")
    assert [(r["window_start"], r["mentions"]) for r in got.collect()] == [(minutes(0), 1), (minutes(60), 2), (minutes(300), 1)]
    assert streams.watermarked_windows(rows.limit(0), ["#hawks"], str(tmp_path / "none")).count() == 0


def test_a_stretch_of_arrivals_in_several_files_is_one_batch(spark, tmp_path, monkeypatch):
    posts = [(minutes(0), minutes(0), "#hawks"), (minutes(90), minutes(100), "#hawks"), (minutes(85), minutes(200), "#hawks in time"),
             *((minutes(5), minutes(290), f"#hawks too late {k}") for k in range(4)), (minutes(300), minutes(300), "#hawks")]
    rows = spark.createDataFrame(posts, "created_at timestamp, received_at timestamp, text string")
    monkeypatch.setattr(streams, "POSTS_PER_FILE", 1)
    got = streams.watermarked_windows(rows, ["#hawks"], str(tmp_path), batches=4).orderBy("window_start")
    assert [(r["window_start"], r["mentions"]) for r in got.collect()] == [(minutes(0), 1), (minutes(60), 2), (minutes(300), 1)]
    assert len(list((tmp_path / "arrivals").rglob("*.parquet"))) == 4 * 2 + 1


def test_tag_lookup_equals_one_pattern_for_all(spark):
    terms = ["#hawks", "#hawks24", "#a", "#été", "go team", "x#y", *(f"#t{i}" for i in range(100))]
    texts = ["#Hawks!", "go#hawks", "#hawksé", "#hawks241", "##a", "#a#b", "#été", "#étés", "Go Team", "go teams", "x#y", "x#yz", "#t99_", "#T99 ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = df.where(F.lower("text").rlike(tracked_pattern(terms)))
    assert normalise(filter_tracked(df, terms).collect()) == normalise(expected.collect())
    assert filter_tracked(df, []).count() == 0
