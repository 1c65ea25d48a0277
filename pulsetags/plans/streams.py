"""Streaming jobs run to completion over the stored tables.

Each function starts the continuous job on a file stream of the table,
processes everything available (``availableNow``), stops, and returns what
the job published.  The checkpoint and output folders are new for every run
and live under the session's shared checkpoint folder.  The same job
functions run continuously with a processing-time trigger in production
(see :mod:`pulsetags.streaming.jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.operators.aggregates import ranked_top_k
from pulsetags.operators.filters import filter_language, filter_tracked
from pulsetags.plans.common import archive, scorer, topics, watchlist_tags
from pulsetags.plans.feed import feed_ingest
from pulsetags.session import fresh_dir
from pulsetags.sources.tables import read_lines, read_stream
from pulsetags.streaming import jobs
from pulsetags.streaming.sinks import ConsoleSink, DashboardSink, HeldPayloads, SnapshotStore, post_form, publisher
from pulsetags.streaming.totals import MergedTotals
from pulsetags.operators.windows import bucket_start

TRENDING_SCHEMA = "hashtag string, mentions bigint"
SENTIMENT_SCHEMA = "topic string, avg_sentiment double"
# Stretches of arrival time that the archive is replayed in.
ARRIVAL_BATCHES = 16
# Posts of an average stretch that one more file is given for.
POSTS_PER_FILE = 50_000


def stream_source(data_dir: str, name: str) -> str:
    """A path pattern naming table ``name`` in ``data_dir`` for a file stream.

    A file stream reads a folder or a pattern; the one-character class makes
    the table path a pattern whether the table is a file or a folder.
    """
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


class StoreSink:
    """Keeps every batch's result in a snapshot store; a failure fails the batch, so the stream tries it again."""

    required = True

    def __init__(self, store: SnapshotStore):
        self.store = store

    def __call__(self, df: DataFrame, batch_id: int, batch_time: str) -> None:
        self.store.write(df, batch_id)


def run_trending(spark: SparkSession, source: str | DataFrame, watched, run_dir: str, available_now: bool = True,
                 dashboard: DashboardSink | None = None, console: bool = False, max_files_per_trigger: int | None = None):
    """Start query A on relayed lines, a path or a stream of them; returns (query, snapshot store)."""
    return _run(spark, source, run_dir, TRENDING_SCHEMA, lambda lines: jobs.trending_state(lines, watched), jobs.trending_result,
                jobs.TRENDING_TRIGGER, available_now, dashboard, console, max_files_per_trigger)


def run_sentiment(spark: SparkSession, source: str | DataFrame, dictionary, sc, run_dir: str, available_now: bool = True,
                  dashboard: DashboardSink | None = None, console: bool = False, max_files_per_trigger: int | None = None):
    """Start query B on relayed lines, a path or a stream of them; returns (query, snapshot store)."""
    return _run(spark, source, run_dir, SENTIMENT_SCHEMA, lambda lines: jobs.topic_state(lines, dictionary, sc),
                jobs.sentiment_result, jobs.SENTIMENT_TRIGGER, available_now, dashboard, console, max_files_per_trigger)


def _run(spark, source, run_dir, schema, state, result, trigger, available_now, dashboard, console, max_files):
    """Publish a job's whole result after every batch: stored first, then printed and sent."""
    store = SnapshotStore(f"{run_dir}/snapshots", schema)
    sinks = [StoreSink(store), *([ConsoleSink()] if console else []), *([dashboard] if dashboard else [])]
    lines = read_stream(spark, source, "relay_lines", max_files) if isinstance(source, str) else source
    q = jobs.start(state(lines), f"{run_dir}/checkpoint", publisher(sinks, prepare=result), trigger=trigger, available_now=available_now)
    return q, store


def dashboard_memory(spark: SparkSession) -> tuple[str, HeldPayloads]:
    """The dashboard's address and what it holds.

    Results go to the endpoint that the session setting ``pulsetags.dashboardUrl``
    names.  Without one they stay in this process, as the dashboard would hold them.
    """
    url = spark.conf.get("pulsetags.dashboardUrl", None)
    return url or "dashboard:", HeldPayloads(post_form if url else None)


def trending_dashboard(url: str, transport) -> DashboardSink:
    return DashboardSink(f"{url}/trending", "hashtag", "mentions", "bigint", transport)


def sentiment_dashboard(url: str, transport) -> DashboardSink:
    return DashboardSink(f"{url}/sentiment", "topic", "avg_sentiment", "double", transport)


def trending_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query A as a checkpointed stream over relay_lines, published to all sinks: the final top ten."""
    q, store = run_trending(spark, stream_source(data_dir, "relay_lines"), watchlist_tags(spark, data_dir),
                            fresh_dir(spark, "trending_stream"), dashboard=trending_dashboard(*dashboard_memory(spark)), console=True)
    q.awaitTermination()
    return store.read(spark)


def topic_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query B as a checkpointed stream over relay_lines, published to all sinks: the final per-topic means."""
    q, store = run_sentiment(spark, stream_source(data_dir, "relay_lines"), topics(spark, data_dir), scorer(spark, data_dir),
                             fresh_dir(spark, "sentiment_stream"), dashboard=sentiment_dashboard(*dashboard_memory(spark)), console=True)
    q.awaitTermination()
    return store.read(spark)


def run_dashboards(spark: SparkSession, source: str, watched, dictionary, sc, run_dir: str, url: str, board: HeldPayloads,
                   max_files_per_trigger: int | None = None) -> dict[str, dict]:
    """Run both jobs at once over all relayed lines there are; gives the fields that the dashboard holds of each.

    Each job has its own checkpoint and store below ``run_dir``.  A job that
    finds no new input after a restart shows its stored result again.
    """
    views = {"trending": trending_dashboard(url, board), "sentiment": sentiment_dashboard(url, board)}
    options = {"console": True, "max_files_per_trigger": max_files_per_trigger}
    running = {"trending": run_trending(spark, source, watched, f"{run_dir}/trending", dashboard=views["trending"], **options)}
    try:
        running["sentiment"] = run_sentiment(spark, source, dictionary, sc, f"{run_dir}/sentiment", dashboard=views["sentiment"], **options)
        for query, _ in running.values():
            query.awaitTermination()
    finally:
        for query, _ in running.values():
            query.stop()
    return {job: board.held.get(view.url) or view.payload(running[job][1].read(spark)) for job, view in views.items()}


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """job, label_field, data_field: what the dashboard shows after both jobs ran together over relay_lines."""
    held = run_dashboards(spark, stream_source(data_dir, "relay_lines"), watchlist_tags(spark, data_dir), topics(spark, data_dir),
                          scorer(spark, data_dir), fresh_dir(spark, "live_dashboard"), *dashboard_memory(spark))
    return spark.createDataFrame([(job, fields["label"], fields["data"]) for job, fields in held.items()],
                                 "job string, label_field string, data_field string")


def subscribed_posts(posts: DataFrame, watched, tracked) -> dict[str, DataFrame]:
    """The posts that each job subscribes to: English ones with a watched tag, and those of any language with a topic's tag."""
    return {"trending": filter_tracked(filter_language(posts, ["en"]), watched), "sentiment": filter_tracked(posts, tracked)}


def feed_text_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """job, line: the feed's posts forwarded to each job as newline-delimited text, as the job reads them back."""
    run_dir = fresh_dir(spark, "text_relay")
    subscribed = subscribed_posts(feed_ingest(spark, data_dir), watchlist_tags(spark, data_dir), topics(spark, data_dir).tags)
    received = []
    for job, posts in subscribed.items():
        posts.select("text").write.text(f"{run_dir}/text/{job}")
        jobs.start(read_lines(spark, f"{run_dir}/text/{job}"), f"{run_dir}/checkpoint/{job}", output_mode="append", available_now=True,
                   sink_path=f"{run_dir}/lines/{job}").awaitTermination()
        lines = spark.read.schema("line string").parquet(f"{run_dir}/lines/{job}")
        received.append(lines.select(F.lit(job).alias("job"), "line"))
    return received[0].unionByName(received[1])


def latest_snapshot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, mentions, batch_start: the newest stored trending snapshot.

    Every micro-batch stores its whole snapshot under the 3-second batch of
    the newest line it has seen; a replayed batch rewrites identical rows.
    """
    run_dir = fresh_dir(spark, "latest_snapshot")
    schema = TRENDING_SCHEMA + ", batch_start timestamp"
    store = SnapshotStore(f"{run_dir}/snapshots", schema)
    lines = read_stream(spark, stream_source(data_dir, "relay_lines"), "relay_lines")
    watched = watchlist_tags(spark, data_dir)
    occ = lines.select("received_at", "line")
    counts = jobs.watched_occurrences(occ, watched, "line", keep=["received_at"])
    # The newest arrival is tracked in the same aggregation as the counts, under
    # a key no hashtag can take.
    newest = occ.select(F.lit(None).cast("string").alias("hashtag"), F.col("received_at"))
    state = counts.unionByName(newest).groupBy("hashtag").agg(
        F.count(F.col("received_at")).alias("n"), F.max("received_at").alias("newest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        newest_ts = batch.agg(F.max("newest")).first()[0]
        if newest_ts is not None:
            start = batch.sparkSession.range(1).select(
                bucket_start(F.lit(newest_ts), 3).alias("b")).first()[0]
            snap = batch.where(F.col("hashtag").isNotNull()).select(
                "hashtag", F.col("n").alias("mentions"), F.lit(start).alias("batch_start"))
            store.write(snap, int(start.timestamp() * 1_000_000))
        batch.unpersist()

    q = jobs.start(state, f"{run_dir}/checkpoint", write, available_now=True)
    q.awaitTermination()
    return store.read(spark)


def console_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank, line: the final trending result as fixed-width leaderboard lines."""
    result = trending_hashtags_stream(spark, data_dir)
    ranked = ranked_top_k(result, 10)
    return ranked.select(F.col("rank"), leaderboard_line(F.col("hashtag"), F.col("mentions")).alias("line"))


def leaderboard_line(tag, count):
    """The tag left-aligned in 40 characters (never cut), a space, the count."""
    return F.format_string("%-40s %d", tag, count)


def dedup_topic_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, mentions, avg_sentiment over the feed stream, each post counted once."""
    run_dir = fresh_dir(spark, "dedup_sentiment")
    store = SnapshotStore(f"{run_dir}/snapshots", "topic string, mentions bigint, avg_sentiment double")
    messages = read_stream(spark, stream_source(data_dir, "feed_messages"), "feed_messages")
    state = jobs.dedup_topic_state(messages, topics(spark, data_dir), scorer(spark, data_dir))
    q = jobs.start(state, f"{run_dir}/checkpoint",
                   publisher([StoreSink(store)], prepare=lambda s: jobs.sentiment_result(s, with_mentions=True)),
                   available_now=True)
    q.awaitTermination()
    return store.read(spark)


def hashtag_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, mentions, last_seen: totals table merged from every batch of relayed lines."""
    run_dir = fresh_dir(spark, "hashtag_totals")
    totals = MergedTotals(f"{run_dir}/totals")
    lines = read_stream(spark, stream_source(data_dir, "relay_lines"), "relay_lines")

    def merge(batch: DataFrame, batch_id: int) -> None:
        totals.merge(jobs.batch_hashtag_counts(batch), batch_id)

    q = jobs.start(lines, f"{run_dir}/checkpoint", merge, output_mode="append", available_now=True)
    q.awaitTermination()
    return totals.read(spark)


def replay_by_arrival(posts: DataFrame, folder: str, batches: int) -> int:
    """Write posts (created_at, received_at, text) in ``batches`` groups of files by order of arrival, for a file stream to follow.

    Every group has the same number of files, which is returned: one for each
    ``POSTS_PER_FILE`` posts of an average group.  A post without text in each
    file, as old as the oldest one, keeps short groups from lacking files.  A
    last file holds one empty post, written long after all others; it brings
    the watermark past every window, so that the last ones close.
    """
    first, last, oldest, newest, count = posts.agg(
        F.min("received_at"), F.max("received_at"), F.min("created_at"), F.max("created_at"), F.count(F.lit(1))).first()
    if first is None:
        posts.withColumn("file", F.lit(0)).coalesce(1).write.mode("append").parquet(folder)
        return 1
    files = -(-count // (batches * POSTS_PER_FILE))
    start, span = F.unix_micros(F.lit(first)), F.unix_micros(F.lit(last)) - F.unix_micros(F.lit(first)) + 1
    spark = posts.sparkSession
    empty = spark.range(batches * files).select(
        F.lit(oldest).alias("created_at"), F.lit(last).alias("received_at"), F.lit(None).cast("string").alias("text"),
        F.expr(f"cast(id div {files} as int)").alias("slice"), (F.col("id") % files).cast("int").alias("file"))
    slices = posts.withColumn("slice", F.floor((F.unix_micros("received_at") - start) * batches / span).cast("int")).withColumn(
        "file", F.pmod(F.xxhash64("created_at", "received_at", "text"), F.lit(files)).cast("int")).unionByName(empty)
    slices.repartition("slice", "file").write.partitionBy("slice").parquet(f"{folder}-slices")
    stored = spark.read.schema(slices.schema).parquet(f"{folder}-slices")
    for k in range(batches):
        group = stored.where(F.col("slice") == k).drop("slice")
        group.repartition(files, "file").write.mode("append").partitionBy("file").parquet(folder)
    closing = spark.range(1).select((F.lit(newest) + F.expr("INTERVAL 1 DAY")).alias("created_at"),
                                    F.lit(last).alias("received_at"), F.lit("").alias("text"), F.lit(0).alias("file"))
    closing.coalesce(1).write.mode("append").partitionBy("file").parquet(folder)
    return files


def watermarked_windows(posts: DataFrame, watched, run_dir: str, batches: int = ARRIVAL_BATCHES) -> DataFrame:
    """Hourly counts by event time of posts as they arrive, in ``batches`` equal stretches of time.

    The watermark trails the newest post by ten minutes.  A post no longer
    counts once the watermark had passed its window before the last batch.
    """
    spark = posts.sparkSession
    files = replay_by_arrival(posts.select("created_at", "received_at", "text"), f"{run_dir}/arrivals", batches)
    arriving = (spark.readStream.schema("created_at timestamp, received_at timestamp, text string, file int")
                .option("maxFilesPerTrigger", str(files)).parquet(f"{run_dir}/arrivals"))
    jobs.start(jobs.windowed_counts(arriving.select("created_at", "text"), watched), f"{run_dir}/checkpoint", output_mode="append",
               available_now=True, sink_path=f"{run_dir}/out").awaitTermination()
    return spark.read.schema("window_start timestamp, window_end timestamp, hashtag string, mentions bigint").parquet(f"{run_dir}/out")


def watermarked_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """window_start, window_end, hashtag, mentions: hourly event-time counts of the archive as it arrived, late posts dropped."""
    return watermarked_windows(archive(spark, data_dir), watchlist_tags(spark, data_dir), fresh_dir(spark, "watermarked_windows"))
