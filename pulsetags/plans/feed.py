"""Feed ingestion: typed posts, quarantined messages, merging into the archive, and withdrawn posts.

Ingestion keeps its results between runs.  Posts and rejected messages are
labelled in one pass and stored in one commit, so each message is one or the
other and never both; a later run adds the messages that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.operators.dedup import first_received
from pulsetags.plans.reference_sql import FEED_POSTS, FEED_REJECTS
from pulsetags.sources.feed import classify, ingest, posts_from_variant, reject_counts, withdrawals
from pulsetags.sources.tables import POST_COLUMNS, read_table
from pulsetags.streaming.kept import KeptTable, VersionedTable, kept_dir

FEED_POST = ("arrival_seq bigint, received_at timestamp, post_id bigint, created_at timestamp, user_id bigint, handle string, "
             "lang string, lon double, lat double, text string")
POST_ARCHIVE_ROW = ("post_id bigint, created_at timestamp, received_at timestamp, user_id bigint, handle string, lang string, "
                    "lon double, lat double, text string, reply_to bigint, client string")


def label_messages(messages: DataFrame) -> DataFrame:
    """Every message as a typed post with null ``reason``, or as its ``value`` and the reason why it is none."""
    rejected = F.col("reason").isNotNull()
    labelled = classify(messages).withColumn("value", F.when(rejected, F.col("value")))
    return posts_from_variant(labelled, ["arrival_seq", "received_at", "value", "reason"]).select(
        "arrival_seq", "received_at", *(F.when(~rejected, F.col(c)).alias(c) for c in
                                        ("post_id", "created_at", "user_id", "handle", "lang", "lon", "lat", "text")), "value", "reason")


def stored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting table of labelled messages, after adding the messages of the feed that it does not hold yet."""
    table = KeptTable(kept_dir(spark, data_dir, "feed"), f"{FEED_POST}, value string, reason string", "arrival_seq")
    table.add(read_table(spark, data_dir, "feed_messages"), label_messages)
    return table.read(spark)


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable feed messages as typed posts, one row per message (copies kept), from the lasting table."""
    return stored_feed(spark, data_dir).where(F.col("reason").isNull()).drop("value", "reason")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable message unchanged, with the reason, from the lasting table: arrival_seq, received_at, value, reason."""
    return stored_feed(spark, data_dir).where(F.col("reason").isNotNull()).select("arrival_seq", "received_at", "value", "reason")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages set aside by ingestion: arrival_seq, received_at, value, reason."""
    return ingest(read_table(spark, data_dir, "feed_messages"))[1]


def cleaned_tables(spark: SparkSession, data_dir: str) -> tuple[VersionedTable, VersionedTable]:
    """The stored archive and ingested posts without withdrawn posts."""
    return (VersionedTable(kept_dir(spark, data_dir, "clean_archive"), POST_ARCHIVE_ROW),
            VersionedTable(kept_dir(spark, data_dir, "clean_feed"), FEED_POST))


def purge_withdrawn_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, first_notice, archive_rows, feed_rows: what the delete notices of the feed removed.

    Withdrawn ids are kept for good, so copies that arrive after the notice,
    in this run or a later one, stay out too.  Both cleaned tables are written
    anew only if their rows change.
    """
    withdrawn = KeptTable(kept_dir(spark, data_dir, "withdrawn"), "post_id bigint, first_notice timestamp", "post_id")
    withdrawn.add(withdrawals(read_table(spark, data_dir, "feed_messages")))
    report = gone = withdrawn.read(spark)
    tables = read_table(spark, data_dir, "post_archive"), feed_ingest(spark, data_dir)
    for table, rows, name in zip(cleaned_tables(spark, data_dir), tables, ("archive_rows", "feed_rows")):
        table.replace(rows.join(gone, "post_id", "left_anti").select(rows.columns))
        removed = rows.join(gone, "post_id", "left_semi").groupBy("post_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(removed, "post_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
    return report


def feed_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """reason, messages: how many messages ingestion set aside, per reason."""
    return reject_counts(feed_rejects(spark, data_dir))


def merge_candidates(archive: DataFrame, feed_posts: DataFrame) -> DataFrame:
    """Archive rows and id-bearing feed posts in one shape, tagged with origin."""
    feed = (feed_posts.where(F.col("post_id").isNotNull())
            .withColumn("reply_to", F.lit(None).cast("bigint"))
            .withColumn("client", F.lit(None).cast("string"))
            .select(*POST_COLUMNS).withColumn("origin", F.lit("feed")))
    return archive.select(*POST_COLUMNS).withColumn("origin", F.lit("archive")).unionByName(feed)


def feed_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive after upserting feed posts by post_id, first-received copy kept.

    On equal received_at the archive copy wins.  The merge is idempotent:
    merging the same feed posts again picks the same rows.
    """
    candidates = merge_candidates(read_table(spark, data_dir, "post_archive"), ingest(read_table(spark, data_dir, "feed_messages"))[0])
    order = [F.col("received_at"), F.when(F.col("origin") == "archive", 0).otherwise(1)]
    return first_received(candidates, "post_id", order)


# Reference SQL (DuckDB) for the results above.
FEED_INGEST_SQL = f"""
WITH {FEED_POSTS}
SELECT arrival_seq, received_at, post_id, created_at, user_id, handle, lang, lon, lat, text FROM feed_posts"""

FEED_QUARANTINE_SQL = f"""
WITH {FEED_REJECTS}
SELECT m.arrival_seq, m.received_at, m.value, r.reason
FROM feed_rejects r JOIN feed_messages m USING (arrival_seq) WHERE r.reason IS NOT NULL"""

PURGE_WITHDRAWN_POSTS_SQL = f"""
WITH {FEED_POSTS},
notices AS MATERIALIZED (
  SELECT received_at, value FROM feed_messages
  WHERE try(json_type(value)) = 'OBJECT' AND try(json_type(value, '$.text')) IS NULL),
gone AS (
  SELECT TRY_CAST(json_extract(value, '$.delete.status.id') AS BIGINT) AS post_id, min(received_at) AS first_notice
  FROM notices WHERE json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT') GROUP BY 1)
SELECT post_id, first_notice, (SELECT count(*) FROM post_archive a WHERE a.post_id = gone.post_id) AS archive_rows,
  (SELECT count(*) FROM feed_posts f WHERE f.post_id = gone.post_id) AS feed_rows
FROM gone WHERE post_id IS NOT NULL"""

FEED_REJECT_REPORT_SQL = f"""
WITH {FEED_REJECTS}
SELECT reason, count(*) AS messages FROM feed_rejects WHERE reason IS NOT NULL GROUP BY reason"""

FEED_ARCHIVE_MERGE_SQL = f"""
WITH {FEED_POSTS},
cand AS (
  SELECT post_id, created_at, received_at, user_id, handle, lang, lon, lat, text, reply_to, client,
         'archive' AS origin, 0 AS o FROM post_archive
  UNION ALL
  SELECT post_id, created_at, received_at, user_id, handle, lang, lon, lat, text,
         CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), 'feed', 1 FROM feed_posts WHERE post_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, o) AS rn FROM cand)
SELECT post_id, created_at, received_at, user_id, handle, lang, lon, lat, text, reply_to, client, origin
FROM r WHERE rn = 1"""
