"""Jobs over the stored post archive: framing, filtering, cleaning and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.functions.lookup import MapLookup
from pulsetags.functions.text import clean_text, tokenize
from pulsetags.functions.times import utc_day
from pulsetags.operators.aggregates import hash_occurrences, ranked_top_k
from pulsetags.operators.dedup import distinct_posts
from pulsetags.operators.filters import DECLARED_BOX, explode_lines, filter_bbox, filter_tracked
from pulsetags.operators.sessions import sessionize
from pulsetags.plans.common import archive, topics
from pulsetags.plans.reference_sql import hash_tokens, tracked
from pulsetags.sources.tables import read_table


def split_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, received_at, line_no, line: each archive row framed into its lines."""
    posts = archive(spark, data_dir).select("post_id", "received_at", "text")
    return explode_lines(posts, "text", "line", line_no="line_no").select(
        "post_id", "received_at", "line_no", "line")


def tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows that mention a tracked topic tag, unchanged."""
    return filter_tracked(archive(spark, data_dir), topics(spark, data_dir).tags)


def geo_box_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows located inside the declared box (bounds inclusive)."""
    return filter_bbox(archive(spark, data_dir), *DECLARED_BOX)


def dedup_archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post_id: its earliest-received copy."""
    return distinct_posts(archive(spark, data_dir))


# Delay bands of the late-arrival report: name and lower bound in seconds.
DELAY_BANDS = [("under_10s", 0), ("10s_to_1m", 10), ("1m_to_1h", 60), ("1h_to_1d", 3600), ("over_1d", 86400)]


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """day, band, posts, max_delay_s: how late posts reach the collector."""
    a = archive(spark, data_dir)
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1e6)
    band = F.when(F.col("delay") < 0, "negative")
    for name, low in reversed(DELAY_BANDS):
        band = band.when(F.col("delay") >= low, name)
    rows = a.select(utc_day("created_at").alias("day"), delay.alias("delay")).withColumn("band", band)
    return rows.groupBy("day", "band").agg(F.count(F.lit(1)).alias("posts"),
                                           F.max("delay").cast("double").alias("max_delay_s"))


def first_seen_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, first_seen, first_post_id, posts: when each '#'-token first appeared."""
    posts = archive(spark, data_dir).select("post_id", "created_at", "text")
    occ = hash_occurrences(posts, "text", keep=["post_id", "created_at"])
    return occ.groupBy("hashtag").agg(
        F.min_by(F.struct("created_at", "post_id"), F.struct("created_at", "post_id")).alias("first"),
        F.count_distinct("post_id").alias("posts")).select(
        "hashtag", F.col("first.created_at").alias("first_seen"), F.col("first.post_id").alias("first_post_id"),
        "posts")


def top_posting_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank, user_id, posts, share: the twenty accounts with the most distinct posts."""
    ids = archive(spark, data_dir).select("user_id", "post_id").distinct()
    per_user = ids.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    total = ids.select(F.count(F.lit(1)).alias("total"))
    top = ranked_top_k(per_user, 20, value="posts", label="user_id")
    # The total is one row; crossing it with twenty rows is a broadcast of one value.
    return top.join(F.broadcast(total), how="inner", on=F.lit(True)).select(
        "rank", "user_id", "posts", (F.col("posts") / F.col("total")).cast("double").alias("share"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, session_start, session_end, posts: activity split at 30 minutes of silence."""
    posts = distinct_posts(archive(spark, data_dir).select("post_id", "user_id", "created_at", "received_at"))
    return sessionize(posts, "user_id", "created_at", gap_seconds=30 * 60)


def lexicon_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """lang, posts, covered, coverage: share of posts holding at least one lexicon word."""
    lex = read_table(spark, data_dir, "lexicon").select(F.lower("token").alias("token"), "valence")
    lookup = MapLookup.from_df(lex.groupBy("token").agg(F.first("valence").alias("valence")),
                               "token", "valence", "double")
    tokens = F.filter(tokenize(clean_text(F.col("text"))), lambda t: F.length(t) >= 2)
    covered = F.exists(tokens, lambda t: lookup(F.lower(t)).isNotNull())
    rows = archive(spark, data_dir).select("lang", covered.alias("covered"))
    agg = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"),
                                   F.count(F.when(F.col("covered"), 1)).alias("covered"))
    return agg.select("lang", "posts", "covered", (F.col("covered") / F.col("posts")).cast("double").alias("coverage"))


# Reference SQL (DuckDB) for the results above.
SPLIT_POST_LINES_SQL = r"""
WITH a AS (SELECT post_id, received_at, regexp_split_to_array(text, '\r\n|\r|\n') AS arr FROM post_archive)
SELECT a.post_id, a.received_at, CAST(r.n AS INTEGER) AS line_no, a.arr[r.n] AS line
FROM a, range(1, len(a.arr) + 1) AS r(n)"""

TRACKED_POSTS_SQL = f"""
WITH {tracked("post_archive", "tp")}
SELECT * FROM tp"""

GEO_BOX_POSTS_SQL = """
SELECT * FROM post_archive WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50"""

DEDUP_ARCHIVE_POSTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM post_archive) WHERE rn = 1"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT CAST(created_at AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS delay FROM post_archive),
b AS (SELECT day, delay, CASE WHEN delay < 0 THEN 'negative' WHEN delay < 10 THEN 'under_10s'
             WHEN delay < 60 THEN '10s_to_1m' WHEN delay < 3600 THEN '1m_to_1h'
             WHEN delay < 86400 THEN '1h_to_1d' ELSE 'over_1d' END AS band FROM d)
SELECT day, band, count(*) AS posts, CAST(max(delay) AS DOUBLE) AS max_delay_s FROM b GROUP BY day, band"""

FIRST_SEEN_HASHTAGS_SQL = f"""
WITH {hash_tokens("post_archive", "text", "occ", "post_id, created_at")},
f AS (SELECT hashtag, min(created_at) AS first_seen, count(DISTINCT post_id) AS posts FROM occ GROUP BY hashtag)
SELECT f.hashtag, f.first_seen,
  (SELECT min(o.post_id) FROM occ o WHERE o.hashtag = f.hashtag AND o.created_at = f.first_seen) AS first_post_id,
  f.posts
FROM f"""

TOP_POSTING_ACCOUNTS_SQL = """
WITH ids AS (SELECT DISTINCT user_id, post_id FROM post_archive),
u AS (SELECT user_id, count(*) AS posts FROM ids GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, posts,
       posts / (SELECT count(*) FROM ids) AS share
FROM u ORDER BY posts DESC, user_id LIMIT 20"""

USER_SESSIONS_SQL = """
WITH p AS (SELECT post_id, any_value(user_id) AS user_id, any_value(created_at) AS created_at
           FROM post_archive GROUP BY post_id),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                      OR created_at - lag(created_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY created_at, post_id)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY created_at, post_id) AS sid FROM g)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS posts
FROM s GROUP BY user_id, sid"""

LEXICON_COVERAGE_BY_LANGUAGE_SQL = """
WITH lex AS (SELECT DISTINCT lower(token) AS token FROM lexicon),
r AS (SELECT row_number() OVER () AS rid, lang,
             list_filter(string_split(regexp_replace(text, '[^a-zA-Z#]', ' ', 'g'), ' '),
                         lambda t: length(t) >= 2) AS toks FROM post_archive),
c AS (SELECT DISTINCT r.rid FROM r, unnest(r.toks) AS u(t) JOIN lex ON lower(u.t) = lex.token)
SELECT lang, count(*) AS posts, count(c.rid) AS covered, count(c.rid) / count(*) AS coverage
FROM r LEFT JOIN c ON r.rid = c.rid GROUP BY lang"""
