"""Jobs over the relayed line stream, read as a table: topics, scores and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.functions.lookup import string_set
from pulsetags.functions.text import clean_text, tokenize
from pulsetags.operators.aggregates import (
    count_by, exact_occurrences, hash_occurrences, ranked_top_k, topic_totals as totals_by_topic)
from pulsetags.operators.topics import topic_vocabulary as vocabulary
from pulsetags.plans.common import relay, relay_line_rows, scorer, topics, watchlist_tags
from pulsetags.plans.reference_sql import VOCAB, WATCHED, line_scores, line_topics as line_topics_sql
from pulsetags.sources.tables import read_table


def relay_lines_framed(spark: SparkSession, data_dir: str) -> DataFrame:
    """received_at, line: relay rows with each CR taken as a further line break."""
    return relay_line_rows(relay(spark, data_dir))


def line_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """received_at, line, topic: relayed lines labelled by their leftmost dictionary tag."""
    lines = topics(spark, data_dir).assign(relay_lines_framed(spark, data_dir), "line", "topic")
    return lines.where(F.col("topic").isNotNull())


def line_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """received_at, line, compound, polarity for every relayed line."""
    return scorer(spark, data_dir).score_polarity(relay_lines_framed(spark, data_dir), "line")


def topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, polarity_sum, mentions, positive, neutral, negative over relayed lines."""
    lines = line_topics(spark, data_dir)
    return totals_by_topic(scorer(spark, data_dir).score_polarity(lines, "line"))


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """tag, topic, priority, topics, matchable: the one tracked vocabulary."""
    return vocabulary(read_table(spark, data_dir, "topic_tags"))


def all_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, mentions: every lower-cased token containing '#', no watchlist."""
    return count_by(hash_occurrences(relay(spark, data_dir).select("line"), "line"), "hashtag")


def exact_case_watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """hashtag, mentions: watched tags matched case-sensitively, as written."""
    tags = watchlist_tags(spark, data_dir, lower=False)
    return count_by(exact_occurrences(relay(spark, data_dir).select("line"), tags, "line"), "hashtag")


def _lower_tokens(line: str = "line"):
    from pulsetags.functions.text import text_tokens

    return F.transform(text_tokens(F.col(line)), lambda t: F.lower(t))


def substring_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """token, mentions: lower-cased tokens containing any watched tag as a substring."""
    tags = string_set(watchlist_tags(spark, data_dir))
    hits = F.filter(_lower_tokens(), lambda t: F.exists(tags, lambda w: t.contains(w)))
    occ = relay(spark, data_dir).select(F.explode(hits).alias("token"))
    return count_by(occ, "token")


def multi_filter_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """token, mentions: one contribution per watched tag a token contains.

    This is the bag union of one filtered token stream per watched tag,
    computed in a single pass: each occurrence adds the number of distinct
    watched tags it contains instead of being emitted once per filter.
    """
    tags = string_set(watchlist_tags(spark, data_dir))
    weighted = F.filter(
        F.transform(_lower_tokens(), lambda t: F.struct(
            t.alias("token"), F.size(F.filter(tags, lambda w: t.contains(w))).alias("n"))),
        lambda s: s["n"] > 0)
    occ = relay(spark, data_dir).select(F.inline(weighted))
    return occ.groupBy("token").agg(F.sum("n").cast("bigint").alias("mentions"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, mentions: every non-empty space-separated token, exactly as written."""
    words = F.filter(F.split(F.col("line"), r"\r\n|\r|\n| ", -1), lambda t: t != "")
    return count_by(relay(spark, data_dir).select(F.explode(words).alias("word")), "word")


def unknown_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank, token, mentions: the 100 commonest cleaned words the scorer ignores."""
    sc = scorer(spark, data_dir)
    tokens = F.transform(F.filter(tokenize(clean_text(F.col("line"))), lambda t: F.length(t) >= 2),
                         lambda t: F.lower(t))
    unknown = F.filter(tokens, lambda t: ~t.contains("#") & sc.lexicon(t).isNull() & sc.modifiers(t).isNull())
    counts = count_by(relay(spark, data_dir).select(F.explode(unknown).alias("token")), "token")
    return ranked_top_k(counts, 100, value="mentions", label="token").select("rank", "token", "mentions")




# Reference SQL (DuckDB) for the results above.
_RELAY_FRAMED = r"""
rl AS (SELECT row_number() OVER () AS lid, r.received_at, u.line
       FROM relay_lines r, unnest(regexp_split_to_array(r.line, '\r\n|\r|\n')) AS u(line))"""

LINE_TOPICS_SQL = f"""
WITH {VOCAB}, {_RELAY_FRAMED},
{line_topics_sql("rl", "lt")}
SELECT rl.received_at, rl.line, lt.topic FROM rl JOIN lt ON rl.lid = lt.lid"""

LINE_SENTIMENT_SCORES_SQL = f"""
WITH {_RELAY_FRAMED},
{line_scores("rl", "sc")}
SELECT rl.received_at, rl.line, sc.compound, sc.polarity FROM rl JOIN sc ON rl.lid = sc.lid"""

TOPIC_TOTALS_SQL = f"""
WITH {VOCAB}, {_RELAY_FRAMED},
{line_topics_sql("rl", "lt")},
tl AS (SELECT rl.lid, rl.line, lt.topic FROM rl JOIN lt ON rl.lid = lt.lid),
{line_scores("tl", "sc")}
SELECT tl.topic, CAST(sum(sc.polarity) AS BIGINT) AS polarity_sum, count(*) AS mentions,
  count(*) FILTER (WHERE sc.polarity = 1) AS positive, count(*) FILTER (WHERE sc.polarity = 0) AS neutral,
  count(*) FILTER (WHERE sc.polarity = -1) AS negative
FROM tl JOIN sc ON tl.lid = sc.lid GROUP BY tl.topic"""

TOPIC_VOCABULARY_SQL = f"""
WITH {VOCAB}
SELECT v.tag, v.topic, v.priority,
  (SELECT count(DISTINCT t.topic) FROM topic_tags t WHERE lower(t.tag) = v.tag) AS topics,
  regexp_full_match(v.tag, '[a-z#]*') AS matchable
FROM vocab v"""

_RELAY_TOKENS = r"""
rt AS (SELECT v.tok
       FROM relay_lines r, unnest(regexp_split_to_array(r.line, '\r\n|\r|\n')) AS u(line),
            unnest(string_split(u.line, ' ')) AS v(tok))"""

ALL_HASHTAG_COUNTS_SQL = f"""
WITH {_RELAY_TOKENS}
SELECT lower(tok) AS hashtag, count(*) AS mentions FROM rt WHERE contains(tok, '#') GROUP BY 1"""

EXACT_CASE_WATCH_COUNTS_SQL = f"""
WITH {_RELAY_TOKENS}
SELECT tok AS hashtag, count(*) AS mentions FROM rt WHERE tok IN (SELECT tag FROM watchlist) GROUP BY 1"""

SUBSTRING_TAG_COUNTS_SQL = f"""
WITH {WATCHED}, {_RELAY_TOKENS}
SELECT lower(tok) AS token, count(*) AS mentions FROM rt
WHERE EXISTS (SELECT 1 FROM watched w WHERE contains(lower(rt.tok), w.tag)) GROUP BY 1"""

MULTI_FILTER_TOKEN_COUNTS_SQL = f"""
WITH {WATCHED}, {_RELAY_TOKENS},
per_filter AS (SELECT lower(rt.tok) AS token FROM rt JOIN watched w ON contains(lower(rt.tok), w.tag))
SELECT token, count(*) AS mentions FROM per_filter GROUP BY token"""

WORD_COUNTS_SQL = f"""
WITH {_RELAY_TOKENS}
SELECT tok AS word, count(*) AS mentions FROM rt WHERE tok <> '' GROUP BY 1"""

UNKNOWN_TOKEN_COUNTS_SQL = """
WITH t AS (SELECT lower(v.tok) AS token
           FROM relay_lines r, unnest(string_split(regexp_replace(r.line, '[^a-zA-Z#]', ' ', 'g'), ' ')) AS v(tok)
           WHERE length(v.tok) >= 2),
u AS (SELECT token, count(*) AS mentions FROM t
      WHERE NOT contains(token, '#')
        AND token NOT IN (SELECT lower(token) FROM lexicon)
        AND token NOT IN (SELECT lower(token) FROM modifier_words)
      GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, token) AS INTEGER) AS rank, token, mentions
FROM u ORDER BY mentions DESC, token LIMIT 100"""
