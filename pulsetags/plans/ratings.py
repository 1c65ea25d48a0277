"""Jobs over human-rated lines: how far the scorer agrees, and which words mislead it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.functions.text import clean_text, tokenize
from pulsetags.plans.common import scorer
from pulsetags.plans.reference_sql import line_scores
from pulsetags.sources.tables import read_table


def rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated lines with a rating (copies kept)."""
    return read_table(spark, data_dir, "rated_lines").where(F.col("rating").isNotNull())


def distinct_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rated line_id (copies of a line are identical)."""
    return read_table(spark, data_dir, "rated_lines").dropDuplicates(["line_id"])


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """rating, predicted, rows: confusion table of human rating against scorer polarity."""
    scored = scorer(spark, data_dir).score_polarity(rated(spark, data_dir), "text", out="predicted")
    return scored.groupBy("rating", "predicted").agg(F.count(F.lit(1)).alias("rows"))


def token_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """token, lines, mean_rating: average human rating of lines holding each word (5+ lines)."""
    lines = distinct_rated(spark, data_dir).where(F.col("rating").isNotNull())
    words = F.array_distinct(F.transform(
        F.filter(tokenize(clean_text(F.col("text"))), lambda t: F.length(t) >= 2), lambda t: F.lower(t)))
    per = lines.select("rating", F.explode(words).alias("token"))
    agg = per.groupBy("token").agg(F.count(F.lit(1)).alias("lines"),
                                   F.avg("rating").cast("double").alias("mean_rating"))
    return agg.where(F.col("lines") >= 5)


# Reference SQL (DuckDB) for the results above.
SCORER_AGREEMENT_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS lid, rating, text AS line FROM rated_lines WHERE rating IS NOT NULL),
{line_scores("r", "sc")}
SELECT r.rating, sc.polarity AS predicted, count(*) AS rows FROM r JOIN sc ON r.lid = sc.lid GROUP BY ALL"""

TOKEN_RATING_STATS_SQL = """
WITH d AS (SELECT line_id, any_value(rating) AS rating, any_value(text) AS text FROM rated_lines
           WHERE rating IS NOT NULL GROUP BY line_id),
t AS (SELECT DISTINCT d.line_id, d.rating, lower(v.tok) AS token
      FROM d, unnest(string_split(regexp_replace(d.text, '[^a-zA-Z#]', ' ', 'g'), ' ')) AS v(tok)
      WHERE length(v.tok) >= 2)
SELECT token, count(*) AS lines, avg(rating) AS mean_rating FROM t GROUP BY token HAVING count(*) >= 5"""
