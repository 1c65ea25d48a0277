"""Counting, ranking and averaging operators behind the trend and sentiment jobs.

All aggregations are declared with ``groupBy``/``agg`` so Spark computes them
as a partial aggregation before the shuffle and a final one after it: a hot
key (one topic or tag holding a third of the rows) costs one partial row per
partition, never a skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsetags.functions.text import python_list_literal, round_half_even, text_tokens
from pulsetags.functions.lookup import is_member


def watched_occurrences(df: DataFrame, watched, text: str = "text", keep=()) -> DataFrame:
    """One row per token occurrence whose lower-case form is a watched tag.

    ``hashtag`` is the lower-cased tag.  Only matching tokens are exploded, so
    the row count grows with matches, not with all words.
    """
    matches = F.filter(F.transform(text_tokens(F.col(text)), lambda t: F.lower(t)), is_member(watched))
    return df.select(*keep, F.explode(matches).alias("hashtag"))


def exact_occurrences(df: DataFrame, tags, text: str = "text", keep=()) -> DataFrame:
    """Token occurrences equal to a tag exactly as written (case-sensitive)."""
    matches = F.filter(text_tokens(F.col(text)), is_member(tags))
    return df.select(*keep, F.explode(matches).alias("hashtag"))


def hash_occurrences(df: DataFrame, text: str = "text", keep=()) -> DataFrame:
    """Occurrences of lower-cased tokens containing '#' anywhere."""
    matches = F.filter(F.transform(text_tokens(F.col(text)), lambda t: F.lower(t)),
                       lambda t: t.contains("#"))
    return df.select(*keep, F.explode(matches).alias("hashtag"))


def count_by(df: DataFrame, *keys: str, out: str = "mentions") -> DataFrame:
    """Rows per key combination as a bigint column ``out``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def top_k(df: DataFrame, k: int, value: str = "mentions", label: str = "hashtag") -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``label`` ascending."""
    return df.orderBy(F.desc(value), F.asc(label)).limit(k)


def ranked_top_k(df: DataFrame, k: int, value: str = "mentions", label: str = "hashtag",
                 rank: str = "rank") -> DataFrame:
    """:func:`top_k` with a 1-based ``rank`` column (no gaps).

    The window runs over the ``k`` rows left after the limit, so numbering the
    rows does not gather the whole input into one partition.
    """
    top = top_k(df, k, value, label)
    w = Window.orderBy(F.desc(value), F.asc(label))
    return top.select(F.row_number().over(w).cast("int").alias(rank), *top.columns)


def topic_totals(lines: DataFrame, topic: str = "topic", pol: str = "polarity") -> DataFrame:
    """Per topic: polarity_sum, mentions and the positive/neutral/negative split.

    This one aggregation replaces joining a running polarity sum with a
    running line count on topic: both come from the same rows, so the join is
    always one-to-one, and a single aggregation is also valid on a stream.
    """
    p = F.col(pol)
    return lines.groupBy(topic).agg(
        F.sum(p).cast("bigint").alias("polarity_sum"),
        F.count(F.lit(1)).alias("mentions"),
        F.count(F.when(p == 1, 1)).alias("positive"),
        F.count(F.when(p == 0, 1)).alias("neutral"),
        F.count(F.when(p == -1, 1)).alias("negative"),
    )


def mean_polarity(polarity_sum: Column, mentions: Column, digits: int = 2) -> Column:
    """(positive - negative) / lines, rounded like Python's ``round``."""
    return round_half_even(polarity_sum.cast("double") / mentions.cast("double"), digits)


def topic_sentiment(lines: DataFrame, *keys: str, topic: str = "topic", pol: str = "polarity",
                    digits: int = 2, with_mentions: bool = False) -> DataFrame:
    """Mean line polarity per (keys..., topic), neutral lines included."""
    agg = lines.groupBy(*keys, topic).agg(F.sum(pol).alias("_ps"), F.count(F.lit(1)).alias("mentions"))
    cols = [*keys, topic]
    if with_mentions:
        cols.append("mentions")
    return agg.select(*cols, mean_polarity(F.col("_ps"), F.col("mentions"), digits).alias("avg_sentiment"))


def chart_payload(result: DataFrame, label: str, value: str, value_type: str) -> DataFrame:
    """One row: aligned ``labels``/``values`` arrays and the two posted form fields.

    Rows are ordered by value descending, then label ascending.  Labels and
    values come from one sorted array of structs, so they always line up.  The
    result must be small (a top-k or per-topic table); it is gathered into a
    single row.
    """
    items = F.array_sort(F.collect_list(F.struct(
        (-F.col(value)).alias("neg"), F.col(label).alias("label"), F.col(value).alias("value"))))
    one = result.agg(items.alias("items"))
    labels = F.coalesce(F.col("items.label"), F.array().cast("array<string>"))
    values = F.coalesce(F.col("items.value"), F.array().cast(f"array<{value_type}>"))
    return one.select(labels.alias("labels"), values.alias("values")).select(
        "labels", "values",
        python_list_literal(F.col("labels"), quote=True).alias("label_field"),
        python_list_literal(F.col("values"), quote=False).alias("data_field"))
