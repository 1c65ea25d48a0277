"""Row filters: language, tracked terms, location box and post framing."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsetags.functions.lookup import collect_bounded, is_member
from pulsetags.functions.text import split_lines

# The location box the feed subscription declares: west, south, east, north.
DECLARED_BOX = (-130.0, -20.0, 100.0, 50.0)


def filter_language(df: DataFrame, languages, col: str = "lang") -> DataFrame:
    """Keep rows whose language code is exactly one of ``languages``.

    On Parquet input the predicate reaches the scan as a pushed filter.
    """
    return df.where(F.col(col).isin(list(languages)))


def watched_tags(watchlist: DataFrame, col: str = "tag", lower: bool = True) -> list[str]:
    """Distinct watched tags of a (bounded) watchlist table, lower-cased by default."""
    rows = collect_bounded(watchlist.select(F.col(col)).where(F.col(col).isNotNull()).distinct())
    tags = {r[0].lower() if lower else r[0] for r in rows}
    return sorted(tags)


def tracked_terms(topic_tags: DataFrame) -> list[str]:
    """Lower-cased, distinct tags of the topic dictionary: what the feed tracks."""
    return watched_tags(topic_tags, "tag")


# A hashtag up to where a mention of it may end, in lower-cased text.
HASHTAG = "#[a-z0-9_]+"


def tracked_pattern(terms) -> str:
    """Regex matching any term followed by the end or a non-word ASCII character."""
    alternatives = "|".join(re.escape(t) for t in sorted(set(terms), key=lambda t: (-len(t), t)))
    return f"(?:{alternatives})(?![A-Za-z0-9_])"


def mentions_any(text: Column, terms) -> Column:
    """True when the lower-cased text holds some term as a whole word on the right.

    What precedes the term does not matter, so ``go#hawks`` tracks ``#hawks``
    while ``#hawks24`` does not.  No terms means nothing is tracked.  Plain
    hashtags are looked up as they stand in the text, however many are
    tracked; only other terms are searched for one by one.
    """
    tags = {t for t in terms if re.fullmatch(HASHTAG, t)}
    others = set(terms) - tags
    found = F.lit(False)
    if tags:
        found = F.exists(F.regexp_extract_all(F.lower(text), F.lit(HASHTAG), F.lit(0)), is_member(tags))
    return found | F.lower(text).rlike(tracked_pattern(others)) if others else found


def filter_tracked(df: DataFrame, terms, text: str = "text") -> DataFrame:
    """Keep posts that mention any tracked term (see :func:`mentions_any`)."""
    return df.where(mentions_any(F.col(text), terms))


def filter_bbox(df: DataFrame, west: float, south: float, east: float, north: float,
                lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Keep located rows inside the box, bounds inclusive; unlocated rows drop."""
    return df.where(F.col(lon).between(west, east) & F.col(lat).between(south, north))


def explode_lines(df: DataFrame, text: str = "text", line: str = "line",
                  line_no: str | None = None) -> DataFrame:
    """One row per line of ``text`` (CR LF, CR or LF); empty lines are kept."""
    others = [c for c in df.columns if c != text]
    if line_no:
        exploded = df.select(*others, F.posexplode(split_lines(F.col(text))).alias("_pos", line))
        return exploded.withColumn(line_no, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.select(*others, F.explode(split_lines(F.col(text))).alias(line))
