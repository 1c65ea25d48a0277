"""Parse raw feed messages into typed posts, quarantining unusable messages.

A message is usable when it parses as a JSON object whose top-level ``text``
member is a JSON string (possibly empty).  Everything else is set aside with
the first matching reason:

``malformed``        not valid JSON (empty and cut-off text included)
``not_object``       valid JSON that is not an object
``notice``           an object without ``text`` but with ``limit`` or ``delete``
``missing_text``     any other object without ``text``
``null_text``        ``text`` is JSON null
``non_string_text``  ``text`` is a number, boolean, array or object

The value is parsed once into a VARIANT; every member is then read with its
JSON type checked, so ``"7"`` is not the number 7 and ``5`` is not the text
"5".  Members that are missing, null or of the wrong type become null; of a
repeated member, the last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsetags.functions.once import computed_once

REJECT_REASONS = ["malformed", "not_object", "notice", "missing_text", "null_text", "non_string_text"]

# Feed time stamps look like 'Mon Mar 02 20:19:37 +0000 2026'; the weekday is
# redundant and Spark's parser does not accept it, so it is cut off first.
FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PREFIXES = _INTEGER_TYPES + ("DOUBLE", "FLOAT", "DECIMAL")


def _json_type(node: Column) -> Column:
    return F.schema_of_variant(node)


def typed_member(v: Column, path: str, kind: str) -> Column:
    """Member at ``path`` as ``kind`` ('string', 'bigint' or 'double'), null on a type mismatch."""
    node = F.try_variant_get(v, path, "variant")
    t = _json_type(node)
    if kind == "string":
        ok = t == F.lit("STRING")
    elif kind == "bigint":
        ok = t.isin(*_INTEGER_TYPES)
    elif kind == "double":
        ok = t.isin(*_INTEGER_TYPES) | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    else:
        raise ValueError(kind)
    return F.when(ok, F.try_variant_get(node, "$", kind))


def classify(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_v`` (the parsed VARIANT) and ``reason`` (null for usable posts).

    Spark's parser stops at the end of the first JSON value.  Each message is
    therefore parsed as the first element of an array whose second element is
    the message's hash: where the hash is not found there, the message is cut
    off or goes on after its value.  This turns on the session setting that
    accepts repeated members.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    code = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(","), code.cast("string"), F.lit("]")))
    parsed = messages.withColumn("_v", computed_once(pair)).withColumn("_v", F.when(
        F.try_variant_get("_v", "$[1]", "bigint") == code, F.try_variant_get("_v", "$[0]", "variant")))
    v = F.col("_v")
    top = _json_type(v)
    text_node = F.try_variant_get(v, "$.text", "variant")
    text_type = _json_type(text_node)

    def has(name):
        return F.try_variant_get(v, f"$.{name}", "variant").isNotNull()

    reason = (F.when(v.isNull(), "malformed")
              .when(~top.startswith("OBJECT"), "not_object")
              .when(text_node.isNull() & (has("limit") | has("delete")), "notice")
              .when(text_node.isNull(), "missing_text")
              .when(text_type == "VOID", "null_text")
              .when(text_type != "STRING", "non_string_text"))
    return parsed.withColumn("reason", reason)


def posts_from_variant(df: DataFrame, keep: list[str]) -> DataFrame:
    """Typed post columns read from ``_v``, after the ``keep`` columns."""
    v = F.col("_v")
    created = F.try_to_timestamp(F.substring(typed_member(v, "$.created_at", "string"), 5, 64),
                                 F.lit(FEED_TIME_FORMAT))
    return df.select(
        *[F.col(c) for c in keep],
        typed_member(v, "$.id", "bigint").alias("post_id"),
        created.alias("created_at"),
        typed_member(v, "$.user.id", "bigint").alias("user_id"),
        typed_member(v, "$.user.screen_name", "string").alias("handle"),
        typed_member(v, "$.lang", "string").alias("lang"),
        typed_member(v, "$.coordinates.coordinates[0]", "double").alias("lon"),
        typed_member(v, "$.coordinates.coordinates[1]", "double").alias("lat"),
        F.try_variant_get(v, "$.text", "string").alias("text"),
    )


def ingest(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw messages into (posts, rejects).

    posts: arrival_seq, received_at, post_id, created_at, user_id, handle,
    lang, lon, lat, text -- one row per usable message, copies kept.
    rejects: arrival_seq, received_at, value, reason.
    """
    classified = classify(messages)
    posts = posts_from_variant(classified.where(F.col("reason").isNull()), ["arrival_seq", "received_at"])
    rejects = classified.where(F.col("reason").isNotNull()).select("arrival_seq", "received_at", "value", "reason")
    return posts, rejects


def withdrawals(messages: DataFrame) -> DataFrame:
    """post_id, first_notice: posts that delete notices name, and when the first notice of each arrived."""
    named = classify(messages).where(F.col("reason") == "notice").select(
        typed_member(F.col("_v"), "$.delete.status.id", "bigint").alias("post_id"), "received_at")
    return named.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(F.min("received_at").alias("first_notice"))


def parse_posts(messages: DataFrame) -> DataFrame:
    """Usable posts of a message table or stream (see :func:`ingest`)."""
    return ingest(messages)[0]


def reject_counts(rejects: DataFrame) -> DataFrame:
    """reason, messages: rejected messages per reason (copies count again)."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
