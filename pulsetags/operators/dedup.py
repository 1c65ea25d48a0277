"""De-duplication: one row per key, chosen by an ordering, without a sort per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_received(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` values are smallest.

    Implemented as ``min_by`` over a struct of the ordering columns, which Spark
    aggregates partially before the shuffle, so a key with many copies costs
    one partial row per partition instead of a full sort of its group.
    """
    cols = list(df.columns)
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def distinct_posts(archive: DataFrame) -> DataFrame:
    """One row per post_id: the earliest-received copy, all columns unchanged."""
    return first_received(archive, "post_id", [F.col("received_at")])
