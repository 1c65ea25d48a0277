"""Gapless numbering of rows inside few groups, without gathering a group in one task."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsetags.operators.graph import cut_lineage


def number_rows(df: DataFrame, group: str, lanes: int) -> DataFrame:
    """``df`` with ``rank``: 0, 1, 2, ... within each value of ``group``.

    Rows of a group are dealt to ``lanes`` lanes and numbered there; each
    lane then starts where the earlier ones end.  One row per group and lane
    is broadcast, so the number of groups must be bounded by the caller.  The
    numbering is stored once, so repeated tasks see the same ranks.
    """
    dealt = cut_lineage(df.withColumn("_seq", F.monotonically_increasing_id()))
    dealt = dealt.withColumn("_lane", (F.col("_seq") % lanes).cast("int"))
    before = Window.partitionBy(group).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_lane").count().select(
        group, "_lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_lane").orderBy("_seq")) - 1
    return (dealt.withColumn("_place", place).join(F.broadcast(starts), [group, "_lane"])
            .withColumn("rank", F.col("_place") + F.col("_start")).drop("_seq", "_lane", "_start", "_place"))


def inline_rows(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of literal rows in the session of ``df``, made without Python tasks."""
    names = [field.split()[0].rstrip(":") for field in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))
