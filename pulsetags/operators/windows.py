"""Time bucketing and running totals over ordered buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_start(ts, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since 1970-01-01 00:00 UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def running_sums(df: DataFrame, key: str, order: str, values: list[str], coarse: Column) -> DataFrame:
    """Add, for each of ``values``, its running sum per ``key`` in ``order``.

    A two-level prefix sum: rows are summed within (key, coarse bucket) by a
    window, and the totals of earlier coarse buckets are added from a small
    per-(key, bucket) table.  No window partition ever holds a key's whole
    history, so one busy key does not land in a single task.
    """
    staged = df.withColumn("_coarse", coarse)
    local = Window.partitionBy(key, "_coarse").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        staged = staged.withColumn(f"_loc_{v}", F.sum(v).over(local))
    per_bucket = staged.groupBy(key, "_coarse").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(key).orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_coarse", *[
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    joined = staged.join(offsets, [key, "_coarse"])
    for v in values:
        joined = joined.withColumn(f"running_{v}", F.col(f"_off_{v}") + F.col(f"_loc_{v}"))
    return joined.drop("_coarse", *[f"_loc_{v}" for v in values], *[f"_off_{v}" for v in values])
