"""A totals table kept up to date by merging per-batch counts by key.

Each micro-batch's counts are written as a delta keyed by its batch id, and
the table is the merge of a compacted base with the deltas after it.
Re-running a batch rewrites its own delta with the same rows, so a batch
merged twice is applied once; compaction folds deltas into a new base now and
then so reads stay short.  After a stop, the stream's checkpoint names the
next batch to run, and the deltas already written stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.streaming.sinks import SnapshotStore

COMPACT_EVERY = 50


class MergedTotals:
    """hashtag -> mentions (summed), last_seen (latest) over merged batches."""

    SCHEMA = "hashtag string, mentions bigint, last_seen timestamp"

    def __init__(self, path: str, compact_every: int = COMPACT_EVERY):
        self.deltas = SnapshotStore(f"{path}/delta", self.SCHEMA, one_file=False)
        self.bases = SnapshotStore(f"{path}/base", self.SCHEMA, one_file=False)
        self.compact_every = compact_every

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy("hashtag").agg(F.sum("mentions").cast("bigint").alias("mentions"),
                                         F.max("last_seen").alias("last_seen"))

    def merge(self, counts: DataFrame, batch_id: int) -> None:
        self.deltas.write(counts.select("hashtag", "mentions", "last_seen"), batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.bases.write(self._fold(self._merged(counts.sparkSession, upto=batch_id)), batch_id)

    def _merged(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        base_keys = [k for k in self.bases.completed_keys(spark) if upto is None or k < upto]
        start = base_keys[-1] if base_keys else -1
        keys = [k for k in self.deltas.completed_keys(spark) if k > start and (upto is None or k <= upto)]
        out = spark.createDataFrame([], self.SCHEMA)
        if base_keys:
            out = out.unionByName(spark.read.schema(self.SCHEMA).parquet(self.bases._dir(start)))
        if keys:
            # One read of the delta folder; the batch column comes from the
            # folder names and only completed batches are kept.
            deltas = (spark.read.schema(self.SCHEMA + ", batch long").parquet(self.deltas.path)
                      .where(F.col("batch").isin(keys)).drop("batch"))
            out = out.unionByName(deltas)
        return out

    def read(self, spark: SparkSession) -> DataFrame:
        """The current totals table."""
        return self._fold(self._merged(spark))
