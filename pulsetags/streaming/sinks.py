"""Sinks for small, whole-result snapshots published once per micro-batch.

The streaming jobs keep running totals in Spark's checkpointed state and
hand the whole current result (a handful of rows) to these sinks inside
``foreachBatch``.  Delivery through ``foreachBatch`` is at least once, so the
sinks are written to make a replayed batch harmless: the snapshot store keys
every write by batch, and the dashboard receives whole snapshots that simply
replace the previous one.
"""

from __future__ import annotations

import logging
import sys
import urllib.parse
import urllib.request
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.operators.aggregates import chart_payload

log = logging.getLogger("pulsetags.streaming")


class ConsoleSink:
    """Prints a banner with the batch time, then the rows (or preformatted lines)."""

    def __init__(self, line_column: str | None = None, printer: Callable[[str], None] = partial(print, file=sys.stderr)):
        self.line_column = line_column
        self.printer = printer

    def __call__(self, df: DataFrame, batch_id: int, batch_time: str) -> None:
        self.printer(f"----------- {batch_time} -----------")
        if self.line_column:
            for row in df.select(self.line_column).collect():
                self.printer(row[0])
        else:
            for row in df.collect():
                self.printer("  ".join(str(v) for v in row))


def post_form(url: str, fields: dict, timeout: float = 5.0) -> int:
    """POST form fields to ``url``; returns the HTTP status."""
    body = urllib.parse.urlencode(fields).encode("utf-8")
    req = urllib.request.Request(url, data=body, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.status


class DashboardSink:
    """Posts the chart payload of a result as form fields ``label`` and ``data``.

    ``transport(url, fields)`` does the sending and returns the status; it is
    injectable so that tests record payloads without opening a port.  A status
    other than 2xx or a failure is logged and does not stop the stream.
    """

    def __init__(self, url: str, label: str, value: str, value_type: str,
                 transport: Callable[[str, dict], int] = post_form):
        self.url, self.label, self.value, self.value_type = url, label, value, value_type
        self.transport = transport

    def payload(self, df: DataFrame) -> dict:
        row = chart_payload(df, self.label, self.value, self.value_type).first()
        return {"label": row["label_field"], "data": row["data_field"]}

    def __call__(self, df: DataFrame, batch_id: int, batch_time: str) -> None:
        fields = self.payload(df)
        try:
            status = self.transport(self.url, fields)
        except Exception:
            log.exception("dashboard send failed for batch %s", batch_id)
            return
        if not 200 <= int(status) < 300:
            log.error("dashboard refused batch %s with status %s", batch_id, status)


class SnapshotStore:
    """Keeps whole result snapshots in a folder, one sub-folder per batch key.

    ``write`` replaces the snapshot of its key (a replayed batch writes the
    same rows again) and marks it complete only after the data is written;
    ``read`` returns the complete snapshot with the highest key, or an empty
    result with the given schema before the first write.  Reading has no
    side effects.  ``one_file`` suits results of bounded size; a table that
    grows with the data keeps its partitions.  ``split_by`` names a column
    whose values get folders of their own.
    """

    required = True
    MARKER = "_COMPLETE"

    def __init__(self, path: str, schema: str, one_file: bool = True, split_by: str | None = None):
        self.split_by = [split_by] if split_by else []
        self.path = path.rstrip("/")
        self.schema = schema
        self.one_file = one_file

    def _dir(self, key: int) -> str:
        return f"{self.path}/batch={key:020d}"

    def write(self, df: DataFrame, key: int, unless_empty: bool = False) -> None:
        """Store a snapshot; with ``unless_empty``, one without rows does not count as written."""
        target = self._dir(key)
        rows = df.coalesce(1) if self.one_file else df.repartition(*self.split_by) if self.split_by else df
        rows.write.mode("overwrite").partitionBy(*self.split_by).parquet(target)
        if unless_empty and df.sparkSession.read.schema(self.schema).parquet(target).isEmpty():
            return
        df.sparkSession.createDataFrame([(key,)], "key long").coalesce(1).write.mode("overwrite").json(
            f"{target}/{self.MARKER}")

    def completed_keys(self, spark: SparkSession) -> list[int]:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return []
        keys = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), self.MARKER)):
                keys.append(int(name[len("batch="):]))
        return sorted(keys)

    def read(self, spark: SparkSession) -> DataFrame:
        keys = self.completed_keys(spark)
        if not keys:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self._dir(keys[-1]))

    def read_all(self, spark: SparkSession) -> DataFrame:
        """The rows of all complete snapshots together."""
        keys = self.completed_keys(spark)
        if not keys:
            return spark.createDataFrame([], self.schema)
        # One read of the folder; the batch column comes from the folder names.
        return (spark.read.schema(f"{self.schema}, batch long").parquet(self.path)
                .where(F.col("batch").isin(keys)).drop("batch"))


class HeldPayloads:
    """A dashboard's memory: a transport that keeps the last fields sent to each address.

    With ``forward`` the fields also go on to a real endpoint, whose status counts.
    """

    def __init__(self, forward: Callable[[str, dict], int] | None = None):
        self.forward = forward
        self.held: dict[str, dict] = {}

    def __call__(self, url: str, fields: dict) -> int:
        status = self.forward(url, fields) if self.forward else 201
        if 200 <= int(status) < 300:
            self.held[url] = fields
        return status


def publisher(sinks: list, prepare: Callable[[DataFrame], DataFrame] | None = None,
              tolerate: tuple = (Exception,)):
    """A ``foreachBatch`` function fanning one snapshot out to several sinks.

    The batch result is computed once and cached for the fan-out.  Sinks that
    keep the result (``required``) run first, and a failure there fails the
    batch, so the stream retries it.  A failing display sink is logged and the
    others still run; the stream continues.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        result = prepare(batch) if prepare else batch
        result = result.persist()
        try:
            batch_time = batch.sparkSession.sql("SELECT current_timestamp()").first()[0]
            for sink in sorted(sinks, key=lambda s: not getattr(s, "required", False)):
                try:
                    sink(result, batch_id, str(batch_time))
                except tolerate:
                    if getattr(sink, "required", False):
                        raise
                    log.exception("sink %r failed for batch %s", sink, batch_id)
        finally:
            result.unpersist()

    return run
