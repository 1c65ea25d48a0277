"""Tables that last from run to run and take each row once."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.session import checkpoint_root
from pulsetags.streaming.sinks import SnapshotStore


def kept_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The shared folder of the lasting table ``name`` that belongs to the tables of ``data_dir``."""
    owner = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/pulsetags/tables/{owner}/{name}"


class KeptTable:
    """A stored table that only grows, by rows whose ``key`` it does not hold yet.

    Each run adds one part, which counts once it is complete; a run that was
    cut off leaves nothing behind, and its part is written anew.  Rows with a
    null key count as one key.
    """

    def __init__(self, path: str, schema: str, key: str):
        self.parts = SnapshotStore(path, schema, one_file=False)
        self.key = key

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows held; none before the first run."""
        return self.parts.read_all(spark)

    def missing(self, rows: DataFrame) -> DataFrame:
        """The rows of a table whose key is not held."""
        held = self.read(rows.sparkSession).select(F.col(self.key).alias("_held"))
        return rows.join(held, F.col(self.key).eqNullSafe(F.col("_held")), "left_anti")

    def add(self, rows: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda new: new) -> None:
        """Add the rows whose key is not held, after ``prepare`` has given them the table's columns."""
        last = self.parts.completed_keys(rows.sparkSession)[-1:]
        self.parts.write(prepare(self.missing(rows)), last[0] + 1 if last else 0, unless_empty=True)


class VersionedTable:
    """A stored table that is replaced as a whole, and only when its rows change."""

    def __init__(self, path: str, schema: str, split_by: str | None = None):
        self.versions = SnapshotStore(path, schema, one_file=False, split_by=split_by)

    @staticmethod
    def _signature(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first())

    def read(self, spark: SparkSession) -> DataFrame:
        return self.versions.read(spark)

    def replace(self, rows: DataFrame) -> bool:
        """Store ``rows`` as the newest version unless they equal it; says whether they were stored."""
        spark = rows.sparkSession
        last = self.versions.completed_keys(spark)[-1:]
        if last and self._signature(self.read(spark).select(rows.columns)) == self._signature(rows):
            return False
        self.versions.write(rows, last[0] + 1 if last else 0)
        return True
