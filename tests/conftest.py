"""Shared fixtures: one local Spark session, the test tables, DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from pulsetags.session import local_session

TABLES = ["feed_messages", "post_archive", "relay_lines", "rated_lines", "watchlist", "topic_tags",
          "lexicon", "modifier_words"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    return local_session(8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) + 0.0 if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_py"):
        return v.as_py()
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, expected_rows, ordered: bool = False):
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in expected_rows]
    else:
        assert normalise(got) == normalise(expected_rows)
    return got
