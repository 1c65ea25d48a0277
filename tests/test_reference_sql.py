"""Every job with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from pulsetags.plans import archive, board, feed, graph, ratings, relay, sentiment, trends
from tests.conftest import assert_same, data_root, duck_rows

MODULES = [archive, board, feed, graph, ratings, relay, sentiment, trends]
CASES = sorted((m.__name__.rsplit(".", 1)[1], n[:-4].lower()) for m in MODULES for n in dir(m)
               if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_reference_sql(spark, module, name, folder):
    data_dir = os.path.join(data_root(), folder)
    mod = next(m for m in MODULES if m.__name__.endswith("." + module))
    expected = duck_rows(data_dir, getattr(mod, name.upper() + "_SQL"))
    got = assert_same(getattr(mod, name)(spark, data_dir), expected)
    if folder == "sf0.01":
        assert got, f"{name} returned no rows"
