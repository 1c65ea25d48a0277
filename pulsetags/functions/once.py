"""Expressions that a plan should evaluate once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """``value`` as a generator of one row.

    Filters and projections that use the new column read its result.  As a
    plain column, a costly expression is copied into each of them.
    """
    return F.explode_outer(F.array(value))
