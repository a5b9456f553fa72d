"""Snapshot ordering used to pick opening and closing values.

Snapshots are ordered by their timestamp with NULL timestamps last.  Encoding
that order as a struct lets plain ``min``/``max`` pick the first or last
non-NULL value of a column: the aggregates are declarative, so Spark combines
them map-side before the shuffle (hot keys stay cheap) and they also work as
streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _keyed(value: Column, ts: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(ts.isNull().alias("k"), ts.alias("t"), value.alias("v")))


def last_non_null(value: Column, ts: Column) -> Column:
    """Last non-NULL value in snapshot order; among tied snapshots the greatest."""
    return F.max(_keyed(value, ts))["v"]


def first_non_null(value: Column, ts: Column) -> Column:
    """First non-NULL value in snapshot order; among tied snapshots the least."""
    return F.min(_keyed(value, ts))["v"]


def first_non_null_with_time(value: Column, ts: Column) -> Column:
    """Struct (t, v) of the first non-NULL value and its snapshot timestamp."""
    return F.min(_keyed(value, ts))
