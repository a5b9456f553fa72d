"""Scans of silver snapshots limited to landing-date partitions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_scan(silver: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Rows of the given ``ingested_date`` values only.

    On a table partitioned by ``ingested_date`` the predicate becomes a
    partition filter, so other days are never listed or read; absent dates
    simply contribute nothing.
    """
    return silver.where(F.col("ingested_date").isin(list(dates)))


def range_scan(silver: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows with ``ingested_date`` from ``start`` to ``end`` inclusive."""
    return silver.where(F.col("ingested_date").between(F.lit(start), F.lit(end)))


def lookback_scan(silver: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """A run's days plus exactly one calendar day before them.

    Day-over-day measures need the previous close; reading a single extra day
    bounds the input instead of scanning all history.
    """
    before = start - dt.timedelta(days=1)
    return range_scan(silver, before, end).withColumn(
        "is_lookback", F.col("ingested_date") == F.lit(before)
    )


# DuckDB formulations used as independent checks.
PARTITION_SCAN_SQL = """
SELECT * FROM positions
WHERE ingested_date IN (DATE '2025-03-03', DATE '2025-04-15', DATE '2025-05-30', DATE '2025-07-01')
"""

LOOKBACK_SCAN_SQL = """
SELECT account_id, ticker, ingested_date, ingested_timestamp, current_price, quantity, current_value,
  ingested_date = DATE '2025-03-31' AS is_lookback
FROM positions WHERE ingested_date BETWEEN DATE '2025-03-31' AND DATE '2025-04-07'
"""
