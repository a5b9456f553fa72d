"""Calendar expressions: date keys, day ranges and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id(d: Column) -> Column:
    """The date as a YYYYMMDD BIGINT, the join key of the calendar dimension."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def date_spine(start: Column, end: Column) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive; empty if reversed."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def calendar_attributes(d: Column) -> list[Column]:
    """Calendar columns for a date, Monday = 0 and English names."""
    dow = F.weekday(d)
    return [
        date_id(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.quarter(d).alias("quarter"),
        (dow >= 5).alias("is_weekend"),
    ]
