"""High-water marks of the batch jobs, kept as an append-only log.

A mark row is (job, last_processed_date, committed_at).  The current mark of
a job is the row with the latest commit among rows with a date, so a mark can
be moved backwards by appending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.functions.calendar import date_spine
from holdlake.schemas import MARKS_SCHEMA


def current_marks(marks: DataFrame) -> DataFrame:
    """One row per job: its latest committed mark (ties: the greater date)."""
    latest = F.max(F.struct("committed_at", "last_processed_date"))
    return (
        marks.where(F.col("last_processed_date").isNotNull())
        .groupBy("job")
        .agg(latest.alias("m"))
        .select("job", F.col("m.last_processed_date").alias("last_processed_date"), F.col("m.committed_at").alias("committed_at"))
    )


def run_dates(marks: DataFrame, today: dt.date) -> DataFrame:
    """Days each job would process: from min(mark + 1, today) through today.

    A job with no usable mark processes today only.
    """
    jobs = marks.select("job").distinct()
    with_mark = jobs.join(current_marks(marks).select("job", "last_processed_date"), "job", "left")
    start = F.least(F.date_add("last_processed_date", 1), F.lit(today))
    return with_mark.select("job", F.explode(date_spine(start, F.lit(today))).alias("run_date"))


def mark_of(marks: DataFrame, job: str) -> dt.date | None:
    """The current mark of one job, fetched to the driver (a single date)."""
    row = current_marks(marks.where(F.col("job") == job)).first()
    return row["last_processed_date"] if row else None


def incremental_days(mark: dt.date | None, today: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of an incremental run."""
    if mark is None:
        return today, today
    return min(mark + dt.timedelta(days=1), today), today


def backfill_days(
    start: dt.date | None, end: dt.date | None, today: dt.date
) -> tuple[dt.date, dt.date] | None:
    """Inclusive backfill range; ``None`` when reversed (nothing runs).

    An end without a start is not a backfill; callers run incrementally instead.
    """
    if start is None:
        raise ValueError("a backfill needs a start date")
    end = end or today
    if start > end:
        return None
    return start, end


def mark_rows(spark: SparkSession, jobs: list[str], day: dt.date, committed_at: dt.datetime) -> DataFrame:
    """New mark log rows recording ``day`` as complete for ``jobs``."""
    return spark.createDataFrame([(j, day, committed_at) for j in jobs], MARKS_SCHEMA)


# DuckDB formulations used as independent checks (today = 2025-05-31).
CURRENT_MARKS_SQL = """
SELECT job, last_processed_date, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY job ORDER BY committed_at DESC, last_processed_date DESC) AS rn
  FROM job_marks WHERE last_processed_date IS NOT NULL
) WHERE rn = 1
"""

RUN_DATES_SQL = f"""
WITH m AS ({CURRENT_MARKS_SQL}),
s AS (
  SELECT j.job, least(coalesce(m.last_processed_date + 1, DATE '2025-05-31'), DATE '2025-05-31') AS first_day
  FROM (SELECT DISTINCT job FROM job_marks) j LEFT JOIN m ON j.job = m.job
)
SELECT job, (first_day + i::INTEGER) AS run_date FROM s, range(0, DATE '2025-05-31' - first_day + 1) t(i)
"""
