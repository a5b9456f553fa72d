"""Ingestion errors: sums over fixed five-minute periods, and outages from their first to their last failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = "5 minutes"
PAUSE = "30 minutes"


def error_windows(run_log: DataFrame, period: str = PERIOD) -> DataFrame:
    """Epoch-aligned periods whose error sum is above zero.

    A reported invocation may appear twice; copies share their id and count
    once.  A NULL error count counts as zero.  Periods without rows are absent.
    """
    once = run_log.dropDuplicates(["invocation_id"])
    return (
        once.groupBy(F.window("ts", period).alias("w"))
        .agg(F.sum(F.coalesce(F.col("errors"), F.lit(0))).alias("errors"))
        .where(F.col("errors") > 0)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("errors").cast("long"))
    )


def failure_sessions(run_log: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Outages: failed invocations that follow each other within less than ``pause``.

    ``invocations`` counts all that ran from the first to the last failure,
    successful ones too.  Copies of an invocation count once, and a NULL error
    count is zero.
    """
    once = run_log.dropDuplicates(["invocation_id"]).select(F.to_date("ts").alias("day"), "ts", F.coalesce("errors", F.lit(0)).alias("errors"))
    bounds = [F.min("ts").alias("outage_start"), F.max("ts").alias("outage_end")]
    # Each day is put together by itself; the few outages of each day are then joined over midnight.
    # A session takes in what comes exactly at its end, so the pause is a microsecond shorter there.
    session = F.session_window("ts", f"{pause} -1 microseconds")
    daily = once.where("errors > 0").groupBy("day", session).agg(*bounds, F.count("*").alias("failures"), F.sum("errors").alias("errors"))
    in_time = Window.orderBy("outage_start")
    goes_on = F.col("outage_start") < F.lag("outage_end").over(in_time) + F.expr(f"INTERVAL {pause}")
    outages = (
        daily.withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("outage", F.sum("starts").over(in_time))
        .groupBy("outage")
        .agg(F.min("outage_start").alias("outage_start"), F.max("outage_end").alias("outage_end"), F.sum("failures").alias("failures"), F.sum("errors").alias("errors"))
    )
    days = outages.withColumn("day", F.explode(F.sequence(F.to_date("outage_start"), F.to_date("outage_end"))))
    during = once.select("day", "ts").join(days, "day").where(F.col("ts").between(F.col("outage_start"), F.col("outage_end")))
    return during.groupBy("outage_start", "outage_end", "failures", F.col("errors").cast("long").alias("errors")).agg(F.count("*").alias("invocations"))


# DuckDB formulations used as independent checks.
INGEST_ERROR_WINDOWS_SQL = """
WITH d AS (SELECT DISTINCT invocation_id, ts, errors FROM run_log),
w AS (SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS ws, coalesce(errors, 0) AS e FROM d)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, sum(e)::BIGINT AS errors
FROM w GROUP BY ws HAVING sum(e) > 0
"""

FAILURE_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT invocation_id, ts, coalesce(errors, 0) AS errors FROM run_log),
f AS (SELECT ts, errors, coalesce(ts - lag(ts) OVER (ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS starts FROM d WHERE errors > 0),
o AS (
  SELECT min(ts) AS outage_start, max(ts) AS outage_end, count(*) AS failures, sum(errors)::BIGINT AS errors
  FROM (SELECT *, sum(starts::INTEGER) OVER (ORDER BY ts) AS outage FROM f) GROUP BY outage
)
SELECT *, (SELECT count(*) FROM d WHERE ts BETWEEN outage_start AND outage_end) AS invocations FROM o
"""
