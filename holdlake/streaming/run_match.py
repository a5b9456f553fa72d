"""Fetched payloads traced to the invocation that fetched them, while both stream in.

Rows of both streams are kept by day.  A micro-batch adds its own and traces
the payloads of the days it touches anew, so rows count however late they
arrive.  Payloads and invocations are sorted together by time and each payload
takes the last invocation before it; the pairs that might fit are never listed,
as their number grows with the square of what happens at one time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlake.session import prepare
from holdlake.sinks.tables import overwrite_partitions, read_or_empty
from holdlake.streaming.common import BATCH, write_batch

LONGEST_RUN_S = 30
_RUN = "struct<invoked_at: timestamp, invocation_id: bigint, errors: bigint>"
_SEEN = f"at timestamp, capture_id long, run {_RUN}, {BATCH} long, day date"
_MATCHES = "capture_id long, captured_at timestamp, invocation_id long, invoked_at timestamp, errors long, day date"


def captures_and_runs(payloads: DataFrame, run_log: DataFrame) -> DataFrame:
    """Both streams as one: a time, and the payload captured or the invocation started then."""
    captures = payloads.select(F.col("captured_at").alias("at"), "capture_id", F.lit(None).cast(_RUN).alias("run"))
    run = F.struct(F.col("ts").alias("invoked_at"), "invocation_id", "errors").cast(_RUN)
    runs = run_log.where(F.col("ts").isNotNull()).select(F.col("ts").alias("at"), F.lit(None).cast("long").alias("capture_id"), run.alias("run"))
    # A payload without a time has no invocation, and a day of its own.
    day = F.coalesce(F.to_date("at"), F.lit(dt.date(1970, 1, 1)))
    return captures.unionByName(runs).withColumn("day", day)


def latest_runs(rows: DataFrame) -> DataFrame:
    """Each payload once, with the latest invocation that started at most ``LONGEST_RUN_S`` before it.

    Of invocations at the same time, that with the greatest id counts.  Rows
    are sorted within slots of that length, so of the slot before only its
    last invocation matters.
    """
    slotted = rows.withColumn("slot", F.floor(F.unix_seconds("at") / LONGEST_RUN_S))
    last = slotted.where(F.col("run").isNotNull()).groupBy("slot").agg(F.max("run").alias("run"))
    carried = last.select(F.col("run.invoked_at").alias("at"), "run", (F.col("slot") + 1).alias("slot"))
    so_far = Window.partitionBy("slot").orderBy("at", F.col("run").isNull(), "run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        slotted.unionByName(carried, allowMissingColumns=True)
        .withColumn("latest", F.last("run", ignorenulls=True).over(so_far))
        .where(F.col("run").isNull())
        .dropDuplicates(["slot", "capture_id", "at"])
    )
    in_reach = F.col("latest.invoked_at") >= F.col("at") - F.expr(f"INTERVAL {LONGEST_RUN_S} SECONDS")
    return found.withColumn("latest", F.when(in_reach, F.col("latest"))).select("capture_id", F.col("at").alias("captured_at"), "latest.invocation_id", "latest.invoked_at", "latest.errors", "day")


def _trace_days(spark: SparkSession, output: str, batch_id: int) -> None:
    """Trace the payloads of all days that the micro-batch has rows for, or invocations shortly before."""
    seen = spark.read.schema(_SEEN).parquet(f"{output}/seen")
    reached = F.to_date(F.col("at") + F.expr(f"INTERVAL {LONGEST_RUN_S} SECONDS"))
    # Only distinct days reach the driver.
    days = seen.where(F.col(BATCH) == batch_id).select(F.explode(F.array("day", reached)).alias("day")).where("day IS NOT NULL").distinct()
    touched = [r["day"] for r in days.collect()]
    if touched:
        read = sorted({*touched, *(day - dt.timedelta(days=1) for day in touched)})
        rows = seen.where(F.col("day").isin(read) & (F.col("day").isin(touched) | reached.isin(touched)))
        overwrite_partitions(latest_runs(rows.drop(BATCH)).where(F.col("day").isin(touched)), f"{output}/matches", "day")


def start_run_match(payloads: DataFrame, run_log: DataFrame, output: str, checkpoint: str):
    """Process what is available, then stop; a replayed micro-batch replaces its own rows."""
    spark = prepare(payloads.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.hint("rebalance", "day"), f"{output}/seen", batch_id, ("day",))
        _trace_days(spark, output, batch_id)

    q = (
        captures_and_runs(payloads, run_log)
        .writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_run_match(spark: SparkSession, output: str) -> DataFrame:
    """One row per payload with its likeliest invocation so far, or nulls."""
    return read_or_empty(spark, f"{output}/matches", _MATCHES).drop("day")
