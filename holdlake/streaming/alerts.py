"""Five-minute ingestion error alarm over the run log as a stream.

Lateness is bounded by a watermark.  Repeated reports of an invocation are
identical copies and are dropped while they can still arrive.  A period is
emitted once, when the watermark passes its end and no counted row can change
its sum any more; the periods still open when a log ends follow with the first
row that is later by more than the allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.operators.errors import PERIOD
from holdlake.session import prepare
from holdlake.sinks.tables import read_or_empty
from holdlake.streaming.common import BATCH, write_batch

ALLOWED_LATENESS = "6 hours"
ALERT_SCHEMA = f"window_start timestamp, window_end timestamp, errors long, {BATCH} long"


def closed_error_periods(run_log: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Error sums above zero of all periods that are complete."""
    return (
        run_log.withWatermark("ts", lateness)
        .dropDuplicates(["invocation_id", "ts"])
        .groupBy(F.window("ts", PERIOD).alias("w"))
        .agg(F.sum(F.coalesce("errors", F.lit(0))).alias("errors"))
        .where(F.col("errors") > 0)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors")
    )


def start_error_alerts(run_log: DataFrame, output: str, checkpoint: str, lateness: str = ALLOWED_LATENESS):
    """Process what is available, then stop; a replayed micro-batch replaces its own alarms."""
    prepare(run_log.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    q = (
        closed_error_periods(run_log, lateness)
        .writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_error_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alarms so far, one row per period; none if the log had no errors."""
    return read_or_empty(spark, output, ALERT_SCHEMA).drop(BATCH)
