"""Accounts whose next capture is overdue, while snapshots stream in.

The stream keeps the first and last capture of each account and day.  Captures
of one day are never further apart than the allowed pause, so these two tell
all pauses, and a capture that arrives late only has to update its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlake.session import prepare
from holdlake.sinks.tables import read_or_empty
from holdlake.streaming.common import BATCH, write_batch

PAUSE = "24 hours"
KEYS = ["account_id", "day"]
_SCHEMA = f"account_id long, day date, first_at timestamp, last_at timestamp, {BATCH} long"


def capture_days(snapshots: DataFrame) -> DataFrame:
    """First and last capture of each account and UTC day."""
    at = F.col("ingested_timestamp")
    return snapshots.where(at.isNotNull()).groupBy("account_id", F.to_date(at).alias("day")).agg(F.min(at).alias("first_at"), F.max(at).alias("last_at"))


def start_overdue_captures(snapshots: DataFrame, output: str, checkpoint: str):
    """Process what is available, then stop; a replayed micro-batch replaces its own rows."""
    prepare(snapshots.sparkSession)
    q = (
        capture_days(snapshots)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_overdue_captures(spark: SparkSession, output: str) -> DataFrame:
    """Alerts as of the last micro-batch, those of accounts that are still silent among them.

    The latest capture of all accounts is the stream's time.  ``resumed_at`` is
    NULL while an account is silent.
    """
    # A day only ever widens, so its widest update is the latest one.
    updates = read_or_empty(spark, output, _SCHEMA)
    days = updates.groupBy(*KEYS).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    now = days.agg(F.max("last_at").alias("now")).first()["now"]
    following = F.lead("first_at").over(Window.partitionBy("account_id").orderBy("day"))
    pauses = days.select(
        "account_id",
        F.col("last_at").alias("last_capture_at"),
        (F.col("last_at") + F.expr(f"INTERVAL {PAUSE}")).alias("overdue_at"),
        following.alias("resumed_at"),
    )
    return pauses.where(F.coalesce("resumed_at", F.lit(now).cast("timestamp")) > F.col("overdue_at"))
