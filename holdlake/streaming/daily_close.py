"""Daily open and close maintained while snapshots stream in.

A stateful aggregation keyed by (account, ticker, day) keeps the first and
last non-NULL price in snapshot order as mergeable struct min/max.  No
watermark is set: a capture that lands days late must still update its
day, so state is retained for every key.  Use the RocksDB state store
provider for large key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.functions.ordering import first_non_null, last_non_null
from holdlake.session import prepare
from holdlake.streaming.common import latest_per_key, write_batch

KEYS = ["account_id", "ticker", "ingested_date"]


def daily_close_updates(snapshots: DataFrame) -> DataFrame:
    ts = F.col("ingested_timestamp")
    price = F.col("current_price")
    return (
        snapshots.where(F.col("ticker").isNotNull())
        .groupBy(*KEYS)
        .agg(
            first_non_null(price, ts).alias("open_price"),
            last_non_null(price, ts).alias("close_price"),
            F.count(F.lit(1)).alias("snapshots"),
        )
    )


def start_daily_close(snapshots: DataFrame, output: str, checkpoint: str):
    """Run the stream over what is available; updates land in ``output`` per micro-batch."""
    prepare(snapshots.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    q = (
        daily_close_updates(snapshots)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_daily_close(spark: SparkSession, output: str) -> DataFrame:
    """The current daily open/close table from the update log."""
    return latest_per_key(spark.read.parquet(output), KEYS).select(*KEYS, "open_price", "close_price", "snapshots")
