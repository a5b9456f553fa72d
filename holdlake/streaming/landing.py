"""Landing fetched payloads as they arrive.

Each micro-batch is landed like a batch landing.  That leaves out records and
dead letters which are already there, so a micro-batch that Spark replays after
a failure adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdlake.plans.jobs import land_bronze
from holdlake.session import prepare
from holdlake.sinks.tables import Lakehouse


def start_landing(payloads: DataFrame, lake: Lakehouse, checkpoint: str):
    """Land what is available, batch by batch, then stop."""
    spark = prepare(payloads.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            land_bronze(spark, lake, batch)
        finally:
            batch.unpersist()

    q = payloads.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
