"""Refreshing silver and gold as bronze files arrive.

Each micro-batch of landed lines is conformed and written to silver under
(ingested_date, batch_id) partitions, so a replayed batch replaces its own
rows and earlier batches of the same day stay.  Then every touched day, and
the day after it, is recomputed in gold from all of its silver rows.  The
gold fact uses the ``calendar`` gap policy: a previous close counts only
from exactly one day earlier, so recomputing a day never depends on how
files were split into batches, and a late file for an old day also
refreshes the next day's change and return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.functions.parsing import is_json_object
from holdlake.operators.daily import fact_positions
from holdlake.plans.jobs import write_dimensions
from holdlake.session import prepare
from holdlake.sinks.tables import Lakehouse, overwrite_partitions, register_table
from holdlake.sources.bronze import conform_columns, parsed_positions, position_lines
from holdlake.streaming.common import BATCH

GAP_POLICY = "calendar"


def _silver_batch(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    dated = position_lines(lines)
    silver = parsed_positions(dated).select(
        *conform_columns(F.col("j"), F.col("account_id"), F.col("folder_date"))
    )
    bad = dated.where(~is_json_object(F.col("line"))).select(
        *[c for c in ("line_id",) if c in dated.columns], "file_path", "line", F.lit("not_json").alias("reason")
    )
    return silver, bad


def refresh_days(spark: SparkSession, lake: Lakehouse, mapping: DataFrame, touched: list[dt.date]) -> None:
    """Recompute gold for the touched days and the day after each, from silver."""
    one = dt.timedelta(days=1)
    targets = sorted(set(touched) | {d + one for d in touched})
    needed = sorted(set(targets) | {d - one for d in targets})
    silver = spark.read.parquet(lake.silver).drop(BATCH)
    rows = silver.where(F.col("ingested_date").isin(needed))
    fact = fact_positions(rows, gap_policy=GAP_POLICY).where(F.col("ingested_date").isin(targets))
    run_rows = rows.where(F.col("ingested_date").isin(targets))
    write_dimensions(spark, lake, run_rows, mapping, min(targets), max(targets))
    overwrite_partitions(fact, lake.fact)
    register_table(spark, lake.name("fact_positions"), lake.fact, partitioned=True, days=targets)


def start_refresh(lines: DataFrame, lake: Lakehouse, mapping: DataFrame, checkpoint: str):
    """Process the available bronze files, batch by batch, then stop."""
    spark = lines.sparkSession
    prepare(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            silver, bad = _silver_batch(batch)
            tagged = silver.withColumn(BATCH, F.lit(batch_id).cast("long"))
            (
                tagged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ingested_date", BATCH)
                .parquet(lake.silver)
            )
            (
                bad.withColumn(BATCH, F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .parquet(lake.quarantine)
            )
            # Only the batch's distinct landing days reach the driver.
            touched = [r["ingested_date"] for r in silver.select("ingested_date").distinct().collect()]
            if touched:
                register_table(spark, lake.name("silver_positions"), lake.silver, partitioned=True, days=touched, within={BATCH: batch_id})
                refresh_days(spark, lake, mapping, touched)
        finally:
            batch.unpersist()

    q = (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
