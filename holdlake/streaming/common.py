"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlake.sources.bronze import path_below

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write one micro-batch under ``batch_id=<n>``, replacing a replay of the same batch."""
    out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *partition_cols)
        .format(fmt)
        .save(path)
    )


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """From an update log, the row of the latest micro-batch for each key.

    Update-mode streaming aggregations emit a key's whole new value whenever
    it changes, so the latest emission is the final one.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH)


def table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream; a micro-batch takes all that have arrived."""
    return spark.readStream.schema(schema).parquet(path)


def bronze_file_stream(spark: SparkSession, bronze_root: str, dataset: str = "positions", max_files_per_trigger: int = 100) -> DataFrame:
    """Text files landed per account as a stream of (file_path, line)."""
    return (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .text(f"{bronze_root.rstrip('/')}/{dataset}")
        .select(path_below(spark, bronze_root).alias("file_path"), F.col("value").alias("line"))
    )
