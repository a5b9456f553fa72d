"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlake.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared folder and continue from the written table.

    This cuts the lineage, so a lost executor never repeats the work before it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` is much the faster function and does the same where a text has
    no other letters than ASCII ones.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def group_key(column: Column) -> Column:
    """A string that is never null and keeps the order of the values, null first."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def sorted_runs(rows: DataFrame, group: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows sorted in ranges, and for each group in each range where it starts.

    One group may fill many ranges; only their row counts are summed up.
    ``group`` must hold no nulls, and ``order`` should tell all rows apart.
    """
    # Sampling the ranges reads the rows once more, so what is costly to compute is written first.
    rows = materialize(rows, "unsorted")
    laid = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    laid = materialize(laid.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "sorted")
    runs = laid.groupBy(group, "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return laid, runs.select(group, "range", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("group_rows"))


def with_places(laid: DataFrame, runs: DataFrame, group: str) -> DataFrame:
    """Adds ``place``, the position from 0 in the row's group, and all that ``runs`` has about it."""
    return laid.join(runs, [group, "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``place``, the position from 0 in the row's group in the given order, and ``group_rows``, its size."""
    return with_places(*sorted_runs(rows, group, order), group)


def map_batches(df: DataFrame, schema: str, start: Callable[[], Callable[[dict[str, list]], dict[str, list]]]) -> DataFrame:
    """Run a Python function over column lists, one Arrow batch at a time.

    ``start`` is called once in each task and returns the function; what it
    builds (an automaton, a tokenizer) then serves all batches of the task.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = None
        for batch in batches:
            function = function or start()
            yield pa.RecordBatch.from_pydict(function(batch.to_pydict()), schema=arrow)

    return df.mapInArrow(run, schema)


def filter_batches(df: DataFrame, column: str, start: Callable[[], Callable[[list], list[bool]]]) -> DataFrame:
    """Keep the rows for which a Python function of one column says so; no row moves to another task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = None
        for batch in batches:
            keep = keep or start()
            yield batch.filter(pa.array(keep(batch.column(column).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
