"""Parquet table writers that are safe to rerun.

A partitioned table is rewritten only in the partitions present in the
output (dynamic partition overwrite), so reruns replace rather than
duplicate, and other days stay untouched.  Tables are written by path and
then registered, because ``saveAsTable``/``insertInto`` in overwrite mode can
drop partitions that are not in the output.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdlake.sources.tables import path_exists


@dataclass(frozen=True)
class Lakehouse:
    """Folder layout and catalog names of one warehouse.

    ``root`` must be visible to every executor.  ``database`` is the catalog
    database tables are registered in; by default the lake has one of its own,
    named after its folder, so no other table can bear the same name.
    """

    root: str
    database: str | None = None

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def name(self, table: str) -> str:
        own = "lake_" + hashlib.sha256(self.root.rstrip("/").encode()).hexdigest()[:16]
        return f"{self.database or own}.{table}"

    @property
    def silver(self) -> str:
        return self.path("silver_positions")

    @property
    def fact(self) -> str:
        return self.path("fact_positions")

    @property
    def dim_asset(self) -> str:
        return self.path("dim_asset")

    @property
    def dim_date(self) -> str:
        return self.path("dim_date")

    @property
    def marks(self) -> str:
        return self.path("job_marks")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def loaded_contents(self) -> str:
        return self.path("loaded_contents")

    @property
    def dead_letters(self) -> str:
        return self.path("dead_letters")

    @property
    def fact_tickers(self) -> str:
        return self.path("fact_tickers")

    @property
    def rejected_assets(self) -> str:
        return self.path("rejected_assets")

    @property
    def bronze(self) -> str:
        return self.path("bronze")


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str = "ingested_date", order: tuple[str, ...] = ()
) -> None:
    """Replace only the partitions present in ``df``; files are sorted by ``order``.

    The rebalance hint lets AQE split a large day over several tasks and
    merge small ones, instead of forcing each day into a single writer.  The
    sort comes after it, as rows lose their order when they are dealt out.
    """
    dealt = df.hint("rebalance", partition_col)
    (
        (dealt.sortWithinPartitions(partition_col, *order) if order else dealt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def overwrite_with_nothing(spark: SparkSession, path: str, days: list[dt.date], schema: StructType, partition_col: str = "ingested_date") -> None:
    """Rewrite the partitions of rebuilt days that have no rows any more.

    Dynamic overwrite replaces only the partitions it has rows for, so these
    days would keep what an earlier run wrote.  Days without a partition are
    left alone.
    """
    empty = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != partition_col]))
    for day in days:
        partition = f"{path}/{partition_col}={day}"
        if path_exists(spark, partition):
            empty.coalesce(1).write.mode("overwrite").parquet(partition)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table in full."""
    df.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Append rows (logs and append-only tables)."""
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` if it does not exist yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    partitioned: bool = False,
    days: list[dt.date] | None = None,
    within: dict[str, int] | None = None,
) -> None:
    """Make the table folder known to the catalog under ``name``.

    An existing entry is kept, and never dropped: if it belongs to another
    folder, an error is raised.  Of a partitioned table only the partitions of
    ``days`` are added, or all that are found when ``days`` is not given.
    ``within`` names the values of further partition columns below the day.
    """
    database, _, _ = name.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    new = not spark.catalog.tableExists(name)
    if new:
        spark.catalog.createTable(name, path=path, source="parquet")
    else:
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        location = described["data_type"] if described else ""
        plain = lambda x: re.sub("^file:/*", "/", x).rstrip("/")
        if plain(location) != plain(path):
            raise ValueError(f"{name} already names the table in {location or 'another place'}, not {path}")
    if partitioned and (new or days is None):
        spark.catalog.recoverPartitions(name)
    elif partitioned:
        below = "".join(f"/{column}={value}" for column, value in (within or {}).items())
        also = "".join(f", {column} = {value}" for column, value in (within or {}).items())
        written = [day for day in days if path_exists(spark, f"{path}/ingested_date={day}{below}")]
        if written:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"PARTITION (ingested_date = DATE'{day}'{also})" for day in written))
    spark.catalog.refreshTable(name)
