"""The asset mapping document: versions of symbol -> instrument attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_version(mapping: DataFrame) -> DataFrame:
    """The mapping row with the greatest version (joined to a one-row aggregate)."""
    top = mapping.agg(F.max("version").alias("version"))
    return mapping.join(top, "version")


def asset_rows(mapping: DataFrame, ticker_field: str = "broker_ticker") -> DataFrame:
    """One row per (version, symbol): the map key is the symbol, ``ticker_field`` the ticker."""
    entries = mapping.select("version", F.explode("assets").alias("symbol", "e"))
    return entries.select(
        "version",
        "symbol",
        F.col("e").getField(ticker_field).alias("ticker"),
        F.col("e.name").alias("name"),
        F.col("e.sector").alias("sector"),
        F.col("e.industry").alias("industry"),
        F.col("e.asset_type").alias("asset_type"),
        F.col("e.asset_type").eqNullSafe(F.lit("etf")).alias("is_etf"),
    )


MAPPING_DOCUMENT_SCHEMA = (
    "assets map<string, struct<{ticker} string, name string, sector string, industry string, asset_type string>>"
)


def read_mapping_document(
    spark: SparkSession, path: str, version: int, published_at=None, ticker_field: str = "broker_ticker"
) -> DataFrame:
    """Read one multi-line JSON mapping document (``{"assets": {symbol: {...}}}``) as a version row.

    The explicit map schema avoids inference; the result has the columns of a
    mapping table, so every mapping operator accepts it.
    """
    doc = spark.read.schema(MAPPING_DOCUMENT_SCHEMA.format(ticker=ticker_field)).json(path, multiLine=True)
    return doc.select(
        F.lit(version).cast("long").alias("version"),
        F.lit(published_at).cast("timestamp").alias("published_at"),
        "assets",
    )
