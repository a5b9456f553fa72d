"""Asset and calendar dimensions and mapping diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdlake.functions.calendar import calendar_attributes, date_spine
from holdlake.schemas import DIM_ASSET_COLUMNS, DIM_DATE_COLUMNS, MAPPING_ENTRY_FIELDS
from holdlake.sources.mapping import asset_rows, latest_version

UNKNOWN = "Unknown"


def mapped_assets(mapping: DataFrame, ticker_field: str = "broker_ticker") -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of the latest mapping version.

    Entries without a ticker are dropped.  A ticker claimed by two or more
    symbols would duplicate joined facts, so all its entries are rejected and
    the ticker is treated as unmapped.
    """
    rows = asset_rows(latest_version(mapping), ticker_field).where(F.col("ticker").isNotNull())
    claims = Window.partitionBy("ticker")
    counted = rows.withColumn("_claims", F.count(F.lit(1)).over(claims))
    accepted = counted.where(F.col("_claims") == 1).select(*DIM_ASSET_COLUMNS)
    rejected = (
        counted.where(F.col("_claims") > 1)
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list("symbol")).alias("symbols"))
    )
    return accepted, rejected


def placeholder_assets(tickers: DataFrame, accepted: DataFrame) -> DataFrame:
    """One 'Unknown' row for each traded ticker the accepted mapping lacks (exact match)."""
    missing = tickers.select("ticker").where(F.col("ticker").isNotNull()).distinct().join(
        accepted.select("ticker"), "ticker", "left_anti"
    )
    return missing.select(
        "ticker",
        F.lit(None).cast("string").alias("symbol"),
        F.lit(None).cast("string").alias("name"),
        F.lit(UNKNOWN).alias("sector"),
        F.lit(UNKNOWN).alias("industry"),
        F.lit(UNKNOWN).alias("asset_type"),
        F.lit(False).alias("is_etf"),
    )


def dim_asset(mapping: DataFrame, traded_tickers: DataFrame, ticker_field: str = "broker_ticker") -> DataFrame:
    """The asset dimension: accepted mapping rows plus placeholders, one row per ticker."""
    accepted, _ = mapped_assets(mapping, ticker_field)
    return accepted.unionByName(placeholder_assets(traded_tickers.select("ticker"), accepted))


def unmapped_tickers(silver: DataFrame, mapping: DataFrame, ticker_field: str = "broker_ticker") -> DataFrame:
    """Traded tickers absent from the latest mapping, with row and account counts."""
    mapped = asset_rows(latest_version(mapping), ticker_field).where(F.col("ticker").isNotNull())
    traded = (
        silver.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts"))
    )
    return traded.join(mapped.select("ticker").distinct(), "ticker", "left_anti")


def mapping_conflicts(mapping: DataFrame, ticker_field: str = "broker_ticker") -> DataFrame:
    """Tickers claimed by more than one symbol within a mapping version."""
    rows = asset_rows(mapping, ticker_field).where(F.col("ticker").isNotNull())
    return (
        rows.groupBy("version", F.col("ticker").alias("broker_ticker"))
        .agg(F.sort_array(F.collect_list("symbol")).alias("symbols"), F.count(F.lit(1)).cast("int").alias("entries"))
        .where(F.col("entries") > 1)
    )


def mapping_changes(mapping: DataFrame) -> DataFrame:
    """Entries added, removed or changed by each version against the previous one present."""
    versions = mapping.select("version")
    order = Window.orderBy("version")
    # The version list is one row per published mapping, so a global window is tiny.
    pairs = versions.withColumn("previous_version", F.lag("version").over(order)).where(
        F.col("previous_version").isNotNull()
    )
    entries = mapping.select("version", F.explode("assets").alias("symbol", "e")).select(
        "version", "symbol", *[F.col("e").getField(f).alias(f) for f in MAPPING_ENTRY_FIELDS]
    )
    new = pairs.join(entries, "version")
    old = pairs.join(
        entries.withColumnRenamed("version", "previous_version"), "previous_version"
    )
    old = old.select("version", "symbol", *[F.col(f).alias("old_" + f) for f in MAPPING_ENTRY_FIELDS])
    both = new.select("version", "symbol", *MAPPING_ENTRY_FIELDS, F.lit(True).alias("_new")).join(
        old.withColumn("_old", F.lit(True)), ["version", "symbol"], "full_outer"
    )
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(f).eqNullSafe(F.col("old_" + f)), F.lit(f))
                for f in MAPPING_ENTRY_FIELDS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    empty = F.array().cast("array<string>")
    typed = both.select(
        "version",
        "symbol",
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
        .alias("change_type"),
        F.when(F.col("_old").isNull() | F.col("_new").isNull(), empty).otherwise(changed).alias("changed_fields"),
    )
    return typed.where((F.col("change_type") != "changed") | (F.size("changed_fields") > 0))


def calendar_rows(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar attributes for every day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(date_spine(F.lit(start), F.lit(end))).alias("d"))
    return days.select(*calendar_attributes(F.col("d")))


def calendar_rows_between(bounds: DataFrame) -> DataFrame:
    """Calendar attributes for every day between the ``lo`` and ``hi`` columns of ``bounds``."""
    days = bounds.select(F.explode(date_spine(F.col("lo"), F.col("hi"))).alias("d"))
    return days.select(*calendar_attributes(F.col("d")))


def merge_calendar(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored calendar rows unchanged plus new rows whose ``date_id`` is not stored."""
    missing = new_rows.join(stored.select("date_id"), "date_id", "left_anti")
    return stored.select(*DIM_DATE_COLUMNS).unionByName(missing.select(*DIM_DATE_COLUMNS))


def missing_calendar_rows(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Only the new rows that the stored calendar lacks (what a merge appends)."""
    return new_rows.join(stored.select("date_id"), "date_id", "left_anti").select(*DIM_DATE_COLUMNS)


# DuckDB formulations used as independent checks.
ASSET_ROWS_SQL = """
SELECT version, e.key AS symbol, e.value.broker_ticker AS ticker, e.value.name AS name,
  e.value.sector AS sector, e.value.industry AS industry, e.value.asset_type AS asset_type,
  coalesce(e.value.asset_type = 'etf', false) AS is_etf
FROM (SELECT version, unnest(map_entries(assets)) AS e FROM asset_mapping)
"""

MAPPING_CONFLICTS_SQL = f"""
SELECT version, ticker AS broker_ticker, list_sort(list(symbol)) AS symbols, count(*)::INTEGER AS entries
FROM ({ASSET_ROWS_SQL}) WHERE ticker IS NOT NULL
GROUP BY version, ticker HAVING count(*) > 1
"""

LATEST_ASSET_ROWS_SQL = f"""
SELECT * FROM ({ASSET_ROWS_SQL}) WHERE version = (SELECT max(version) FROM asset_mapping)
"""

UNMAPPED_TICKERS_SQL = f"""
SELECT ticker, count(*) AS rows, count(DISTINCT account_id) AS accounts
FROM positions
WHERE ticker IS NOT NULL
  AND ticker NOT IN (SELECT ticker FROM ({LATEST_ASSET_ROWS_SQL}) WHERE ticker IS NOT NULL)
GROUP BY ticker
"""

DIM_ASSET_SQL = f"""
WITH r AS (SELECT * FROM ({LATEST_ASSET_ROWS_SQL}) WHERE ticker IS NOT NULL),
ok AS (SELECT * FROM r WHERE ticker IN (SELECT ticker FROM r GROUP BY ticker HAVING count(*) = 1))
SELECT ticker, symbol, name, sector, industry, asset_type, is_etf FROM ok
UNION ALL
SELECT DISTINCT ticker, NULL, NULL, 'Unknown', 'Unknown', 'Unknown', false
FROM positions WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM ok)
"""


def _calendar_sql(days_sql: str) -> str:
    return f"""
WITH n AS ({days_sql}),
nr AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, d AS full_date, year(d)::INTEGER AS year,
    month(d)::INTEGER AS month, strftime(d, '%B') AS month_name, day(d)::INTEGER AS day,
    (isodow(d) - 1)::INTEGER AS day_of_week, strftime(d, '%A') AS day_name,
    quarter(d)::INTEGER AS quarter, isodow(d) >= 6 AS is_weekend
  FROM n
)
SELECT * FROM calendar_stored
UNION ALL
SELECT * FROM nr WHERE date_id NOT IN (SELECT date_id FROM calendar_stored)
"""


CALENDAR_MERGE_SQL = _calendar_sql(
    "SELECT (DATE '2024-12-25' + i::INTEGER) AS d FROM range(0, DATE '2025-03-10' - DATE '2024-12-25' + 1) t(i)"
)

DIM_DATE_SQL = _calendar_sql(
    "SELECT (b.lo + i::INTEGER) AS d FROM (SELECT min(ingested_date) lo, max(ingested_date) hi FROM positions) b,"
    " range(0, b.hi - b.lo + 1) t(i)"
)

MAPPING_CHANGES_SQL = """
WITH e AS (
  SELECT version, x.key AS symbol, x.value AS v FROM (SELECT version, unnest(map_entries(assets)) AS x FROM asset_mapping)
),
p AS (SELECT version, lag(version) OVER (ORDER BY version) AS prev FROM asset_mapping),
n AS (SELECT p.version, p.prev, e.symbol, e.v FROM p JOIN e ON e.version = p.version WHERE p.prev IS NOT NULL),
o AS (SELECT p.version, e.symbol, e.v FROM p JOIN e ON e.version = p.prev),
j AS (
  SELECT coalesce(n.version, o.version) AS version, coalesce(n.symbol, o.symbol) AS symbol, n.v AS nv, o.v AS ov
  FROM n FULL OUTER JOIN o ON n.version = o.version AND n.symbol = o.symbol
),
c AS (
  SELECT version, symbol,
    CASE WHEN ov IS NULL THEN 'added' WHEN nv IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN ov IS NULL OR nv IS NULL THEN []::VARCHAR[] ELSE list_filter([
      CASE WHEN nv.broker_ticker IS DISTINCT FROM ov.broker_ticker THEN 'broker_ticker' END,
      CASE WHEN nv.name IS DISTINCT FROM ov.name THEN 'name' END,
      CASE WHEN nv.sector IS DISTINCT FROM ov.sector THEN 'sector' END,
      CASE WHEN nv.industry IS DISTINCT FROM ov.industry THEN 'industry' END,
      CASE WHEN nv.asset_type IS DISTINCT FROM ov.asset_type THEN 'asset_type' END], lambda x: x IS NOT NULL) END AS changed_fields
  FROM j
)
SELECT * FROM c WHERE change_type <> 'changed' OR len(changed_fields) > 0
"""
