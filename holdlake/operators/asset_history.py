"""Asset attributes as they were known on each day.

Each mapping version holds from the day it was published until a later one
replaces it.  A ticker's history has one row per unbroken range of days with
equal attributes, so it grows with the changes and not with the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.operators.daily import FACT_POSITIONS_SQL
from holdlake.operators.dimensions import ASSET_ROWS_SQL, UNKNOWN
from holdlake.sources.mapping import asset_rows

ATTRIBUTES = ("symbol", "name", "sector", "industry", "asset_type", "is_etf")
OPEN_END = "9999-12-31"


def valid_versions(mapping: DataFrame) -> DataFrame:
    """Days on which each mapping version held: ``version``, ``valid_from``, ``valid_to`` and ``place``, its number in time.

    Of several versions published on one UTC day only the last one counts.
    """
    last = mapping.groupBy(F.to_date("published_at").alias("valid_from")).agg(F.max(F.struct("published_at", "version"))["version"].alias("version"))
    # One row per published mapping, so a global window is tiny.
    in_time = Window.orderBy("valid_from")
    until = F.date_sub(F.lead("valid_from").over(in_time), 1)
    return last.select("version", "valid_from", F.coalesce(until, F.lit(OPEN_END).cast("date")).alias("valid_to"), F.row_number().over(in_time).alias("place"))


def asset_history(mapping: DataFrame, ticker_field: str = "broker_ticker") -> DataFrame:
    """``ticker``, ``valid_from``, ``valid_to`` and its attributes on these days.

    A ticker that several symbols of a version claim is treated as unmapped
    while that version holds.
    """
    rows = asset_rows(mapping, ticker_field).where(F.col("ticker").isNotNull())
    claims = F.count("*").over(Window.partitionBy("version", "ticker"))
    rows = rows.withColumn("claims", claims).where("claims = 1").join(valid_versions(mapping), "version")
    before, attributes = Window.partitionBy("ticker").orderBy("place"), F.struct(*ATTRIBUTES)
    goes_on = (F.lag("place").over(before) == F.col("place") - 1) & F.lag(attributes).over(before).eqNullSafe(attributes)
    rows = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("range", F.sum("starts").over(before))
    return rows.groupBy("ticker", "range", *ATTRIBUTES).agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")).drop("range")


def _version_on(days: DataFrame, versions: DataFrame) -> DataFrame:
    """The mapping version valid on each of the ``days``, null before the first one."""
    both = versions.select(F.col("valid_from").alias("day"), "version").unionByName(days.select(F.col("ingested_date").alias("day")), allowMissingColumns=True)
    # One row for each day and each version; a version comes before the day it was published on.
    so_far = Window.orderBy("day", F.isnull("version")).rowsBetween(Window.unboundedPreceding, 0)
    dated = both.select(F.col("day").alias("ingested_date"), F.isnull("version").alias("asked"), F.last("version", ignorenulls=True).over(so_far).alias("mapping_version"))
    return dated.where("asked").drop("asked")


def asset_attributes_at_date(fact: DataFrame, mapping: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact row with the attributes its ticker had on that day, or placeholders where it had none."""
    dated = fact.select("account_id", "ticker", "ingested_date", "current_value").join(
        _version_on(fact.select("ingested_date").distinct(), valid_versions(mapping)), "ingested_date"
    )
    held = (F.col("f.ticker") == F.col("h.ticker")) & F.col("f.ingested_date").between(F.col("h.valid_from"), F.col("h.valid_to"))
    known = lambda name, otherwise: F.when(F.col("h.ticker").isNotNull(), F.col(f"h.{name}")).otherwise(F.lit(otherwise)).alias(name)
    return dated.alias("f").join(history.alias("h"), held, "left").select(
        "f.*", "h.symbol", "h.name", *(known(name, UNKNOWN) for name in ("sector", "industry", "asset_type")), known("is_etf", False)
    )


# DuckDB formulation that looks up the version of every day, without a history.
ASSET_ATTRIBUTES_AT_DATE_SQL = f"""
WITH f AS ({FACT_POSITIONS_SQL}),
a AS (SELECT * FROM ({ASSET_ROWS_SQL}) WHERE ticker IS NOT NULL),
ok AS (SELECT * FROM a SEMI JOIN (SELECT version, ticker FROM a GROUP BY version, ticker HAVING count(*) = 1) USING (version, ticker)),
v AS (
  SELECT day, arg_max(version, (published_at, version)) AS version
  FROM (SELECT DISTINCT ingested_date AS day FROM positions) LEFT JOIN asset_mapping ON CAST(published_at AS DATE) <= day
  GROUP BY day
)
SELECT f.account_id, f.ticker, f.ingested_date, f.current_value, v.version AS mapping_version, ok.symbol, ok.name,
  CASE WHEN ok.ticker IS NULL THEN 'Unknown' ELSE ok.sector END AS sector,
  CASE WHEN ok.ticker IS NULL THEN 'Unknown' ELSE ok.industry END AS industry,
  CASE WHEN ok.ticker IS NULL THEN 'Unknown' ELSE ok.asset_type END AS asset_type,
  coalesce(ok.is_etf, false) AS is_etf
FROM f JOIN v ON v.day = f.ingested_date LEFT JOIN ok ON ok.version = v.version AND ok.ticker = f.ticker
"""
