"""Account-level daily views over the fact: value, sectors, currencies, concentration.

Value, cost and profit are in the account's currency, so they are summed
across tickers of one account; prices are never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.operators.daily import FACT_POSITIONS_SQL
from holdlake.operators.dimensions import DIM_ASSET_SQL, UNKNOWN

ACCOUNT_DAY = ("account_id", "ingested_date")


def portfolio_value_daily(fact: DataFrame) -> DataFrame:
    """Per account and day: positions, total value, cost, profit and profit ratio."""
    out = fact.groupBy(*ACCOUNT_DAY).agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("current_value").alias("total_value"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("unrealized_profit_loss").alias("unrealized_profit_loss"),
    )
    return out.withColumn("profit_pct", F.try_divide("unrealized_profit_loss", "total_cost"))


def _share_of_day(grouped: DataFrame, value: str) -> F.Column:
    """``value`` over the account's day total of ``value`` (NULL for a NULL or zero total)."""
    total = F.sum(value).over(Window.partitionBy(*ACCOUNT_DAY))
    return F.try_divide(F.col(value), total)


def sector_allocation_daily(fact: DataFrame, mapped: DataFrame) -> DataFrame:
    """Per account, day and sector: value held and its share of the day's total.

    ``mapped`` has one row per ticker of the mapping; other tickers count as
    'Unknown'.  The day total is summed from the sector rows (a window over
    the small per-account-day group), which equals the sum over all fact rows.
    """
    sectors = mapped.select("ticker", F.struct("sector").alias("_known"))
    sector = F.when(F.col("_known").isNull(), F.lit(UNKNOWN)).otherwise(F.col("_known.sector"))
    joined = fact.join(sectors, "ticker", "left").withColumn("sector", sector)
    grouped = joined.groupBy(*ACCOUNT_DAY, "sector").agg(F.sum("current_value").alias("current_value"))
    return grouped.withColumn("weight", _share_of_day(grouped, "current_value"))


def currency_exposure_daily(fact: DataFrame) -> DataFrame:
    """Per account, day and instrument currency: value, FX part of profit and value share."""
    grouped = fact.groupBy(*ACCOUNT_DAY, "asset_currency").agg(
        F.sum("current_value").alias("current_value"), F.sum("fx_impact").alias("fx_impact")
    )
    return grouped.withColumn("weight", _share_of_day(grouped, "current_value"))


def concentration_daily(fact: DataFrame) -> DataFrame:
    """Per account and day: largest position's share and the sum of squared shares (HHI)."""
    value = F.col("current_value")
    sums = fact.where(value > 0).groupBy(*ACCOUNT_DAY).agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(value).alias("total_value"),
        F.min(F.struct(F.negative(value).alias("v"), "ticker")).alias("_top"),
        F.sum(value * value).alias("_squares"),
    )
    total = F.col("total_value")
    return sums.select(
        *ACCOUNT_DAY,
        "positions",
        "total_value",
        F.col("_top.ticker").alias("top_ticker"),
        (F.negative("_top.v") / total).alias("top_share"),
        (F.col("_squares") / (total * total)).alias("hhi"),
    )


def holders_per_ticker(fact: DataFrame) -> DataFrame:
    """Per ticker and day: accounts holding a positive quantity and the total held."""
    held = F.col("quantity") > 0
    return fact.groupBy("ticker", "ingested_date").agg(
        F.count(F.when(held, F.lit(1))).alias("holders"),
        F.sum(F.when(held, F.col("quantity"))).alias("total_quantity"),
    )


def unmapped_exposure_daily(fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Per day: fact rows, distinct tickers and value sitting in placeholder (unmapped) tickers."""
    flagged = fact.join(
        assets.select("ticker", F.col("symbol").isNull().alias("_unmapped")), "ticker", "left"
    )
    unmapped = F.coalesce(F.col("_unmapped"), F.lit(True))
    return flagged.groupBy("ingested_date").agg(
        F.count(F.when(unmapped, F.lit(1))).alias("unmapped_rows"),
        F.count_distinct(F.when(unmapped, F.col("ticker"))).alias("unmapped_tickers"),
        F.coalesce(F.sum(F.when(unmapped, F.col("current_value"))), F.lit(0.0)).alias("unmapped_value"),
        F.sum("current_value").alias("total_value"),
    )


def _with_fact(body: str) -> str:
    return f"WITH fact AS ({FACT_POSITIONS_SQL}) {body}"


def _with_fact_and_assets(body: str) -> str:
    return f"WITH fact AS ({FACT_POSITIONS_SQL}), dim AS ({DIM_ASSET_SQL}) {body}"


# DuckDB formulations used as independent checks.
PORTFOLIO_VALUE_DAILY_SQL = _with_fact("""
SELECT account_id, ingested_date, count(*) AS positions, sum(current_value) AS total_value,
  sum(total_cost) AS total_cost, sum(unrealized_profit_loss) AS unrealized_profit_loss,
  sum(unrealized_profit_loss) / nullif(sum(total_cost), 0) AS profit_pct
FROM fact GROUP BY account_id, ingested_date
""")

CURRENCY_EXPOSURE_DAILY_SQL = _with_fact("""
SELECT account_id, ingested_date, asset_currency, sum(current_value) AS current_value,
  sum(fx_impact) AS fx_impact,
  sum(current_value) / nullif(sum(sum(current_value)) OVER (PARTITION BY account_id, ingested_date), 0) AS weight
FROM fact GROUP BY account_id, ingested_date, asset_currency
""")

SECTOR_ALLOCATION_DAILY_SQL = _with_fact_and_assets("""
SELECT f.account_id, f.ingested_date, d.sector, sum(f.current_value) AS current_value,
  sum(f.current_value) / nullif(sum(sum(f.current_value)) OVER (PARTITION BY f.account_id, f.ingested_date), 0) AS weight
FROM fact f LEFT JOIN dim d ON f.ticker = d.ticker
GROUP BY f.account_id, f.ingested_date, d.sector
""")

CONCENTRATION_DAILY_SQL = _with_fact("""
SELECT * FROM (WITH h AS (SELECT * FROM fact WHERE current_value > 0),
t AS (SELECT account_id, ingested_date, sum(current_value) AS tv, count(*) AS n FROM h GROUP BY ALL)
SELECT h.account_id, h.ingested_date, any_value(t.n) AS positions, any_value(t.tv) AS total_value,
  first(h.ticker ORDER BY h.current_value / t.tv DESC, h.ticker) AS top_ticker,
  max(h.current_value / t.tv) AS top_share,
  sum((h.current_value / t.tv) * (h.current_value / t.tv)) AS hhi
FROM h JOIN t ON h.account_id = t.account_id AND h.ingested_date = t.ingested_date
GROUP BY h.account_id, h.ingested_date)
""")

HOLDERS_PER_TICKER_SQL = _with_fact("""
SELECT ticker, ingested_date, count(*) FILTER (WHERE quantity > 0) AS holders,
  sum(quantity) FILTER (WHERE quantity > 0) AS total_quantity
FROM fact GROUP BY ticker, ingested_date
""")

UNMAPPED_EXPOSURE_DAILY_SQL = _with_fact_and_assets("""
SELECT f.ingested_date,
  count(*) FILTER (WHERE d.symbol IS NULL) AS unmapped_rows,
  count(DISTINCT f.ticker) FILTER (WHERE d.symbol IS NULL) AS unmapped_tickers,
  coalesce(sum(f.current_value) FILTER (WHERE d.symbol IS NULL), 0) AS unmapped_value,
  sum(f.current_value) AS total_value
FROM fact f LEFT JOIN dim d ON f.ticker = d.ticker
GROUP BY f.ingested_date
""")
