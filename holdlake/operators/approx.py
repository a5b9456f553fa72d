"""Approximate aggregates for dashboards over many accounts.

Sketches keep per-group state small and mergeable: HyperLogLog for distinct
accounts, and Spark's quantile summaries for percentiles.  Both are combined
map-side, so a hot ticker never gathers its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HLL precision: 2**14 registers, about 0.8 % relative standard error; small
# counts stay in the sketch's exact list/set mode.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most 1/ACCURACY of the group size.
ACCURACY = 10000
TOP_K = 20


def approx_holders_per_ticker(silver: DataFrame) -> DataFrame:
    """Per ticker and day: estimated distinct accounts and exact row count."""
    return (
        silver.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "ingested_date")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("account_id", HLL_LG_K)).alias("approx_accounts"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def approx_return_quantiles(prices: DataFrame) -> DataFrame:
    """Per day: 5th, 50th and 95th percentile of instrument daily returns (actual values)."""
    returns = prices.where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], ACCURACY)
    return returns.groupBy("ingested_date").agg(F.count(F.lit(1)).alias("tickers"), q.alias("q")).select(
        "ingested_date", "tickers", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def approx_top_held_tickers(silver: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` tickers with the most snapshot rows.

    Per-ticker counts are combined map-side and the number of tickers is
    bounded by the instrument universe, so the counts are exact at no extra
    cost; only the top ``k`` reach the driver-side ordering.
    """
    counts = silver.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("approx_rows"))
    top = counts.orderBy(F.desc("approx_rows"), "ticker").limit(k)
    # A global window over at most ``k`` rows.
    rank = F.row_number().over(Window.orderBy(F.desc("approx_rows"), "ticker"))
    return top.select(rank.cast("int").alias("rank"), "ticker", "approx_rows")


def implied_fx_rates(silver: DataFrame) -> DataFrame:
    """Median account-currency value of one unit of price, per currency pair and day."""
    ok = (
        F.col("asset_currency").isNotNull()
        & F.col("account_currency").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("current_price") > 0)
        & (F.col("current_value") > 0)
    )
    ratio = F.col("current_value") / (F.col("quantity") * F.col("current_price"))
    return (
        silver.where(ok)
        .groupBy("asset_currency", "account_currency", "ingested_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx(ratio, 0.5, ACCURACY).alias("implied_rate"))
    )
