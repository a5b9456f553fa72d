"""Instruments that many accounts hold jointly."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_ACCOUNTS = 3
MIN_PERCENT = 5
_SCHEMA = "tickers array<string>, accounts long, share double, lift double"


def last_holdings(fact: DataFrame) -> DataFrame:
    """Per account, the tickers held on its last day in the daily fact; accounts that hold none are left out."""
    last = fact.groupBy("account_id").agg(F.max("ingested_date").alias("ingested_date"))
    held = fact.where("quantity > 0").join(last, ["account_id", "ingested_date"], "left_semi")
    return held.groupBy("account_id").agg(F.collect_set("ticker").alias("tickers"))


def tickers_held_together(holdings: DataFrame, min_accounts: int = MIN_ACCOUNTS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Every set of two or more tickers that enough accounts hold in full.

    ``lift`` compares its share of accounts with the share expected if each
    ticker were held independently.  ``holdings`` is read several times, so
    pass a stored table.  The number of sets grows with what accounts have in
    common, not with their number.
    """
    n = holdings.count()
    least = max(min_accounts, -(-n * min_percent // 100))
    if n < least:
        return holdings.sparkSession.createDataFrame([], _SCHEMA)
    # Half an account less keeps rounding from raising the least number by one.
    found = FPGrowth(itemsCol="tickers", minSupport=(least - 0.5) / n).fit(holdings).freqItemsets
    sets = found.select(F.array_sort("items").alias("tickers"), F.col("freq").alias("accounts"))
    single = sets.where(F.size("tickers") == 1).select(F.col("tickers")[0].alias("ticker"), (F.col("accounts") / n).alias("alone"))
    together = sets.where(F.size("tickers") > 1)
    chance = (
        together.select("tickers", "accounts", F.explode("tickers").alias("ticker"))
        .join(single, "ticker")
        .groupBy("tickers", "accounts")
        .agg(F.product("alone").alias("chance"))
    )
    share = F.col("accounts") / n
    return chance.select("tickers", "accounts", share.alias("share"), (share / F.col("chance")).alias("lift"))
