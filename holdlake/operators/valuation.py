"""Holdings of all accounts valued in one currency, at rates read from the snapshots.

A snapshot states a position's value in the account's currency and its price in
the instrument's, so every position quotes an exchange rate.  A day's rate is the
median quote, and days without any use the latest rate before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.ordering import last_non_null

# Quotes are first counted in steps of a thousandth of a percent.
STEPS = 100_000


def quoted_rates(silver: DataFrame, currency: str) -> DataFrame:
    """``ingested_date``, ``currency`` and ``rate``: what one unit of each currency was worth in ``currency``.

    The rate is the lower median of all quotes of the day.  Counts by narrow
    steps tell in which step the median lies, and only the quotes in there are
    put in order, so no day's quotes meet in one task.
    """
    day = ["ingested_date", "currency"]
    positive = (F.col("quantity") > 0) & (F.col("current_price") > 0) & (F.col("current_value") > 0)
    quotes = (
        silver.where((F.col("account_currency") == currency) & F.col("asset_currency").isNotNull() & positive)
        .select("ingested_date", F.col("asset_currency").alias("currency"), F.try_divide("current_value", F.col("quantity") * F.col("current_price")).alias("rate"))
        .where((F.col("rate") > 0) & (F.col("rate") < float("inf")))
        .withColumn("step", F.floor(F.ln("rate") * STEPS))
    )

    def up_to(counted: DataFrame, order: str) -> DataFrame:
        return counted.withColumn("before", F.sum("n").over(Window.partitionBy(*day).orderBy(order)) - F.col("n"))

    steps = up_to(quotes.groupBy(*day, "step").agg(F.count("*").alias("n")), "step")
    steps = steps.withColumn("rank", F.ceil(F.sum("n").over(Window.partitionBy(*day)) / 2) - F.col("before"))
    middle = steps.where(F.col("rank").between(F.lit(1), F.col("n"))).select(*day, "step", "rank")
    near = quotes.join(middle, [*day, "step"]).groupBy(*day, "rank", "rate").agg(F.count("*").alias("n"))
    return up_to(near, "rate").where((F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("n"))).select(*day, "rate")


def value_in_one_currency_daily(silver: DataFrame, currency: str = "EUR") -> DataFrame:
    """Per account and day: ``holdings``, their value in ``currency``, and how many are ``left_out``.

    A holding without a value, a currency or any rate so far is left out of the
    sum, which is null if none is left.
    """
    ts = F.col("ingested_timestamp")
    closed = [last_non_null(F.col(name), ts).alias(alias) for name, alias in (("current_value", "value"), ("account_currency", "currency"))]
    holdings = silver.where(F.col("ticker").isNotNull()).groupBy("account_id", "ticker", "ingested_date").agg(*closed)
    # One row for each currency and day.
    wanted = holdings.where(F.col("currency").isNotNull()).select("ingested_date", "currency").distinct()
    so_far = Window.partitionBy("currency").orderBy("ingested_date")
    rates = quoted_rates(silver, currency).join(wanted, ["ingested_date", "currency"], "full")
    rates = rates.withColumn("rate", F.last("rate", ignorenulls=True).over(so_far))
    worth = F.col("value") * F.when(F.col("currency") == currency, 1.0).otherwise(F.col("rate"))
    return (
        holdings.join(rates, ["ingested_date", "currency"], "left")
        .groupBy("account_id", "ingested_date")
        .agg(F.count("*").alias("holdings"), F.sum(worth).alias(f"value_{currency.lower()}"), F.count_if(worth.isNull()).alias("left_out"))
    )


# DuckDB formulation that sorts all quotes of a day.
VALUE_IN_ONE_CURRENCY_DAILY_SQL = """
WITH q AS (
  SELECT ingested_date AS day, asset_currency AS currency, current_value / (quantity * current_price) AS rate FROM positions
  WHERE account_currency = 'EUR' AND asset_currency IS NOT NULL AND quantity > 0 AND current_price > 0 AND current_value > 0
),
r AS (
  SELECT day, currency, rate FROM q
  QUALIFY row_number() OVER (PARTITION BY day, currency ORDER BY rate) = (count(*) OVER (PARTITION BY day, currency) + 1) // 2
),
h AS (
  SELECT DISTINCT account_id, ticker, ingested_date,
    last_value(current_value IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, current_value ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS value,
    last_value(account_currency IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, account_currency ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS currency
  FROM positions WHERE ticker IS NOT NULL
),
v AS (
  SELECT h.account_id, h.ingested_date, h.value * CASE WHEN h.currency = 'EUR' THEN 1 ELSE r.rate END AS worth
  FROM h ASOF LEFT JOIN r ON h.currency = r.currency AND h.ingested_date >= r.day
)
SELECT account_id, ingested_date, count(*) AS holdings, sum(worth) AS value_eur, count(*) - count(worth) AS left_out
FROM v GROUP BY account_id, ingested_date
"""
