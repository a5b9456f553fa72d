"""What accounts earned and how their holdings moved: returns, inferred sales, profit parts, sector drift.

Order history is not captured, so sales are read from positions that shrank or
vanished between two captured days.  Value, cost and profit are in the
account's currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.operators.daily import FACT_POSITIONS_SQL
from holdlake.operators.portfolio import ACCOUNT_DAY, SECTOR_ALLOCATION_DAILY_SQL

PAIR = ("account_id", "ticker")


def _later_days(*keys: str):
    """Window over the rows of ``keys`` dated after the current one; its frame only grows, so it is one pass."""
    return Window.partitionBy(*keys).orderBy(F.desc(F.unix_date("ingested_date"))).rangeBetween(Window.unboundedPreceding, -1)


def _sold_out(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """A zero-quantity row on the first captured day that shows a ticker gone.

    A day with a row of unknown ticker can't show that, as the row might be the
    missing one.  Later days of the same gap are zero too and change nothing.
    """
    days = silver.groupBy(*ACCOUNT_DAY).agg(F.count("ticker").alias("named"), F.count("*").alias("rows"))
    shows_all = F.when((F.col("named") > 0) & (F.col("named") == F.col("rows")), F.col("ingested_date"))
    days = days.withColumn("_gone_on", F.min(shows_all).over(_later_days("account_id"))).select(*ACCOUNT_DAY, "_gone_on")
    following = F.lead("ingested_date").over(Window.partitionBy(*PAIR).orderBy("ingested_date"))
    held = fact.select(*PAIR, "ingested_date", following.alias("_next")).join(days, list(ACCOUNT_DAY))
    gone = F.col("_gone_on").isNotNull() & (F.col("_next").isNull() | (F.col("_gone_on") < F.col("_next")))
    return held.where(gone).select(*PAIR, F.col("_gone_on").alias("ingested_date"), F.lit(0.0).alias("quantity"))


def inferred_sales(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Per account, ticker and day: how much less is held than before, and what that part cost and was worth.

    Cost, proceeds and profit are the sold share of the previous day's
    measures.  Days whose quantity is unknown are skipped.
    """
    measures = ("total_cost", "current_value", "unrealized_profit_loss")
    known = fact.where(F.col("quantity").isNotNull()).select(*PAIR, "ingested_date", "quantity", *measures)
    steps = known.unionByName(_sold_out(silver, fact), allowMissingColumns=True)
    before = Window.partitionBy(*PAIR).orderBy("ingested_date")
    steps = steps.select("*", *(F.lag(c).over(before).alias(f"_{c}") for c in ("ingested_date", "quantity", *measures)))
    sold = F.col("_quantity") - F.col("quantity")
    share = sold / F.col("_quantity")
    return steps.where((F.col("_quantity") > 0) & (F.col("quantity") < F.col("_quantity"))).select(
        *PAIR,
        "ingested_date",
        F.col("_ingested_date").alias("previous_date"),
        sold.alias("sold_quantity"),
        (share * F.col("_total_cost")).alias("cost_sold"),
        (share * F.col("_current_value")).alias("proceeds"),
        (share * F.col("_unrealized_profit_loss")).alias("realized_profit"),
        (F.col("quantity") == 0).alias("closed"),
    )


def _whole_sum(column: str) -> Column:
    """The sum, or NULL if any value is missing."""
    return F.when(F.count(column) == F.count("*"), F.sum(column))


def portfolio_returns_daily(fact: DataFrame, sales: DataFrame) -> DataFrame:
    """Per account and day: totals, money put in or taken out, gain, and the money-weighted return.

    Money moved counts for half of the time between the two days.  Sold parts
    leave at their value, so their realised profit is added to the fall in cost.
    """
    totals = fact.groupBy(*ACCOUNT_DAY).agg(_whole_sum("current_value").alias("total_value"), _whole_sum("total_cost").alias("total_cost"))
    realized = sales.groupBy(*ACCOUNT_DAY).agg(F.sum("realized_profit").alias("_realized"))
    before = Window.partitionBy("account_id").orderBy("ingested_date")
    rows = totals.join(realized, list(ACCOUNT_DAY), "left").select(
        "*", F.lag("total_value").over(before).alias("_value"), F.lag("total_cost").over(before).alias("_cost")
    )
    grown = F.col("total_value") - F.col("_value")
    invested = F.col("total_cost") - F.col("_cost") - F.coalesce("_realized", F.lit(0.0))
    rows = rows.withColumn("net_invested", F.when(grown.isNotNull(), F.round(invested, 6)))
    rows = rows.withColumn("gain", F.when(invested.isNotNull(), F.round(grown - invested, 6)))
    at_work = F.col("_value") + F.col("net_invested") / 2
    return rows.select(
        *ACCOUNT_DAY, "total_value", "total_cost", "net_invested", "gain", F.when(at_work > 0, F.col("gain") / at_work).alias("daily_return")
    )


def profit_attribution_daily(fact: DataFrame) -> DataFrame:
    """Per fact row: change in unrealised profit since the pair's previous row, split into price and exchange-rate parts.

    A position without currency exchange has no FX impact on either day and
    its whole change belongs to the price.
    """
    before = Window.partitionBy(*PAIR).orderBy("ingested_date")
    fx, profit = F.col("fx_impact"), F.col("unrealized_profit_loss")
    fx_before = F.lag(fx).over(before)
    parts = fact.select(
        *PAIR,
        "ingested_date",
        (profit - F.lag(profit).over(before)).alias("_profit"),
        F.when(fx.isNull() & fx_before.isNull(), F.lit(0.0)).otherwise(fx - fx_before).alias("_fx"),
    )
    both = F.col("_profit").isNotNull() & F.col("_fx").isNotNull()
    return parts.select(
        *PAIR,
        "ingested_date",
        *(
            F.when(both, F.round(part, 6)).alias(name)
            for name, part in (("profit_change", F.col("_profit")), ("price_part", F.col("_profit") - F.col("_fx")), ("fx_part", F.col("_fx")))
        ),
    )


def sector_drift(allocation: DataFrame) -> DataFrame:
    """Change of each sector's weight between an account's consecutive captured days.

    ``allocation`` holds the sector weights per account and day.  Every weight
    is sent to its own day and to the account's next one, where the two meet.
    """
    weights = allocation.select(*ACCOUNT_DAY, "sector", "weight")
    days = weights.select(*ACCOUNT_DAY).distinct()
    order = Window.partitionBy("account_id").orderBy("ingested_date")
    days = days.select(*ACCOUNT_DAY, F.lag("ingested_date").over(order).alias("previous_date"), F.lead("ingested_date").over(order).alias("_next"))
    dated = weights.join(days, list(ACCOUNT_DAY))
    now = dated.where(F.col("previous_date").isNotNull()).select(*ACCOUNT_DAY, "sector", "previous_date", "weight", F.lit(True).alias("_now"))
    then = dated.where(F.col("_next").isNotNull()).select(
        "account_id",
        F.col("_next").alias("ingested_date"),
        "sector",
        F.col("ingested_date").alias("previous_date"),
        F.col("weight").alias("previous_weight"),
        F.lit(True).alias("_then"),
    )
    met = now.unionByName(then, allowMissingColumns=True).groupBy(*ACCOUNT_DAY, "sector", "previous_date").agg(
        *(F.when(F.max(seen).isNull(), F.lit(0.0)).otherwise(F.max(weight)).alias(weight) for seen, weight in (("_then", "previous_weight"), ("_now", "weight")))
    )
    return met.withColumn("drift", F.round(F.col("weight") - F.col("previous_weight"), 9))


# DuckDB formulations used as independent checks.  The first lists every
# captured day of every ticker an account ever held, instead of gap edges.
INFERRED_SALES_SQL = f"""
WITH fact AS ({FACT_POSITIONS_SQL}),
days AS (SELECT account_id, ingested_date, bool_or(ticker IS NULL) AS unclear FROM positions GROUP BY ALL HAVING count(ticker) > 0),
grid AS (SELECT * FROM (SELECT DISTINCT account_id, ticker FROM fact) JOIN days USING (account_id)),
q AS (
  SELECT g.account_id, g.ticker, g.ingested_date, f.total_cost, f.current_value, f.unrealized_profit_loss,
    CASE WHEN f.account_id IS NOT NULL THEN f.quantity WHEN NOT g.unclear THEN 0 END AS quantity
  FROM grid g LEFT JOIN fact f ON g.account_id = f.account_id AND g.ticker = f.ticker AND g.ingested_date = f.ingested_date
),
p AS (
  SELECT *, lag(ingested_date) OVER w AS pd, lag(quantity) OVER w AS pq, lag(total_cost) OVER w AS pc,
    lag(current_value) OVER w AS pv, lag(unrealized_profit_loss) OVER w AS pp
  FROM q WHERE quantity IS NOT NULL WINDOW w AS (PARTITION BY account_id, ticker ORDER BY ingested_date)
)
SELECT account_id, ticker, ingested_date, pd AS previous_date, pq - quantity AS sold_quantity,
  (pq - quantity) / pq * pc AS cost_sold, (pq - quantity) / pq * pv AS proceeds,
  (pq - quantity) / pq * pp AS realized_profit, quantity = 0 AS closed
FROM p WHERE pq > 0 AND quantity < pq
"""

PORTFOLIO_RETURNS_DAILY_SQL = f"""
WITH t AS (
  SELECT account_id, ingested_date,
    CASE WHEN count(current_value) = count(*) THEN sum(current_value) END AS tv,
    CASE WHEN count(total_cost) = count(*) THEN sum(total_cost) END AS tc
  FROM ({FACT_POSITIONS_SQL}) GROUP BY ALL
),
s AS (SELECT account_id, ingested_date, sum(realized_profit) AS r FROM ({INFERRED_SALES_SQL}) GROUP BY ALL),
d AS (
  SELECT t.*, coalesce(s.r, 0) AS r, lag(tv) OVER w AS pv, lag(tc) OVER w AS pc
  FROM t LEFT JOIN s ON t.account_id = s.account_id AND t.ingested_date = s.ingested_date
  WINDOW w AS (PARTITION BY t.account_id ORDER BY t.ingested_date)
),
n AS (SELECT *, CASE WHEN tv - pv IS NOT NULL THEN tc - pc - r END AS ni FROM d)
SELECT account_id, ingested_date, tv AS total_value, tc AS total_cost, round(ni, 6) AS net_invested,
  round(tv - pv - ni, 6) AS gain, CASE WHEN pv + ni / 2 > 0 THEN (tv - pv - ni) / (pv + ni / 2) END AS daily_return
FROM n
"""

PROFIT_ATTRIBUTION_DAILY_SQL = f"""
WITH p AS (
  SELECT *, lag(unrealized_profit_loss) OVER w AS pp, lag(fx_impact) OVER w AS pf
  FROM ({FACT_POSITIONS_SQL}) WINDOW w AS (PARTITION BY account_id, ticker ORDER BY ingested_date)
),
c AS (
  SELECT *, unrealized_profit_loss - pp AS pc,
    CASE WHEN (fx_impact IS NULL) = (pf IS NULL) THEN coalesce(fx_impact - pf, 0) END AS fc
  FROM p
)
SELECT account_id, ticker, ingested_date, round(pc + 0 * fc, 6) AS profit_change,
  round(pc - fc, 6) AS price_part, round(fc + 0 * pc, 6) AS fx_part
FROM c
"""

SECTOR_DRIFT_SQL = f"""
WITH a AS ({SECTOR_ALLOCATION_DAILY_SQL}),
d AS (
  SELECT account_id, ingested_date, lag(ingested_date) OVER (PARTITION BY account_id ORDER BY ingested_date) AS previous_date
  FROM (SELECT DISTINCT account_id, ingested_date FROM a)
),
k AS (
  SELECT DISTINCT d.account_id, d.ingested_date, d.previous_date, a.sector
  FROM d JOIN a ON a.account_id = d.account_id AND a.ingested_date IN (d.ingested_date, d.previous_date)
  WHERE d.previous_date IS NOT NULL
),
w AS (
  SELECT k.*, CASE WHEN p.account_id IS NULL THEN 0 ELSE p.weight END AS previous_weight,
    CASE WHEN n.account_id IS NULL THEN 0 ELSE n.weight END AS weight
  FROM k
  LEFT JOIN a p ON p.account_id = k.account_id AND p.ingested_date = k.previous_date AND p.sector IS NOT DISTINCT FROM k.sector
  LEFT JOIN a n ON n.account_id = k.account_id AND n.ingested_date = k.ingested_date AND n.sector IS NOT DISTINCT FROM k.sector
)
SELECT account_id, ingested_date, sector, previous_date, previous_weight, weight, round(weight - previous_weight, 9) AS drift FROM w
"""
