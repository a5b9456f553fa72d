"""Per-account holding history: periods held, quantity changes and as-of holdings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.operators.daily import FACT_POSITIONS_SQL


def holding_periods(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Maximal runs of an account's consecutive active days on which a ticker is held.

    Active days are the days the account has any snapshot, so a day with no
    capture at all neither breaks nor extends a period.  Runs are found with
    the gaps-and-islands rule: within a run, (active day index - held day
    index) is constant.
    """
    active = silver.select("account_id", "ingested_date").distinct()
    indexed = active.withColumn(
        "active_idx", F.row_number().over(Window.partitionBy("account_id").orderBy("ingested_date"))
    )
    held = fact.where(F.col("quantity") > 0).select("account_id", "ticker", "ingested_date")
    runs = held.join(indexed, ["account_id", "ingested_date"]).withColumn(
        "run",
        F.col("active_idx")
        - F.row_number().over(Window.partitionBy("account_id", "ticker").orderBy("ingested_date")),
    )
    return runs.groupBy("account_id", "ticker", "run").agg(
        F.min("ingested_date").alias("period_start"),
        F.max("ingested_date").alias("period_end"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
    ).drop("run")


def position_changes(fact: DataFrame) -> DataFrame:
    """Days a position was opened, increased or decreased, from daily quantities.

    A NULL quantity neither produces a row nor resets the comparison, which
    uses the last non-NULL quantity before the row.
    """
    w = Window.partitionBy("account_id", "ticker").orderBy("ingested_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = fact.select("account_id", "ticker", "ingested_date", "quantity").withColumns(
        {
            "_n": F.row_number().over(w),
            "previous_quantity": F.last("quantity", ignorenulls=True).over(before),
        }
    )
    q, prev = F.col("quantity"), F.col("previous_quantity")
    change = (
        F.when(F.col("_n") == 1, F.lit("opened"))
        .when(q.isNull() | prev.isNull(), F.lit(None))
        .when(q > prev, F.lit("increased"))
        .when(q < prev, F.lit("decreased"))
    )
    out = rows.withColumn("change_type", change).where(F.col("change_type").isNotNull())
    return out.select(
        "account_id",
        "ticker",
        "ingested_date",
        "change_type",
        F.when(F.col("_n") > 1, prev).alias("previous_quantity"),
        "quantity",
        F.when(F.col("_n") > 1, q - prev).alias("delta"),
    )


def asof_holdings(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each account's holdings from its latest capture at or before ``as_of``.

    The latest capture time is a partial/final aggregate per account; joining
    it back is an equi-join on (account, timestamp) that AQE can split if
    one account is hot.
    """
    ts = F.col("ingested_timestamp")
    before = silver.where(ts <= F.lit(as_of))
    latest = before.groupBy("account_id").agg(F.max(ts).alias("capture_at"))
    rows = before.where(F.col("ticker").isNotNull()).join(
        latest, (before["account_id"] == latest["account_id"]) & (ts == latest["capture_at"])
    ).drop(latest["account_id"])
    best = F.max(F.struct("quantity", "current_price", "current_value"))
    return rows.groupBy("account_id", "ticker", "capture_at").agg(best.alias("b")).select(
        "account_id", "ticker", "capture_at", "b.quantity", "b.current_price", "b.current_value"
    )


def _with_fact(body: str) -> str:
    return f"WITH fact AS ({FACT_POSITIONS_SQL}) {body}"


# DuckDB formulations used as independent checks.
HOLDING_PERIODS_SQL = _with_fact("""
SELECT * FROM (WITH a AS (
  SELECT account_id, ingested_date, row_number() OVER (PARTITION BY account_id ORDER BY ingested_date) AS ai
  FROM (SELECT DISTINCT account_id, ingested_date FROM positions)
),
h AS (
  SELECT f.account_id, f.ticker, f.ingested_date, a.ai
  FROM fact f JOIN a ON f.account_id = a.account_id AND f.ingested_date = a.ingested_date
  WHERE f.quantity > 0
),
g AS (SELECT *, ai - row_number() OVER (PARTITION BY account_id, ticker ORDER BY ingested_date) AS grp FROM h)
SELECT account_id, ticker, min(ingested_date) AS period_start, max(ingested_date) AS period_end,
  count(*)::INTEGER AS active_days
FROM g GROUP BY account_id, ticker, grp)
""")

POSITION_CHANGES_SQL = _with_fact("""
SELECT * FROM (WITH r AS (
  SELECT account_id, ticker, ingested_date, quantity, row_number() OVER w AS n,
    last_value(quantity IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM fact WINDOW w AS (PARTITION BY account_id, ticker ORDER BY ingested_date)
)
SELECT account_id, ticker, ingested_date,
  CASE WHEN n = 1 THEN 'opened' WHEN quantity > prev THEN 'increased' ELSE 'decreased' END AS change_type,
  CASE WHEN n > 1 THEN prev END AS previous_quantity, quantity,
  CASE WHEN n > 1 THEN quantity - prev END AS delta
FROM r WHERE n = 1 OR (quantity IS NOT NULL AND prev IS NOT NULL AND quantity <> prev))
""")

ASOF_HOLDINGS_SQL = """
WITH c AS (
  SELECT account_id, max(ingested_timestamp) AS capture_at FROM positions
  WHERE ingested_timestamp <= TIMESTAMPTZ '2025-04-15 12:00:00+00' GROUP BY account_id
),
r AS (
  SELECT p.account_id, p.ticker, c.capture_at, p.quantity, p.current_price, p.current_value,
    row_number() OVER (PARTITION BY p.account_id, p.ticker
                       ORDER BY p.quantity DESC NULLS LAST, p.current_price DESC NULLS LAST, p.current_value DESC NULLS LAST) AS rn
  FROM positions p JOIN c ON p.account_id = c.account_id AND p.ingested_timestamp = c.capture_at
  WHERE p.ticker IS NOT NULL
)
SELECT account_id, ticker, capture_at, quantity, current_price, current_value FROM r WHERE rn = 1
"""
