"""Daily grain of the snapshots: open, close, previous close and the fact.

Snapshots are ordered by ``ingested_timestamp`` with NULL timestamps last.
Per (keys, ingested_date) each measure is the last non-NULL value of its own
column, so one daily row may mix snapshots.  The plan is a partial/final hash
aggregate on (keys, date) followed by one window on keys; partial aggregation
collapses hot instruments before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.calendar import date_id
from holdlake.functions.ordering import (
    first_non_null,
    first_non_null_with_time,
    last_non_null,
)
from holdlake.schemas import FACT_COLUMNS

ACCOUNT_KEYS = ("account_id", "ticker")

# Closing measures and the silver column each one is read from.
CLOSE_MEASURES = [
    ("asset_currency", "asset_currency"),
    ("avg_price_paid", "avg_price_paid"),
    ("close_price", "current_price"),
    ("quantity", "quantity"),
    ("current_value", "current_value"),
    ("fx_impact", "fx_impact"),
    ("total_cost", "total_cost"),
    ("unrealized_profit_loss", "unrealized_profit_loss"),
]

GAP_POLICIES = ("previous_row", "calendar")


def _keyed_rows(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("ticker").isNotNull())


def daily_close(silver: DataFrame, keys: tuple[str, ...] = ACCOUNT_KEYS) -> DataFrame:
    """Per (keys, day): the last non-NULL value of each measure and the latest timestamp."""
    ts = F.col("ingested_timestamp")
    return (
        _keyed_rows(silver)
        .groupBy(*keys, "ingested_date")
        .agg(
            F.max(ts).alias("ingested_timestamp"),
            *[last_non_null(F.col(src), ts).alias(dst) for dst, src in CLOSE_MEASURES],
        )
    )


def daily_open(silver: DataFrame, keys: tuple[str, ...] = ACCOUNT_KEYS) -> DataFrame:
    """Per (keys, day): the first non-NULL price and the timestamp of that snapshot."""
    ts = F.col("ingested_timestamp")
    first = first_non_null_with_time(F.col("current_price"), ts)
    return (
        _keyed_rows(silver)
        .groupBy(*keys, "ingested_date")
        .agg(first.alias("_f"))
        .select(*keys, "ingested_date", F.col("_f.v").alias("open_price"), F.col("_f.t").alias("open_at"))
    )


def daily_prices(silver: DataFrame, keys: tuple[str, ...] = ACCOUNT_KEYS) -> DataFrame:
    """Daily close measures plus the open price in one aggregate (one shuffle)."""
    ts = F.col("ingested_timestamp")
    return (
        _keyed_rows(silver)
        .groupBy(*keys, "ingested_date")
        .agg(
            F.max(ts).alias("ingested_timestamp"),
            *[last_non_null(F.col(src), ts).alias(dst) for dst, src in CLOSE_MEASURES],
            first_non_null(F.col("current_price"), ts).alias("open_price"),
        )
    )


def with_previous_close(daily: DataFrame, keys: tuple[str, ...] = ACCOUNT_KEYS) -> DataFrame:
    """Add ``previous_date`` and ``previous_close`` from the pair's preceding daily row.

    Gaps of any length are bridged and a NULL close is not skipped.
    """
    w = Window.partitionBy(*keys).orderBy("ingested_date")
    return daily.withColumn("previous_date", F.lag("ingested_date").over(w)).withColumn(
        "previous_close", F.lag("close_price").over(w)
    )


def previous_close_for(policy: str) -> F.Column:
    """The previous close a gap policy allows.

    ``previous_row`` uses the preceding row whatever its date; ``calendar``
    uses it only when it is dated exactly one day earlier, which makes the
    result independent of how runs split the dates.
    """
    if policy == "previous_row":
        return F.col("previous_close")
    if policy == "calendar":
        return F.when(
            F.col("previous_date") == F.date_sub("ingested_date", 1), F.col("previous_close")
        )
    raise ValueError(f"unknown gap policy {policy!r}; expected one of {GAP_POLICIES}")


def change_and_return(close: F.Column, previous: F.Column) -> tuple[F.Column, F.Column]:
    """Close minus previous close, and that change as a fraction of the previous close."""
    change = close - previous
    return change, F.try_divide(change, previous)


def previous_close(silver: DataFrame, keys: tuple[str, ...] = ACCOUNT_KEYS) -> DataFrame:
    """Each daily row with its previous row's date and close."""
    return with_previous_close(daily_close(silver, keys), keys).select(
        *keys, "ingested_date", "close_price", "previous_date", "previous_close"
    )


def gap_policy_returns(silver: DataFrame, keys: tuple[str, ...] = ACCOUNT_KEYS) -> DataFrame:
    """Change and return under both gap policies, and whether they differ."""
    base = with_previous_close(daily_close(silver, keys), keys)
    close = F.col("close_price")
    c_row, r_row = change_and_return(close, previous_close_for("previous_row"))
    c_cal, r_cal = change_and_return(close, previous_close_for("calendar"))
    out = base.select(
        *keys,
        "ingested_date",
        c_row.alias("change_previous_row"),
        r_row.alias("return_previous_row"),
        c_cal.alias("change_calendar"),
        r_cal.alias("return_calendar"),
    )
    return out.withColumn(
        "differs",
        ~(
            F.col("change_previous_row").eqNullSafe(F.col("change_calendar"))
            & F.col("return_previous_row").eqNullSafe(F.col("return_calendar"))
        ),
    )


def fact_positions(
    silver: DataFrame,
    keys: tuple[str, ...] = ACCOUNT_KEYS,
    gap_policy: str = "previous_row",
    keep_from: dt.date | None = None,
    keep_to: dt.date | None = None,
) -> DataFrame:
    """The daily position fact over the given snapshots.

    ``keep_from``/``keep_to`` trim the output after the window, so a lookback
    day read only for its closes is not returned.
    """
    daily = with_previous_close(daily_prices(silver, keys), keys)
    fact = fact_from_daily(daily, previous_close_for(gap_policy), keys)
    if keep_from is not None:
        fact = fact.where(F.col("ingested_date") >= F.lit(keep_from))
    if keep_to is not None:
        fact = fact.where(F.col("ingested_date") <= F.lit(keep_to))
    return fact


def fact_from_daily(daily: DataFrame, previous: F.Column, keys: tuple[str, ...] = ACCOUNT_KEYS) -> DataFrame:
    """Fact columns from daily prices and the previous close a caller allows."""
    change, ret = change_and_return(F.col("close_price"), previous)
    fact = daily.select(
        *keys,
        "ingested_date",
        "ingested_timestamp",
        "asset_currency",
        "avg_price_paid",
        "close_price",
        "quantity",
        "current_value",
        "fx_impact",
        "total_cost",
        "unrealized_profit_loss",
        "open_price",
        F.try_divide("unrealized_profit_loss", "total_cost").alias("unrealized_profit_loss_pct"),
        change.alias("price_change"),
        ret.alias("daily_return_pct"),
        date_id(F.col("ingested_date")).alias("date_id"),
    )
    return fact.select(*FACT_COLUMNS) if keys == ACCOUNT_KEYS else fact


def ticker_daily_prices(silver: DataFrame) -> DataFrame:
    """Instrument-level daily open, close and return across all accounts.

    The hot all-world fund is about a tenth of all rows; the partial
    aggregate reduces it to one row per task and day before the shuffle.
    """
    ts = F.col("ingested_timestamp")
    price = F.col("current_price")
    daily = (
        _keyed_rows(silver)
        .groupBy("ticker", "ingested_date")
        .agg(
            first_non_null(price, ts).alias("open_price"),
            last_non_null(price, ts).alias("close_price"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
    w = Window.partitionBy("ticker").orderBy("ingested_date")
    prev = F.lag("close_price").over(w)
    return daily.withColumn("daily_return", F.try_divide(F.col("close_price"), prev) - 1)


# DuckDB formulation of the daily fact, written with ordered window frames
# instead of aggregates, used as an independent check of ``fact_positions``.
def fact_positions_sql(source: str = "positions", gap_policy: str = "previous_row") -> str:
    """DuckDB SQL of the daily fact over ``source`` (a table name or a parenthesised query)."""
    sql = _FACT_SQL.replace("FROM positions WHERE ticker IS NOT NULL", f"FROM {source} WHERE ticker IS NOT NULL")
    if gap_policy == "calendar":
        sql = sql.replace(
            "lag(close_price) OVER (PARTITION BY account_id, ticker ORDER BY ingested_date) AS prev",
            "CASE WHEN lag(ingested_date) OVER (PARTITION BY account_id, ticker ORDER BY ingested_date)"
            " = ingested_date - 1 THEN lag(close_price) OVER (PARTITION BY account_id, ticker ORDER BY ingested_date)"
            " END AS prev",
        )
    return sql


_FACT_SQL = """
WITH s AS (
  SELECT * FROM positions WHERE ticker IS NOT NULL
),
w AS (
  SELECT account_id, ticker, ingested_date,
    max(ingested_timestamp) OVER g AS ingested_timestamp,
    last_value(asset_currency IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, asset_currency ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS asset_currency,
    last_value(avg_price_paid IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, avg_price_paid ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS avg_price_paid,
    last_value(current_price IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, current_price ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS close_price,
    last_value(quantity IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, quantity ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS quantity,
    last_value(current_value IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, current_value ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_value,
    last_value(fx_impact IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, fx_impact ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fx_impact,
    last_value(total_cost IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, total_cost ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total_cost,
    last_value(unrealized_profit_loss IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, unrealized_profit_loss ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS unrealized_profit_loss,
    first_value(current_price IGNORE NULLS) OVER (PARTITION BY account_id, ticker, ingested_date ORDER BY ingested_timestamp NULLS LAST, current_price ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS open_price
  FROM s
  WINDOW g AS (PARTITION BY account_id, ticker, ingested_date)
),
d AS (SELECT DISTINCT * FROM w),
p AS (
  SELECT *, lag(close_price) OVER (PARTITION BY account_id, ticker ORDER BY ingested_date) AS prev FROM d
)
SELECT account_id, ticker, ingested_date, ingested_timestamp, asset_currency, avg_price_paid,
  close_price, quantity, current_value, fx_impact, total_cost, unrealized_profit_loss, open_price,
  unrealized_profit_loss / nullif(total_cost, 0) AS unrealized_profit_loss_pct,
  close_price - prev AS price_change,
  (close_price - prev) / nullif(prev, 0) AS daily_return_pct,
  CAST(strftime(ingested_date, '%Y%m%d') AS BIGINT) AS date_id
FROM p
"""

FACT_POSITIONS_SQL = fact_positions_sql()


# DuckDB formulations of the other daily views, built on the same window
# definition of the daily close (the fact query without its last step).
DAILY_CLOSE_SQL = f"""
WITH fact AS ({FACT_POSITIONS_SQL})
SELECT account_id, ticker, ingested_date, ingested_timestamp, asset_currency, avg_price_paid,
  close_price, quantity, current_value, fx_impact, total_cost, unrealized_profit_loss
FROM fact
"""

DAILY_OPEN_SQL = """
WITH k AS (SELECT DISTINCT account_id, ticker, ingested_date FROM positions WHERE ticker IS NOT NULL),
r AS (
  SELECT account_id, ticker, ingested_date, current_price, ingested_timestamp,
    row_number() OVER (PARTITION BY account_id, ticker, ingested_date
                       ORDER BY ingested_timestamp NULLS LAST, current_price) AS rn
  FROM positions WHERE ticker IS NOT NULL AND current_price IS NOT NULL
)
SELECT k.account_id, k.ticker, k.ingested_date, r.current_price AS open_price, r.ingested_timestamp AS open_at
FROM k LEFT JOIN r ON k.account_id = r.account_id AND k.ticker = r.ticker
  AND k.ingested_date = r.ingested_date AND r.rn = 1
"""

PREVIOUS_CLOSE_SQL = f"""
WITH fact AS ({FACT_POSITIONS_SQL})
SELECT account_id, ticker, ingested_date, close_price,
  lag(ingested_date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close
FROM fact WINDOW w AS (PARTITION BY account_id, ticker ORDER BY ingested_date)
"""

GAP_POLICY_RETURNS_SQL = f"""
WITH p AS ({PREVIOUS_CLOSE_SQL}),
c AS (
  SELECT *, CASE WHEN previous_date = ingested_date - 1 THEN previous_close END AS cal_prev FROM p
),
r AS (
  SELECT account_id, ticker, ingested_date,
    close_price - previous_close AS change_previous_row,
    (close_price - previous_close) / nullif(previous_close, 0) AS return_previous_row,
    close_price - cal_prev AS change_calendar,
    (close_price - cal_prev) / nullif(cal_prev, 0) AS return_calendar
  FROM c
)
SELECT *, (change_previous_row IS DISTINCT FROM change_calendar)
       OR (return_previous_row IS DISTINCT FROM return_calendar) AS differs
FROM r
"""

TICKER_DAILY_PRICES_SQL = """
WITH s AS (SELECT * FROM positions WHERE ticker IS NOT NULL),
d AS (
  SELECT ticker, ingested_date,
    first(current_price ORDER BY ingested_timestamp NULLS LAST, current_price) FILTER (WHERE current_price IS NOT NULL) AS open_price,
    last(current_price ORDER BY ingested_timestamp NULLS LAST, current_price) FILTER (WHERE current_price IS NOT NULL) AS close_price,
    count(DISTINCT account_id) AS accounts
  FROM s GROUP BY ticker, ingested_date
)
SELECT ticker, ingested_date, open_price, close_price, accounts,
  close_price / nullif(lag(close_price) OVER (PARTITION BY ticker ORDER BY ingested_date), 0) - 1 AS daily_return
FROM d
"""
