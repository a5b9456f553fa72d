"""Account balances from the landed ``account`` captures.

Each capture of an account lands one JSON object with its currency, free and
reserved cash, invested value and total value.  The daily view keeps the
last non-NULL value of each amount in capture order, like the position fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.functions.ordering import last_non_null
from holdlake.functions.parsing import is_json_object, lenient_double, lenient_utc_timestamp
from holdlake.sources.bronze import PATH_DATE_SQL, number_sql, timestamp_sql, with_folder

ACCOUNT_SCHEMA = (
    "currency string, cash struct<free string, reservedForOrders string>, "
    "investments struct<currentValue string>, totalValue string, ingested_timestamp string"
)


def account_captures(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """One row per account line: account, landing day, capture time and amounts."""
    acct = with_folder(lines, root).where((F.col("dataset") == "account") & is_json_object(F.col("line")))
    j = F.from_json("line", ACCOUNT_SCHEMA)
    return acct.withColumn("j", j).select(
        "account_id",
        F.col("folder_date").alias("ingested_date"),
        lenient_utc_timestamp(F.col("j.ingested_timestamp")).alias("ingested_timestamp"),
        F.col("j.currency").alias("account_currency"),
        lenient_double(F.col("j.cash.free")).alias("cash_free"),
        lenient_double(F.col("j.cash.reservedForOrders")).alias("cash_reserved"),
        lenient_double(F.col("j.investments.currentValue")).alias("invested_value"),
        lenient_double(F.col("j.totalValue")).alias("total_value"),
    )


def account_balances_daily(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """Per account and landing day: closing balances and the number of captures."""
    caps = account_captures(lines, root)
    ts = F.col("ingested_timestamp")
    amounts = ["account_currency", "cash_free", "cash_reserved", "invested_value", "total_value"]
    return caps.groupBy("account_id", "ingested_date").agg(
        F.count_distinct("ingested_timestamp").alias("captures"),
        F.max(ts).alias("last_capture_at"),
        *[last_non_null(F.col(c), ts).alias(c) for c in amounts],
    )


RECONCILED_SCHEMA = "investments struct<currentValue string>, walletImpact struct<currentValue string>, ingested_timestamp string"


def balance_reconciliation_daily(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """Per account and landing day: the invested value reported against the sum of the positions landed.

    Both come from the day's latest capture of their dataset; a difference
    points to an incomplete capture.  Copies of a line count once, so a file
    landed twice changes nothing.  Lines without a readable stamp are left out.
    """
    landed = with_folder(lines, root).where(F.col("dataset").isin("account", "positions") & is_json_object(F.col("line")))
    j = F.from_json("line", RECONCILED_SCHEMA)
    capture = ("account_id", "ingested_date", "dataset", "at")
    value = F.when(F.col("dataset") == "account", F.col("j.investments.currentValue")).otherwise(F.col("j.walletImpact.currentValue"))
    stamped = landed.withColumn("j", j).select(
        "account_id",
        F.col("folder_date").alias("ingested_date"),
        "dataset",
        lenient_utc_timestamp(F.col("j.ingested_timestamp")).alias("at"),
        F.sha2("line", 256).alias("copy"),
        lenient_double(value).alias("value"),
    )
    once = stamped.where(F.col("at").isNotNull()).groupBy(*capture, "copy").agg(F.max("value").alias("value"))
    captures = once.groupBy(*capture).agg(F.max("value").alias("greatest"), F.sum("value").alias("total"))

    def latest(dataset: str, amount: str):
        return F.max(F.when(F.col("dataset") == dataset, F.struct("at", F.col(amount).alias("value"))))

    days = captures.groupBy("account_id", "ingested_date").agg(latest("account", "greatest").alias("a"), latest("positions", "total").alias("p"))
    return days.select(
        "account_id",
        "ingested_date",
        F.col("a.at").alias("account_at"),
        F.col("p.at").alias("positions_at"),
        F.col("a.value").alias("reported_value"),
        F.col("p.value").alias("positions_value"),
        F.round(F.col("a.value") - F.col("p.value"), 6).alias("difference"),
    )


# DuckDB formulations used as independent checks.
ACCOUNT_BALANCES_DAILY_SQL = f"""
WITH p AS (
  SELECT b.line, d.account_id, d.folder_date
  FROM bronze_lines b JOIN ({PATH_DATE_SQL}) d ON b.line_id = d.line_id
  WHERE d.dataset = 'account' AND CASE WHEN json_valid(b.line) THEN json_type(b.line) = 'OBJECT' ELSE false END
),
c AS (
  SELECT account_id, folder_date AS ingested_date,
    CAST(try_strptime(json_extract_string(line, '$.ingested_timestamp'), ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) AS TIMESTAMPTZ) AS ts,
    json_extract_string(line, '$.currency') AS account_currency,
    TRY_CAST(json_extract_string(line, '$.cash.free') AS DOUBLE) AS cash_free,
    TRY_CAST(json_extract_string(line, '$.cash.reservedForOrders') AS DOUBLE) AS cash_reserved,
    TRY_CAST(json_extract_string(line, '$.investments.currentValue') AS DOUBLE) AS invested_value,
    TRY_CAST(json_extract_string(line, '$.totalValue') AS DOUBLE) AS total_value
  FROM p
)
SELECT account_id, ingested_date, count(DISTINCT ts) AS captures, max(ts) AS last_capture_at,
  last(account_currency ORDER BY ts NULLS LAST, account_currency) FILTER (WHERE account_currency IS NOT NULL) AS account_currency,
  last(cash_free ORDER BY ts NULLS LAST, cash_free) FILTER (WHERE cash_free IS NOT NULL) AS cash_free,
  last(cash_reserved ORDER BY ts NULLS LAST, cash_reserved) FILTER (WHERE cash_reserved IS NOT NULL) AS cash_reserved,
  last(invested_value ORDER BY ts NULLS LAST, invested_value) FILTER (WHERE invested_value IS NOT NULL) AS invested_value,
  last(total_value ORDER BY ts NULLS LAST, total_value) FILTER (WHERE total_value IS NOT NULL) AS total_value
FROM c GROUP BY account_id, ingested_date
"""

BALANCE_RECONCILIATION_DAILY_SQL = f"""
WITH l AS (
  SELECT DISTINCT d.account_id, d.folder_date AS ingested_date, d.dataset, b.line
  FROM bronze_lines b JOIN ({PATH_DATE_SQL}) d ON b.line_id = d.line_id
  WHERE d.dataset IN ('account', 'positions') AND CASE WHEN json_valid(b.line) THEN json_type(b.line) = 'OBJECT' ELSE false END
),
v AS (
  SELECT account_id, ingested_date, dataset, {timestamp_sql('ingested_timestamp')} AS ts,
    {number_sql('investments.currentValue')} AS reported, {number_sql('walletImpact.currentValue')} AS held
  FROM l
),
r AS (SELECT *, ts = max(ts) OVER (PARTITION BY account_id, ingested_date, dataset) AS newest FROM v WHERE ts IS NOT NULL)
SELECT account_id, ingested_date,
  max(ts) FILTER (WHERE dataset = 'account') AS account_at, max(ts) FILTER (WHERE dataset = 'positions') AS positions_at,
  max(reported) FILTER (WHERE dataset = 'account' AND newest) AS reported_value,
  sum(held) FILTER (WHERE dataset = 'positions' AND newest) AS positions_value,
  round(max(reported) FILTER (WHERE dataset = 'account' AND newest) - sum(held) FILTER (WHERE dataset = 'positions' AND newest), 6) AS difference
FROM r GROUP BY account_id, ingested_date
"""
