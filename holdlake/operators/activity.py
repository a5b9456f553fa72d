"""Capture activity and snapshot audits per account and landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.functions.calendar import date_spine
from holdlake.schemas import SILVER_COLUMNS

# Scheduled capture times, local to the schedule's time zone.
SCHEDULE_ZONE = "Europe/Dublin"
SCHEDULE_SLOTS = ["08:20", "13:20", "16:30"]
SLOT_TOLERANCE_MINUTES = 30
EXPECTED_CAPTURES = 3


def _account_days(silver: DataFrame) -> DataFrame:
    """Every day from each account's first to its last landing day."""
    bounds = silver.groupBy("account_id").agg(F.min("ingested_date").alias("lo"), F.max("ingested_date").alias("hi"))
    return bounds.select("account_id", F.explode(date_spine(F.col("lo"), F.col("hi"))).alias("ingested_date"))


def account_activity_daily(silver: DataFrame) -> DataFrame:
    """Per landing day: accounts, captures, rows, and accounts first or last seen that day."""
    per_account_day = silver.groupBy("account_id", "ingested_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ingested_timestamp").alias("captures")
    )
    daily = per_account_day.groupBy("ingested_date").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("captures").alias("captures"),
        F.sum("rows").alias("rows"),
    )
    bounds = per_account_day.groupBy("account_id").agg(
        F.min("ingested_date").alias("first_day"), F.max("ingested_date").alias("last_day")
    )
    new = bounds.groupBy(F.col("first_day").alias("ingested_date")).agg(F.count(F.lit(1)).alias("new_accounts"))
    last = bounds.groupBy(F.col("last_day").alias("ingested_date")).agg(F.count(F.lit(1)).alias("last_seen_accounts"))
    out = daily.join(new, "ingested_date", "left").join(last, "ingested_date", "left")
    return out.select(
        "ingested_date",
        "accounts",
        F.col("captures").cast("long").alias("captures"),
        F.coalesce("new_accounts", F.lit(0)).alias("new_accounts"),
        F.coalesce("last_seen_accounts", F.lit(0)).alias("last_seen_accounts"),
        F.col("rows").cast("long").alias("rows"),
    )


def capture_completeness(silver: DataFrame) -> DataFrame:
    """Per account and day of its span: distinct captures and how many scheduled ones are missing."""
    captures = silver.groupBy("account_id", "ingested_date").agg(
        F.count_distinct("ingested_timestamp").alias("captures")
    )
    days = _account_days(silver)
    out = days.join(captures, ["account_id", "ingested_date"], "left")
    n = F.coalesce(F.col("captures"), F.lit(0)).cast("int")
    return out.select(
        "account_id",
        "ingested_date",
        n.alias("captures"),
        F.greatest(F.lit(0), F.lit(EXPECTED_CAPTURES) - n).cast("int").alias("missing"),
    )


def _slot_instant(day: F.Column, local_time: F.Column) -> F.Column:
    local = F.to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), local_time), "yyyy-MM-dd HH:mm")
    return F.to_utc_timestamp(local, SCHEDULE_ZONE)


def missed_schedule_slots(silver: DataFrame) -> DataFrame:
    """Scheduled captures with no snapshot within the tolerance after the slot.

    Each snapshot can meet at most the slot of its own local day (slots are
    hours apart), so met slots are derived row by row and removed from the
    expected slots with an equi anti join; no range join is needed.
    """
    ts = F.col("ingested_timestamp")
    local_day = F.to_date(F.from_utc_timestamp(ts, SCHEDULE_ZONE))
    slots = F.array(*[F.lit(s) for s in SCHEDULE_SLOTS])
    met = (
        silver.where(ts.isNotNull())
        .select("account_id", ts.alias("ts"), local_day.alias("slot_date"))
        .distinct()
        .select("account_id", "ts", "slot_date", F.explode(slots).alias("slot_local"))
        .withColumn("slot_utc", _slot_instant(F.col("slot_date"), F.col("slot_local")))
        .where(
            (F.col("ts") >= F.col("slot_utc"))
            & (F.col("ts") <= F.col("slot_utc") + F.expr(f"INTERVAL {SLOT_TOLERANCE_MINUTES} MINUTES"))
        )
        .select("account_id", "slot_date", "slot_local")
    )
    expected = _account_days(silver).select(
        "account_id", F.col("ingested_date").alias("slot_date"), F.explode(slots).alias("slot_local")
    )
    missed = expected.join(met, ["account_id", "slot_date", "slot_local"], "left_anti")
    return missed.withColumn("slot_utc", _slot_instant(F.col("slot_date"), F.col("slot_local")))


def duplicate_snapshot_audit(silver: DataFrame) -> DataFrame:
    """Per account and day with repeats: all rows, distinct rows and repeated captures."""
    copies = silver.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    repeated = F.col("n") > 1
    per_day = copies.groupBy("account_id", "ingested_date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.when(repeated, F.struct("ingested_timestamp"))).alias("repeated_captures"),
        F.max("n").alias("_max"),
    )
    return per_day.where(F.col("_max") > 1).select(
        "account_id", "ingested_date", F.col("rows").cast("long"), "distinct_rows", "repeated_captures"
    )


def late_snapshot_audit(silver: DataFrame) -> DataFrame:
    """Captures whose landing day differs from the UTC day of their own timestamp."""
    ts = F.col("ingested_timestamp")
    late = silver.where(ts.isNotNull() & (F.to_date(ts) != F.col("ingested_date")))
    return late.groupBy("account_id", "ingested_timestamp", "ingested_date").agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("day_shift", F.datediff("ingested_date", F.to_date("ingested_timestamp")).cast("int"))


# DuckDB formulations used as independent checks.
ACCOUNT_ACTIVITY_DAILY_SQL = """
WITH b AS (SELECT account_id, min(ingested_date) AS lo, max(ingested_date) AS hi FROM positions GROUP BY account_id),
d AS (
  SELECT ingested_date, count(DISTINCT account_id) AS accounts,
    count(DISTINCT (account_id, ingested_timestamp)) FILTER (WHERE ingested_timestamp IS NOT NULL) AS captures,
    count(*) AS rows
  FROM positions GROUP BY ingested_date
)
SELECT d.ingested_date, d.accounts, d.captures,
  (SELECT count(*) FROM b WHERE b.lo = d.ingested_date) AS new_accounts,
  (SELECT count(*) FROM b WHERE b.hi = d.ingested_date) AS last_seen_accounts,
  d.rows
FROM d
"""

CAPTURE_COMPLETENESS_SQL = """
WITH b AS (SELECT account_id, min(ingested_date) AS lo, max(ingested_date) AS hi FROM positions GROUP BY account_id),
d AS (SELECT account_id, (lo + i::INTEGER) AS ingested_date FROM b, range(0, b.hi - b.lo + 1) t(i)),
c AS (SELECT account_id, ingested_date, count(DISTINCT ingested_timestamp) AS n FROM positions GROUP BY ALL)
SELECT d.account_id, d.ingested_date, coalesce(c.n, 0)::INTEGER AS captures,
  greatest(0, 3 - coalesce(c.n, 0))::INTEGER AS missing
FROM d LEFT JOIN c ON d.account_id = c.account_id AND d.ingested_date = c.ingested_date
"""

DUPLICATE_SNAPSHOT_AUDIT_SQL = """
WITH g AS (
  SELECT account_id, name, ticker, isin, created_at, asset_currency, avg_price_paid, current_price, quantity,
    quantity_available_for_trading, quantity_in_pies, account_currency, current_value, fx_impact, total_cost,
    unrealized_profit_loss, ingested_timestamp, ingested_date, count(*) AS n
  FROM positions GROUP BY ALL
)
SELECT account_id, ingested_date, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
  count(DISTINCT coalesce(CAST(ingested_timestamp AS VARCHAR), 'none')) FILTER (WHERE n > 1) AS repeated_captures
FROM g GROUP BY account_id, ingested_date HAVING max(n) > 1
"""

LATE_SNAPSHOT_AUDIT_SQL = """
SELECT account_id, ingested_timestamp, ingested_date, count(*) AS rows,
  (ingested_date - CAST(ingested_timestamp AS DATE))::INTEGER AS day_shift
FROM positions
WHERE ingested_timestamp IS NOT NULL AND CAST(ingested_timestamp AS DATE) <> ingested_date
GROUP BY account_id, ingested_timestamp, ingested_date
"""

MISSED_SCHEDULE_SLOTS_SQL = """
WITH b AS (SELECT account_id, min(ingested_date) AS lo, max(ingested_date) AS hi FROM positions GROUP BY account_id),
d AS (SELECT account_id, (lo + i::INTEGER) AS slot_date FROM b, range(0, b.hi - b.lo + 1) t(i)),
s AS (
  SELECT d.account_id, d.slot_date, sl.slot_local,
    timezone('Europe/Dublin', d.slot_date + CAST(sl.slot_local AS TIME)) AS slot_utc
  FROM d, (VALUES ('08:20'), ('13:20'), ('16:30')) sl(slot_local)
)
SELECT s.account_id, s.slot_date, s.slot_local, s.slot_utc FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM positions p
  WHERE p.account_id = s.account_id
    AND p.ingested_timestamp >= s.slot_utc AND p.ingested_timestamp <= s.slot_utc + INTERVAL 30 MINUTE
)
"""
