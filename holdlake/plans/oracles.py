"""DuckDB formulations of the job queries, stated over the input tables.

Each job returns what it wrote; these state the same rows directly: the
conformed lines of the run's landing days, or the daily fact over the run's
days plus the lookback day, trimmed to the run days.
"""

from __future__ import annotations

from holdlake.operators.daily import fact_positions_sql
from holdlake.operators.dimensions import DIM_ASSET_SQL, DIM_DATE_SQL
from holdlake.sources.bronze import CONFORM_SILVER_SQL, conform_silver_sql
from holdlake.sources.payloads import PAYLOAD_RECORDS_SQL


def _silver_between(first: str, last: str) -> str:
    return f"SELECT * FROM ({CONFORM_SILVER_SQL}) WHERE ingested_date BETWEEN DATE '{first}' AND DATE '{last}'"


def _fact_between(source: str, read_from: str, first: str, last: str) -> str:
    rows = f"(SELECT * FROM {source} WHERE ingested_date BETWEEN DATE '{read_from}' AND DATE '{last}')"
    return f"SELECT * FROM ({fact_positions_sql(rows)}) WHERE ingested_date BETWEEN DATE '{first}' AND DATE '{last}'"


# Incremental silver load for 2025-05-31 from the stored mark (2025-03-04).
BRONZE_TO_SILVER_SQL = _silver_between("2025-03-05", "2025-05-31")

BRONZE_BACKFILL_SQL = _silver_between("2025-04-01", "2025-04-14")

# Incremental gold run for 2025-05-31 from the stored mark (2025-02-22).
SILVER_TO_GOLD_SQL = _fact_between("positions", "2025-02-22", "2025-02-23", "2025-05-31")

GOLD_BACKFILL_SQL = _fact_between("positions", "2025-04-09", "2025-04-10", "2025-04-20")

COMBINED_REFRESH_SQL = _fact_between(f"({BRONZE_TO_SILVER_SQL})", "2025-03-04", "2025-03-05", "2025-05-31")

STAR_JOIN_SQL = f"""
SELECT f.account_id, f.ticker, f.ingested_date, f.open_price, f.close_price, f.daily_return_pct,
  a.symbol, a.sector, a.asset_type, a.is_etf, c.day_name, c.month_name, c.is_weekend
FROM ({fact_positions_sql()}) f
LEFT JOIN ({DIM_ASSET_SQL}) a ON f.ticker = a.ticker
LEFT JOIN ({DIM_DATE_SQL}) c ON f.date_id = c.date_id
"""

LAND_BRONZE_SQL = f"""
WITH r AS (
  SELECT r.capture_id, p.account_id, r.dataset, r.record_index, p.captured_at AS ingested_timestamp,
    CAST(p.captured_at AS DATE) AS ingested_date, r.record,
    CASE WHEN microsecond(p.captured_at) % 1000000 = 0 THEN strftime(p.captured_at, '%Y-%m-%d %H:%M:%S')
         ELSE strftime(p.captured_at, '%Y-%m-%d %H:%M:%S.%f') END || '+00:00' AS ts_text
  FROM ({PAYLOAD_RECORDS_SQL}) r JOIN payloads p ON r.capture_id = p.capture_id
)
SELECT capture_id, account_id, dataset, record_index, ingested_timestamp, ingested_date,
  CASE WHEN json_type(record) = 'OBJECT' THEN json_merge_patch(record, json_object(
    'ingested_timestamp', ts_text, 'ingested_date', strftime(ingested_date, '%Y-%m-%d')))::VARCHAR
  ELSE record END AS record
FROM r
"""

# The daily fact over the silver rows of all landed position records.
_LANDED_POSITIONS_SQL = f"""
SELECT CASE WHEN json_type(record) = 'OBJECT' THEN record END AS line, account_id, ingested_date AS folder_date
FROM ({LAND_BRONZE_SQL}) WHERE dataset = 'positions' AND json_type(record) = 'OBJECT'
"""
PAYLOADS_TO_GOLD_SQL = fact_positions_sql(f"({conform_silver_sql(_LANDED_POSITIONS_SQL)})")

# One incremental gold run per day from 2025-03-01 to 2025-05-31, starting
# with no mark: the recursion carries the mark; each date's final value comes
# from the last writing run covering it, which read from its first day - 1.
DAILY_RUNS_REPLAY_SQL = f"""
WITH RECURSIVE have AS (SELECT DISTINCT ingested_date AS d FROM positions),
runs(t, mark_before, first_day, wrote) AS (
  SELECT DATE '2025-03-01', CAST(NULL AS DATE), DATE '2025-03-01',
    (SELECT count(*) FROM have WHERE d = DATE '2025-03-01') > 0
  UNION ALL
  SELECT r.t + 1,
    CASE WHEN r.wrote THEN r.t - 1 ELSE r.mark_before END,
    least(coalesce(CASE WHEN r.wrote THEN r.t - 1 ELSE r.mark_before END + 1, r.t + 1), r.t + 1),
    (SELECT count(*) FROM have
     WHERE d BETWEEN least(coalesce(CASE WHEN r.wrote THEN r.t - 1 ELSE r.mark_before END + 1, r.t + 1), r.t + 1)
       AND r.t + 1) > 0
  FROM runs r WHERE r.t < DATE '2025-05-31'
),
covered AS (
  SELECT (r.first_day + i::INTEGER) AS d, r.t, r.first_day - 1 AS read_from
  FROM runs r, range(0, CAST(r.t - r.first_day + 1 AS BIGINT)) x(i) WHERE r.wrote
),
final AS (SELECT d, arg_max(read_from, t) AS read_from FROM covered GROUP BY d),
daily AS (
  SELECT f.*, lag(ingested_date) OVER w AS prev_date, lag(close_price) OVER w AS prev_close
  FROM ({fact_positions_sql()}) f WINDOW w AS (PARTITION BY account_id, ticker ORDER BY ingested_date)
)
SELECT account_id, ticker, ingested_date, close_price, open_price,
  close_price - CASE WHEN prev_date >= read_from THEN prev_close END AS price_change,
  (close_price - CASE WHEN prev_date >= read_from THEN prev_close END)
    / nullif(CASE WHEN prev_date >= read_from THEN prev_close END, 0) AS daily_return_pct,
  date_id
FROM daily JOIN final ON daily.ingested_date = final.d
"""
