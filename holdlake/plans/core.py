"""Named queries over the warehouse tables: scans, silver, daily fact and star schema.

Each function takes a SparkSession and the folder holding the input tables
and returns a DataFrame.  Queries that run a job write into a fresh folder
below the session's shared folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.functions.keys import capture_key
from holdlake.operators import daily, dimensions
from holdlake.operators.bronze_quality import (
    contract_check,
    quarantine_reasons,
    schema_drift_report,
)
from holdlake.operators.errors import error_windows
from holdlake.operators.marks import current_marks, run_dates
from holdlake.plans import jobs
from holdlake.schemas import DIM_DATE_COLUMNS, FACT_SCHEMA, SILVER_SCHEMA
from holdlake.session import new_run_dir, prepare
from holdlake.sinks.tables import (
    Lakehouse,
    append_rows,
    overwrite_table,
    register_table,
)
from holdlake.sources import bronze, silver as silver_scans
from holdlake.sources.mapping import asset_rows as mapping_asset_rows
from holdlake.sources.payloads import payload_dead_letters, payload_records
from holdlake.sources.tables import read_table

# Run parameters of the scheduled jobs these queries reproduce.
TODAY = dt.date(2025, 5, 31)
BRONZE_SCAN_DAYS = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(92)] + [dt.date(2025, 7, 1)]
PARTITION_SCAN_DAYS = [dt.date(2025, 3, 3), dt.date(2025, 4, 15), dt.date(2025, 5, 30), dt.date(2025, 7, 1)]
LOOKBACK_RUN = (dt.date(2025, 4, 1), dt.date(2025, 4, 7))
BRONZE_BACKFILL = (dt.date(2025, 4, 1), dt.date(2025, 4, 14))
GOLD_BACKFILL = (dt.date(2025, 4, 10), dt.date(2025, 4, 20))
CALENDAR_MERGE_RANGE = (dt.date(2024, 12, 25), dt.date(2025, 3, 10))
REPLAY_SPAN = (dt.date(2025, 3, 1), dt.date(2025, 5, 31))


def positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "positions")


def fresh_lake(spark: SparkSession, name: str) -> Lakehouse:
    return Lakehouse(new_run_dir(spark, name))


# ------------------------------------------------------------ daily grain


def fact_positions(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact per account, ticker and landing day over all snapshots."""
    return daily.fact_positions(positions(spark, root))


def daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Closing measures per account, ticker and landing day."""
    return daily.daily_close(positions(spark, root))


def daily_open(spark: SparkSession, root: str) -> DataFrame:
    """Opening price and its capture time per account, ticker and landing day."""
    return daily.daily_open(positions(spark, root))


def previous_close(spark: SparkSession, root: str) -> DataFrame:
    """Each daily row with its pair's previous row date and close."""
    return daily.previous_close(positions(spark, root))


def gap_policy_returns(spark: SparkSession, root: str) -> DataFrame:
    """Change and return under the previous-row and calendar gap policies."""
    return daily.gap_policy_returns(positions(spark, root))


def ticker_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Instrument-level daily open, close, accounts and return."""
    return daily.ticker_daily_prices(positions(spark, root))


# ------------------------------------------------------------ dimensions


def _date_bounds(silver: DataFrame) -> DataFrame:
    return silver.agg(F.min("ingested_date").alias("lo"), F.max("ingested_date").alias("hi"))


def dim_asset_frame(spark: SparkSession, root: str) -> DataFrame:
    """Asset dimension (unwritten): latest mapping plus placeholders for traded tickers."""
    return dimensions.dim_asset(read_table(spark, root, "asset_mapping"), positions(spark, root))


def dim_date_frame(spark: SparkSession, root: str) -> DataFrame:
    """Stored calendar plus the missing days of the snapshots' whole date range (unwritten)."""
    stored = read_table(spark, root, "calendar_stored")
    new_rows = dimensions.calendar_rows_between(_date_bounds(positions(spark, root)))
    return dimensions.merge_calendar(stored, new_rows)


def dim_asset(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the asset dimension in full, report rejected tickers, register it."""
    lake = fresh_lake(spark, "dim-asset")
    mapping = read_table(spark, root, "asset_mapping")
    accepted, rejected = dimensions.mapped_assets(mapping)
    assets = accepted.unionByName(dimensions.placeholder_assets(positions(spark, root), accepted))
    overwrite_table(assets, lake.dim_asset)
    overwrite_table(rejected, lake.rejected_assets)
    register_table(spark, lake.name("dim_asset"), lake.dim_asset)
    return spark.read.parquet(lake.dim_asset)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Extend the stored calendar over the snapshots' range by appending missing days."""
    lake = fresh_lake(spark, "dim-date")
    overwrite_table(read_table(spark, root, "calendar_stored").select(*DIM_DATE_COLUMNS), lake.dim_date)
    stored = spark.read.parquet(lake.dim_date)
    new_rows = dimensions.calendar_rows_between(_date_bounds(positions(spark, root)))
    append_rows(dimensions.missing_calendar_rows(stored, new_rows), lake.dim_date)
    register_table(spark, lake.name("dim_date"), lake.dim_date)
    return spark.read.parquet(lake.dim_date).select(*DIM_DATE_COLUMNS)


def calendar_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored calendar merged with the days 2024-12-25 to 2025-03-10."""
    stored = read_table(spark, root, "calendar_stored")
    return dimensions.merge_calendar(stored, dimensions.calendar_rows(spark, *CALENDAR_MERGE_RANGE))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with asset and calendar attributes.

    Both dimensions are small (instruments, days); AQE turns the joins into
    broadcast joins when their measured size is under the threshold and keeps
    sort-merge joins otherwise.
    """
    fact = fact_positions(spark, root)
    assets = dim_asset_frame(spark, root)
    calendar = dim_date_frame(spark, root)
    joined = fact.join(assets, "ticker", "left").join(calendar, "date_id", "left")
    return joined.select(
        "account_id",
        "ticker",
        "ingested_date",
        "open_price",
        "close_price",
        "daily_return_pct",
        "symbol",
        "sector",
        "asset_type",
        "is_etf",
        "day_name",
        "month_name",
        "is_weekend",
    )


def unmapped_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Traded tickers the latest mapping does not cover."""
    return dimensions.unmapped_tickers(positions(spark, root), read_table(spark, root, "asset_mapping"))


def mapping_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tickers claimed by more than one symbol in a mapping version."""
    return dimensions.mapping_conflicts(read_table(spark, root, "asset_mapping"))


def mapping_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each mapping version added, removed or changed."""
    return dimensions.mapping_changes(read_table(spark, root, "asset_mapping"))


def asset_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per mapping entry of every version."""
    return mapping_asset_rows(read_table(spark, root, "asset_mapping"))


# ------------------------------------------------------------ marks


def current_marks_query(spark: SparkSession, root: str) -> DataFrame:
    """Current mark of each job from the mark log."""
    return current_marks(read_table(spark, root, "job_marks"))


def run_dates_query(spark: SparkSession, root: str) -> DataFrame:
    """Days each job's incremental run would cover today."""
    return run_dates(read_table(spark, root, "job_marks"), TODAY)


def advance_mark(spark: SparkSession, root: str) -> DataFrame:
    """Run both incremental jobs for TODAY and show the marks they leave."""
    lake = fresh_lake(spark, "advance-mark")
    jobs.seed_marks(spark, lake, read_table(spark, root, "job_marks"))
    jobs.bronze_to_silver(spark, lake, read_table(spark, root, "bronze_lines"), TODAY)
    jobs.silver_to_gold(
        spark, lake, positions(spark, root), read_table(spark, root, "asset_mapping"), TODAY
    )
    return current_marks(jobs.read_marks(spark, lake))


# ------------------------------------------------------------ bronze


def bronze_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines table."""
    return read_table(spark, root, "bronze_lines")


def path_date(spark: SparkSession, root: str) -> DataFrame:
    """Dataset, account and folder date of every landed line."""
    return bronze.path_date(bronze_lines(spark, root))


def bronze_scan(spark: SparkSession, root: str) -> DataFrame:
    """Position lines of the scanned days with every leaf as text."""
    return bronze.bronze_scan(bronze_lines(spark, root), BRONZE_SCAN_DAYS)


def conform_silver(spark: SparkSession, root: str) -> DataFrame:
    """All position lines conformed to typed silver rows."""
    return bronze.conform_silver(bronze_lines(spark, root))


def contract_check_query(spark: SparkSession, root: str) -> DataFrame:
    """Contract rules broken by each position line."""
    return contract_check(bronze_lines(spark, root))


def lenient_double(spark: SparkSession, root: str) -> DataFrame:
    """The nine measures of each position line as doubles."""
    return bronze.lenient_measures(bronze_lines(spark, root))


def lenient_utc_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Creation and ingestion stamps of each position line in UTC."""
    return bronze.lenient_timestamps(bronze_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write every unloadable line to the dead-letter table and return it."""
    lake = fresh_lake(spark, "quarantine")
    bad = quarantine_reasons(bronze_lines(spark, root)).select("line_id", "file_path", "reason", "line")
    append_rows(bad, lake.quarantine)
    return spark.read.parquet(lake.quarantine).select("line_id", "file_path", "reason")


def schema_drift_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unknown fields of position lines per landing day."""
    return schema_drift_report(bronze_lines(spark, root))


# ------------------------------------------------------------ silver scans


def partition_scan(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of the requested landing days only."""
    return silver_scans.partition_scan(positions(spark, root), PARTITION_SCAN_DAYS)


def lookback_scan(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of a run's days plus the lookback day."""
    rows = silver_scans.lookback_scan(positions(spark, root), *LOOKBACK_RUN)
    return rows.select(
        "account_id", "ticker", "ingested_date", "ingested_timestamp", "current_price", "quantity", "current_value", "is_lookback"
    )


# ------------------------------------------------------------ payloads and landing


def payloads(spark: SparkSession, root: str) -> DataFrame:
    """The fetched payloads table."""
    return read_table(spark, root, "payloads")


def payload_records_query(spark: SparkSession, root: str) -> DataFrame:
    """Records split from each payload body."""
    return payload_records(payloads(spark, root)).select(
        "capture_id", "dataset", F.col("record_index").cast("int").alias("record_index"), "record"
    )


def payload_dead_letters_query(spark: SparkSession, root: str) -> DataFrame:
    """Payloads that yield no landing, with the reason."""
    return payload_dead_letters(payloads(spark, root)).select("capture_id", "dataset", "response_shape", "reason")


def capture_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bronze object key of each payload."""
    p = payloads(spark, root)
    return p.select("capture_id", capture_key(F.col("dataset"), F.col("account_id"), F.col("captured_at")).alias("file_key"))


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed record counts per dataset and in total."""
    return jobs.ingest_counts(payloads(spark, root))


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land every payload into a fresh bronze folder and return the landed records."""
    lake = fresh_lake(spark, "land-bronze")
    jobs.land_bronze(spark, lake, payloads(spark, root))
    return landed_rows(spark, lake)


def landed_rows(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """All records that a lake's bronze holds."""
    return bronze.read_landed(spark, lake.bronze).select(
        "capture_id", "account_id", "dataset", "record_index", "ingested_timestamp", "ingested_date", "record"
    )


def payloads_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Carry all payloads through bronze and silver to the star schema; returns the fact."""
    lake = seeded_gold_lake(spark, root, "payloads-to-gold")
    run = jobs.payloads_to_gold(spark, lake, payloads(spark, root), read_table(spark, root, "asset_mapping"))
    return _fact_days(spark, lake, run)


# ------------------------------------------------------------ batch jobs


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Incremental silver load for TODAY from the stored marks; returns the written silver."""
    lake = fresh_lake(spark, "bronze-to-silver")
    jobs.seed_marks(spark, lake, read_table(spark, root, "job_marks"))
    run = jobs.bronze_to_silver(spark, lake, bronze_lines(spark, root), TODAY)
    return _silver_days(spark, lake, run)


def bronze_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Reload silver for the backfill range; the mark is untouched."""
    lake = fresh_lake(spark, "bronze-backfill")
    run = jobs.bronze_backfill(spark, lake, bronze_lines(spark, root), *BRONZE_BACKFILL, TODAY)
    return _silver_days(spark, lake, run)


def _silver_days(spark: SparkSession, lake: Lakehouse, run: jobs.RunResult) -> DataFrame:
    if not run.wrote:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return silver_scans.range_scan(jobs.read_silver(spark, lake), run.first_day, run.last_day)


def seeded_gold_lake(spark: SparkSession, root: str, name: str) -> Lakehouse:
    """A fresh lake holding the stored mark log and calendar, as earlier runs left them."""
    lake = fresh_lake(spark, name)
    jobs.seed_marks(spark, lake, read_table(spark, root, "job_marks"))
    overwrite_table(read_table(spark, root, "calendar_stored").select(*DIM_DATE_COLUMNS), lake.dim_date)
    return lake


def _fact_days(spark: SparkSession, lake: Lakehouse, run: jobs.RunResult) -> DataFrame:
    if not run.wrote:
        return spark.createDataFrame([], FACT_SCHEMA)
    return jobs.read_fact(spark, lake, run.first_day, run.last_day)


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Incremental gold run for TODAY from the stored marks and calendar."""
    lake = seeded_gold_lake(spark, root, "silver-to-gold")
    run = jobs.silver_to_gold(spark, lake, positions(spark, root), read_table(spark, root, "asset_mapping"), TODAY)
    return _fact_days(spark, lake, run)


def gold_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild gold for the backfill range; the mark is untouched."""
    lake = seeded_gold_lake(spark, root, "gold-backfill")
    run = jobs.gold_backfill(
        spark, lake, positions(spark, root), read_table(spark, root, "asset_mapping"), *GOLD_BACKFILL, TODAY
    )
    return _fact_days(spark, lake, run)


def combined_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One run from landed lines through silver to gold."""
    lake = seeded_gold_lake(spark, root, "combined-refresh")
    run = jobs.combined_refresh(
        spark, lake, bronze_lines(spark, root), read_table(spark, root, "asset_mapping"), TODAY
    )
    return _fact_days(spark, lake, run)


def daily_runs_replay(spark: SparkSession, root: str) -> DataFrame:
    """The fact left by one incremental gold run per day over the span, from no mark."""
    lake = fresh_lake(spark, "daily-runs-replay")
    overwrite_table(read_table(spark, root, "calendar_stored").select(*DIM_DATE_COLUMNS), lake.dim_date)
    fact = jobs.replay_daily_runs(
        spark, lake, positions(spark, root), read_table(spark, root, "asset_mapping"), *REPLAY_SPAN
    )
    return fact.select(
        "account_id", "ticker", "ingested_date", "close_price", "open_price", "price_change", "daily_return_pct", "date_id"
    )


# ------------------------------------------------------------ run log


def ingest_error_windows(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute periods with ingestion errors."""
    prepare(spark)
    return error_windows(read_table(spark, root, "run_log"))
