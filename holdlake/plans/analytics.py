"""Named analytical queries over the snapshots: portfolio, activity, history, market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from holdlake.operators import accounts, activity, approx, asset_history, baskets, clusters, errors, history, holder_summaries, market, performance, portfolio, valuation
from holdlake.operators import daily
from holdlake.operators.dimensions import mapped_assets, mapping_conflicts
from holdlake.plans.core import bronze_lines, dim_asset_frame, positions, read_table
from holdlake.session import new_run_dir
from holdlake.sinks.tables import overwrite_table

AS_OF = dt.datetime(2025, 4, 15, 12, tzinfo=dt.timezone.utc)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return daily.fact_positions(positions(spark, root))


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return daily.ticker_daily_prices(positions(spark, root))


def portfolio_value_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day: value, cost, profit and profit ratio."""
    return portfolio.portfolio_value_daily(_fact(spark, root))


def sector_allocation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account, day and sector: value and weight."""
    return portfolio.sector_allocation_daily(_fact(spark, root), mapped_assets(read_table(spark, root, "asset_mapping"))[0])


def currency_exposure_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account, day and instrument currency: value, FX impact and weight."""
    return portfolio.currency_exposure_daily(_fact(spark, root))


def concentration_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day: top position share and HHI."""
    return portfolio.concentration_daily(_fact(spark, root))


def holders_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and day: holders and total quantity."""
    return portfolio.holders_per_ticker(_fact(spark, root))


def unmapped_exposure_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows, tickers and value in unmapped tickers."""
    return portfolio.unmapped_exposure_daily(_fact(spark, root), dim_asset_frame(spark, root))


def account_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: accounts, captures, rows, first and last seen accounts."""
    return activity.account_activity_daily(positions(spark, root))


def capture_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day of its span: captures and missing scheduled ones."""
    return activity.capture_completeness(positions(spark, root))


def missed_schedule_slots(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled capture slots with no snapshot."""
    return activity.missed_schedule_slots(positions(spark, root))


def duplicate_snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Account-days with snapshot rows landed more than once."""
    return activity.duplicate_snapshot_audit(positions(spark, root))


def late_snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Captures landed on another day than their own timestamp."""
    return activity.late_snapshot_audit(positions(spark, root))


def holding_periods(spark: SparkSession, root: str) -> DataFrame:
    """Continuous holding periods per account and ticker."""
    silver = positions(spark, root)
    return history.holding_periods(silver, daily.fact_positions(silver))


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Days a position was opened, increased or decreased."""
    return history.position_changes(_fact(spark, root))


def asof_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Each account's holdings as of AS_OF."""
    return history.asof_holdings(positions(spark, root), AS_OF)


def top_daily_movers(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ten largest gainers and losers."""
    return market.top_daily_movers(_prices(spark, root))


def cumulative_return(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's return from first to last close."""
    return market.cumulative_return(_prices(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's largest fall from a running peak."""
    return market.max_drawdown(_prices(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Volatility of daily returns over the last twenty rows."""
    return market.rolling_volatility(_prices(spark, root))


def moving_average_close(spark: SparkSession, root: str) -> DataFrame:
    """Average close over the trailing five and twenty days."""
    return market.moving_average_close(_prices(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and month: open, close, range, days and return."""
    return market.monthly_summary(_prices(spark, root))


def market_beta(spark: SparkSession, root: str) -> DataFrame:
    """Beta and correlation of each instrument against the most held one."""
    silver = positions(spark, root)
    return market.market_beta(daily.ticker_daily_prices(silver), market.most_held_ticker(silver))


def approx_holders_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per ticker and day."""
    return approx.approx_holders_per_ticker(positions(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile returns per day."""
    return approx.approx_return_quantiles(_prices(spark, root))


def approx_top_held_tickers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty tickers with the most snapshot rows."""
    return approx.approx_top_held_tickers(positions(spark, root))


def implied_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Median implied exchange rate per currency pair and day."""
    return approx.implied_fx_rates(positions(spark, root))


def return_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of instruments with similar daily returns."""
    return clusters.return_clusters(_prices(spark, root))


def account_balances_daily(spark: SparkSession, root: str) -> DataFrame:
    """Closing balances per account and day from the landed account captures."""
    return accounts.account_balances_daily(bronze_lines(spark, root))


def balance_reconciliation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day: reported invested value against the positions landed."""
    return accounts.balance_reconciliation_daily(bronze_lines(spark, root))


def inferred_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales read from positions that shrank or vanished, with their profit."""
    silver = positions(spark, root)
    return performance.inferred_sales(silver, daily.fact_positions(silver))


def portfolio_returns_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day: gain and return net of money put in or taken out."""
    return performance.portfolio_returns_daily(_fact(spark, root), inferred_sales(spark, root))


def profit_attribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each position's change in profit, split into price and exchange-rate parts."""
    return performance.profit_attribution_daily(_fact(spark, root))


def sector_drift(spark: SparkSession, root: str) -> DataFrame:
    """Change of each account's sector weights from one captured day to the next."""
    return performance.sector_drift(sector_allocation_daily(spark, root))


def asset_attributes_at_date(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact with the asset attributes valid on its day, so later corrections of the mapping don't rewrite history.

    Writes the history of all tickers, and beside it the tickers that several
    symbols of a version claim.
    """
    mapping, tables = read_table(spark, root, "asset_mapping"), new_run_dir(spark, "asset-history")
    history = asset_history.asset_history(mapping)
    overwrite_table(history, f"{tables}/history")
    overwrite_table(mapping_conflicts(mapping), f"{tables}/rejected")
    stored = spark.read.schema(history.schema).parquet(f"{tables}/history")
    return asset_history.asset_attributes_at_date(_fact(spark, root), mapping, stored)


def value_in_one_currency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day: value of all holdings in euros, at the latest rate known by then."""
    return valuation.value_in_one_currency_daily(positions(spark, root))


def holders_over_span(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month, and over all time: accounts that held it, from stored summaries of each day."""
    path = new_run_dir(spark, "holder-summaries")
    holder_summaries.store_holder_summaries(positions(spark, root), path)
    return holder_summaries.holders_over_span(holder_summaries.read_holder_summaries(spark, path))


def tickers_held_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of instruments that many accounts hold jointly, and how much more often than by chance."""
    path = new_run_dir(spark, "last-holdings")
    overwrite_table(baskets.last_holdings(_fact(spark, root)), path)
    return baskets.tickers_held_together(spark.read.parquet(path))


def failure_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Outages of the ingestion, each from its first to its last failed invocation."""
    return errors.failure_sessions(read_table(spark, root, "run_log"))
