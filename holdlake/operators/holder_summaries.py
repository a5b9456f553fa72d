"""How many accounts held a ticker over a month or longer, from small summaries of each day.

A summary is a theta sketch of the day's accounts.  It stays exact for thousands
of accounts, and sketches of several days can be united, so a span is answered
without reading its snapshots again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.sinks.tables import overwrite_partitions

# 2 ** 14 accounts are counted exactly; above that the standard error is 0.8 %.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "ticker string, accounts binary, ingested_date date"


def store_holder_summaries(silver: DataFrame, path: str) -> None:
    """Write one summary per ticker for each day in ``silver``; days that it doesn't hold stay as they are."""
    held = silver.where(F.col("ticker").isNotNull()).groupBy("ingested_date", "ticker")
    overwrite_partitions(held.agg(F.theta_sketch_agg("account_id", SKETCH_SIZE).alias("accounts")), path, order=("ticker",))


def read_holder_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def holders_over_span(summaries: DataFrame) -> DataFrame:
    """Per ticker and calendar month, and over all days: distinct accounts, and days with any."""
    together = F.theta_union_agg("accounts", SKETCH_SIZE).alias("accounts")
    months = summaries.groupBy(F.date_format("ingested_date", "yyyy-MM").alias("span"), "ticker").agg(together, F.count("*").alias("days"))
    whole = months.groupBy(F.lit("all").alias("span"), "ticker").agg(together, F.sum("days").alias("days"))
    return months.union(whole).select("span", "ticker", F.theta_sketch_estimate("accounts").cast("long").alias("approx_accounts"), "days")


# DuckDB formulation with exact counts.
HOLDERS_OVER_SPAN_SQL = """
SELECT span, ticker, count(DISTINCT account_id) AS approx_accounts, count(DISTINCT ingested_date) AS days
FROM (SELECT *, unnest([strftime(ingested_date, '%Y-%m'), 'all']) AS span FROM positions WHERE ticker IS NOT NULL)
GROUP BY span, ticker
"""
