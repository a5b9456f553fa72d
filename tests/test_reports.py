"""Reports over small made-up holdings, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest

from holdlake.operators import dimensions, history, performance, portfolio

D = lambda day, month=1: dt.date(2024, month, day)
FACT = (
    "account_id long, ticker string, ingested_date date, quantity double, current_value double, "
    "total_cost double, unrealized_profit_loss double, fx_impact double"
)
PRICES = "ticker string, ingested_date date, open_price double, close_price double, daily_return double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def fact(spark):
    # A is opened, enlarged, unknown for a day, reduced, sold on the 6th and bought back on the 7th.
    return spark.createDataFrame(
        [
            (1, "A", D(1), 10.0, 100.0, 80.0, 20.0, 1.0),
            (1, "A", D(2), 20.0, 220.0, 180.0, 40.0, 3.0),
            (1, "A", D(3), None, None, 180.0, None, None),
            (1, "A", D(5), 5.0, 60.0, 45.0, 15.0, 2.0),
            (1, "A", D(7), 1.0, 12.0, 12.0, 0.0, None),
            *[(1, "B", D(day), 1.0, 100.0, 100.0, 0.0, None) for day in (1, 2, 3, 5, 6, 7)],
        ],
        FACT,
    )


def test_holding_periods_end_where_a_captured_day_lacks_the_ticker(fact):
    got = rows(history.holding_periods(fact, fact).where("ticker = 'A'").select("period_start", "period_end", "active_days"), "period_start")
    assert got == [(D(1), D(2), 2), (D(5), D(5), 1), (D(7), D(7), 1)]


def test_position_changes_skip_unknown_quantities(fact):
    got = rows(history.position_changes(fact).where("ticker = 'A'").drop("account_id", "ticker"), "ingested_date")
    assert got == [
        (D(1), "opened", None, 10.0, None),
        (D(2), "increased", 10.0, 20.0, 10.0),
        (D(5), "decreased", 20.0, 5.0, -15.0),
        (D(7), "decreased", 5.0, 1.0, -4.0),
    ]


def test_inferred_sales_and_the_returns_built_on_them(fact):
    sales = performance.inferred_sales(fact, fact)
    assert rows(sales.drop("account_id"), "ingested_date") == [
        ("A", D(5), D(2), 15.0, 135.0, 165.0, 30.0, False),
        ("A", D(6), D(5), 5.0, 45.0, 60.0, 15.0, True),
    ]
    got = {r["ingested_date"]: (r["net_invested"], r["gain"], r["daily_return"]) for r in performance.portfolio_returns_daily(fact, sales).collect()}
    # On the 2nd, 100 more were invested and the value rose by 120; on the 6th, A left at its value.
    assert got[D(2)] == (100.0, 20.0, 20.0 / 250.0)
    assert got[D(6)] == (-60.0, 0.0, 0.0)
    assert got[D(1)] == got[D(3)] == got[D(5)] == (None, None, None)


def test_a_row_of_unknown_ticker_hides_a_sale(spark):
    day = lambda ticker, d: (1, ticker, D(d), 2.0, 20.0, 10.0, 10.0, None)
    silver = spark.createDataFrame([day("A", 1), day("B", 1), day("B", 2), day(None, 2), day("B", 3)], FACT)
    sales = performance.inferred_sales(silver, silver.where("ticker IS NOT NULL"))
    assert rows(sales.select("ticker", "ingested_date", "previous_date", "closed"), "ticker") == [("A", D(3), D(1), True)]


def test_profit_parts_add_up_or_are_all_missing(fact):
    got = rows(performance.profit_attribution_daily(fact).where("ticker = 'A'").drop("account_id", "ticker"), "ingested_date")
    assert got == [(D(1), None, None, None), (D(2), 20.0, 18.0, 2.0), (D(3), None, None, None), (D(5), None, None, None), (D(7), None, None, None)]


def test_sector_weights_drift_and_concentration(spark, fact):
    mapped = spark.createDataFrame([("A", None)], "ticker string, sector string")
    two_days = fact.where(fact.ingested_date.isin(D(5), D(6)))
    weights = portfolio.sector_allocation_daily(two_days, mapped)
    assert rows(weights.select("ingested_date", "sector", "current_value", "weight"), "ingested_date", "sector") == [
        (D(5), None, 60.0, 0.375), (D(5), "Unknown", 100.0, 0.625), (D(6), "Unknown", 100.0, 1.0)
    ]
    assert rows(performance.sector_drift(weights).drop("account_id"), "sector") == [
        (D(6), None, D(5), 0.375, 0.0, -0.375), (D(6), "Unknown", D(5), 0.625, 1.0, 0.375)
    ]
    top = portfolio.concentration_daily(two_days).orderBy("ingested_date").first()
    assert (top["positions"], top["total_value"], top["top_ticker"], top["top_share"]) == (2, 160.0, "B", 0.625)
    assert top["hhi"] == pytest.approx(0.375**2 + 0.625**2)


def test_mapping_changes_name_the_fields(spark):
    entry = lambda ticker, sector: (ticker, "n", sector, "i", "stock")
    fields = "struct<broker_ticker string, name string, sector string, industry string, asset_type string>"
    versions = [(1, {"A": entry("a", None), "B": entry("b", "s"), "C": entry("c", None)}), (3, {"A": entry("x", "s"), "C": entry("c", None), "D": entry("d", "s")})]
    mapping = spark.createDataFrame(versions, f"version long, assets map<string, {fields}>")
    assert rows(dimensions.mapping_changes(mapping).select("version", "symbol", "change_type", "changed_fields"), "symbol") == [
        (3, "A", "changed", ["broker_ticker", "sector"]), (3, "B", "removed", []), (3, "D", "added", [])
    ]


# Prints what depends on instants, for a process in the time zone that its environment names.
ZONED = """
import datetime as dt, sys, tempfile
from pyspark.sql import SparkSession
from holdlake.operators.marks import current_marks
from holdlake.plans import analytics, jobs
from holdlake.plans.core import fresh_lake
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", tempfile.mkdtemp()).config("spark.sql.warehouse.dir", tempfile.mkdtemp()).getOrCreate()
held = analytics.asof_holdings(spark, sys.argv[1])
print("held", held.selectExpr("count(*)", "max(unix_micros(capture_at))", "sum(hash(account_id, ticker))").first()[:])
lake = fresh_lake(spark, "zoned")
jobs.advance_marks(spark, lake, ["a"], dt.date(2025, 3, 1))
late = dt.datetime.now().timestamp() - jobs.read_marks(spark, lake).selectExpr("unix_micros(committed_at) / 1e6").first()[0]
print("mark", 0 <= late < 300)
"""


def test_instants_do_not_depend_on_the_local_time_zone(sf0001):
    said = []
    for zone in ("UTC", "America/New_York"):
        run = subprocess.run([sys.executable, "-c", ZONED, sf0001], env={**os.environ, "TZ": zone}, capture_output=True, text=True, timeout=180, check=True)
        said.append([line for line in run.stdout.splitlines() if line.startswith(("held", "mark"))])
    assert said[0] == said[1] and said[0][1] == "mark True"
