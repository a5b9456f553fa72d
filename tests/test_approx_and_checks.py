"""Approximate queries within their stated error bounds; schedule slots; line checks."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from holdlake.operators.activity import missed_schedule_slots
from holdlake.operators.bronze_quality import contract_check, schema_drift_report
from holdlake.plans import analytics
from holdlake.schemas import SILVER_SCHEMA
from tests.compare import duck_rows


def test_approx_holders_within_bounds(spark, sf001):
    got = {(r["ticker"], r["ingested_date"]): (r["approx_accounts"], r["rows"]) for r in analytics.approx_holders_per_ticker(spark, sf001).collect()}
    _, exact = duck_rows(sf001, "SELECT ticker, ingested_date, count(DISTINCT account_id), count(*) FROM positions WHERE ticker IS NOT NULL GROUP BY ALL")
    assert len(got) == len(exact)
    for t, d, n, rows in exact:
        approx, r = got[(t, d)]
        assert r == rows
        assert approx == n if n <= 100 else abs(approx - n) <= 0.05 * n


def _rank_ok(values, v, target_rank, n):
    s = sorted(values)
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    slack = max(1, math.floor(0.01 * n))
    return v in s and lo - slack <= target_rank <= hi + slack


def test_approx_return_quantiles_are_actual_returns_near_their_ranks(spark, sf001):
    prices = analytics._prices(spark, sf001)
    returns = {}
    for r in prices.where(F.col("daily_return").isNotNull()).collect():
        returns.setdefault(r["ingested_date"], []).append(r["daily_return"])
    for r in analytics.approx_return_quantiles(spark, sf001).collect():
        vals = returns[r["ingested_date"]]
        n = len(vals)
        assert r["tickers"] == n
        for col, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert _rank_ok(vals, r[col], math.ceil(p * n), n), (r["ingested_date"], col)


def test_implied_fx_rate_is_a_median_ratio(spark, sf001):
    pos = analytics.positions(spark, sf001)
    ok = pos.where(
        F.col("asset_currency").isNotNull() & F.col("account_currency").isNotNull()
        & (F.col("quantity") > 0) & (F.col("current_price") > 0) & (F.col("current_value") > 0)
    ).withColumn("ratio", F.col("current_value") / (F.col("quantity") * F.col("current_price")))
    groups = {}
    for r in ok.collect():
        groups.setdefault((r["asset_currency"], r["account_currency"], r["ingested_date"]), []).append(r["ratio"])
    got = analytics.implied_fx_rates(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["asset_currency"], r["account_currency"], r["ingested_date"])]
        assert r["rows"] == len(vals)
        assert _rank_ok(vals, r["implied_rate"], math.ceil(len(vals) / 2), len(vals))


def test_top_held_tickers(spark, sf001):
    got = analytics.approx_top_held_tickers(spark, sf001).collect()
    _, exact = duck_rows(sf001, "SELECT ticker, count(*) n FROM positions WHERE ticker IS NOT NULL GROUP BY ticker ORDER BY n DESC, ticker")
    counts = dict(exact)
    total = sum(counts.values())
    assert [r["rank"] for r in got] == list(range(1, min(20, len(counts)) + 1))
    twentieth = exact[min(20, len(exact)) - 1][1]
    names = {r["ticker"] for r in got}
    for r in got:
        assert abs(r["approx_rows"] - counts[r["ticker"]]) <= 0.001 * total
        assert counts[r["ticker"]] >= twentieth - 0.002 * total
    for t, n in counts.items():
        if n > twentieth + 0.002 * total:
            assert t in names


def test_schedule_slots_follow_dublin_time(spark):
    def row(day, hh, mm):
        vals = {f.name: None for f in SILVER_SCHEMA.fields}
        vals.update(account_id=1, ticker="A", ingested_date=day, ingested_timestamp=dt.datetime.combine(day, dt.time(hh, mm)))
        return tuple(vals[f.name] for f in SILVER_SCHEMA.fields)

    # Made-up captures: winter time on March 29 (UTC = Dublin), summer time on March 31 (UTC = Dublin - 1h).
    rows = [
        row(dt.date(2025, 3, 29), 8, 25), row(dt.date(2025, 3, 29), 13, 20), row(dt.date(2025, 3, 29), 17, 1),
        row(dt.date(2025, 3, 31), 7, 20), row(dt.date(2025, 3, 31), 13, 20), row(dt.date(2025, 3, 31), 15, 50),
    ]
    got = {(r["slot_date"], r["slot_local"]): r["slot_utc"] for r in missed_schedule_slots(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()}
    assert got == {
        (dt.date(2025, 3, 29), "16:30"): dt.datetime(2025, 3, 29, 16, 30),
        (dt.date(2025, 3, 30), "08:20"): dt.datetime(2025, 3, 30, 7, 20),
        (dt.date(2025, 3, 30), "13:20"): dt.datetime(2025, 3, 30, 12, 20),
        (dt.date(2025, 3, 30), "16:30"): dt.datetime(2025, 3, 30, 15, 30),
        (dt.date(2025, 3, 31), "13:20"): dt.datetime(2025, 3, 31, 12, 20),
    }


LINES = [
    (1, "bronze/positions/7/2025/03/01/p.json",
     '{"instrument": {"ticker": "A", "isin": "X1"}, "createdAt": "2023-06-01T10:00:00.000+03:00", "quantity": 2, "ingested_date": "2025-03-01"}'),
    (2, "bronze/positions/7/2025/03/01/p.json", '{"createdAt": "yesterday", "quantity": "2", "extra": 1}'),
    (3, "bronze/positions/7/2025/03/01/p.json", '{"instrument": {"ticker": null, "isin": "X", "x": 1}, "quantity": 1.5'),
    (4, "bronze/positions/7/2025/03/01/p.json", '{"instrument": "A", "createdAt": "2023-06-01T10:00:00.000+03:00", "quantity": 1.5}'),
]


def test_contract_check_rules(spark):
    lines = spark.createDataFrame(LINES, "line_id long, file_path string, line string")
    got = {r["line_id"]: (list(r["violations"]), r["valid"]) for r in contract_check(lines).collect()}
    assert got == {
        1: ([], True),
        2: (["instrument", "instrument.ticker", "instrument.isin", "createdAt", "quantity"], False),
        3: (["line"], False),
        4: (["instrument", "instrument.ticker", "instrument.isin"], False),
    }


def test_schema_drift_counts_missing_and_unknown_fields(spark):
    lines = spark.createDataFrame(LINES[:2], "line_id long, file_path string, line string")
    got = {(r["field"], r["kind"]): r["lines"] for r in schema_drift_report(lines).collect()}
    assert got[("extra", "unknown")] == 1
    assert got[("instrument", "missing")] == 1
    assert got[("instrument.currency", "missing")] == 2
    assert got[("walletImpact.fxImpact", "missing")] == 2
    assert ("ingested_date", "missing") in got and got[("ingested_date", "missing")] == 1
    assert ("quantity", "missing") not in got
