"""Reports over validity ranges, outages, rates and stored summaries, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from holdlake.operators import asset_history, errors, holder_summaries, valuation

DAY = dt.date(2025, 3, 1)
ENTRY = "struct<broker_ticker: string, name: string, sector: string, industry: string, asset_type: string>"


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-03-{text}+00:00")


def test_attributes_follow_the_mapping_of_the_day(spark):
    energy, tech = ("T", "Tee", "Energy", "Oil", "stock"), ("T", "Tee", "Tech", "Chips", "etf")
    versions = [
        (1, at("02T10:00"), {"S": energy}),
        (2, at("03T09:00"), {"S": energy, "U": ("U", "U", "Tech", "Chips", "stock")}),
        (3, at("05T08:00"), {}),  # replaced on the same day
        (4, at("05T23:59"), {"S": tech}),
        (5, at("07T00:00"), {"S": tech, "R": tech}),  # two symbols claim the ticker
        (6, at("08T00:00"), {"S": tech}),
    ]
    mapping = spark.createDataFrame(versions, f"version long, published_at timestamp, assets map<string, {ENTRY}>")
    history = asset_history.asset_history(mapping)
    ranges = [(r["sector"], r["valid_from"].day, r["valid_to"].isoformat()) for r in history.where("ticker = 'T'").orderBy("valid_from").collect()]
    assert ranges == [("Energy", 2, "2025-03-04"), ("Tech", 5, "2025-03-06"), ("Tech", 8, "9999-12-31")]

    fact = spark.createDataFrame([(1, "T", day(n), 5.0) for n in range(8)] + [(1, "t", day(7), None)], "account_id long, ticker string, ingested_date date, current_value double")
    rows = asset_history.asset_attributes_at_date(fact, mapping, history).orderBy("ingested_date", "ticker").collect()
    assert [(r["mapping_version"], r["sector"], r["is_etf"]) for r in rows] == [
        (None, "Unknown", False),
        (1, "Energy", False),
        (2, "Energy", False),
        (2, "Energy", False),
        (4, "Tech", True),
        (4, "Tech", True),
        (5, "Unknown", False),
        (6, "Tech", True),
        (6, "Unknown", False),
    ]


def test_outages_cross_midnight_and_end_after_the_pause(spark):
    rows = [
        ("a", "01T23:50:00", 1), ("a", "01T23:50:00", 1), ("b", "02T00:05:00", 0), ("c", "02T00:19:59", 2), ("d", "02T00:49:58", 3),
        ("e", "02T01:19:58", 4), ("f", "02T01:20:00", None), ("g", "04T12:00:00", 1),
    ]
    log = spark.createDataFrame([(i, at(ts), n) for i, ts, n in rows], "invocation_id string, ts timestamp, errors long")
    found = [tuple(r)[2:] for r in errors.failure_sessions(log).orderBy("outage_start").select("outage_start", "outage_end", "failures", "errors", "invocations").collect()]
    assert found == [(3, 6, 4), (1, 4, 1), (1, 1, 1)]
    assert errors.failure_sessions(log.limit(0)).count() == 0


def test_rates_are_lower_medians_and_last_until_the_next(spark):
    columns = "account_id long, ticker string, ingested_date date, ingested_timestamp timestamp, account_currency string, asset_currency string, quantity double, current_price double, current_value double"
    quote = lambda n, rate: (1, f"Q{rate}", day(n), at("01T10:00"), "EUR", "USD", 2.0, 5.0, 10.0 * rate)
    rows = [quote(1, 0.8), quote(1, 0.9), quote(1, 0.7), quote(1, 0.95), quote(4, 0.5)]
    rows += [(2, "X", day(n), None, "USD", "USD", 1.0, 100.0, 100.0) for n in (0, 1, 3, 4)] + [(2, "Y", day(3), None, "GBP", "GBP", 1.0, 1.0, 1.0), (2, "Z", day(3), None, None, None, None, None, None)]
    found = valuation.value_in_one_currency_daily(spark.createDataFrame(rows, columns)).where("account_id = 2").orderBy("ingested_date").collect()
    assert [(r["holdings"], r["value_eur"], r["left_out"]) for r in found] == [(1, None, 1), (1, 80.0, 0), (3, 80.0, 2), (1, 50.0, 0)]


def test_a_new_day_adds_its_summaries_alone(spark, tmp_path):
    rows = [(account, "T", day(n)) for n in (0, 1, 31) for account in range(n, 30_000 if n == 31 else 90)]
    silver = spark.createDataFrame(rows, "account_id long, ticker string, ingested_date date")
    path = str(tmp_path / "summaries")
    holder_summaries.store_holder_summaries(silver.where(f"ingested_date < '{day(31)}'"), path)
    files = lambda: {f: f.stat().st_mtime_ns for f in Path(path).glob("*/*.parquet")}
    before = files()
    holder_summaries.store_holder_summaries(silver.where(f"ingested_date = '{day(31)}'"), path)
    assert before.items() < files().items()
    found = {r["span"]: r for r in holder_summaries.holders_over_span(holder_summaries.read_holder_summaries(spark, path)).collect()}
    assert (found["2025-03"]["approx_accounts"], found["2025-03"]["days"], found["all"]["days"]) == (90, 2, 3)
    assert abs(found["all"]["approx_accounts"] - 30_000) < 0.05 * 30_000
