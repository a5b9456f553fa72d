"""Instruments held jointly, against counting every set of tickers."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from holdlake.operators.baskets import last_holdings, tickers_held_together

DAY = dt.date(2025, 3, 1)


def test_sets_match_counting_all_of_them(spark):
    held = {n: {t for i, t in enumerate(["A", "B", "a", "B ", "Z", "Ä"]) if (n * 7 + i * 5) % (i + 2) < 2} for n in range(66)}
    rows = [(n, sorted(tickers)) for n, tickers in held.items()]
    found = tickers_held_together(spark.createDataFrame(rows, "account_id long, tickers array<string>"), min_percent=20).collect()
    share = lambda items: sum(set(items) <= tickers for tickers in held.values()) / len(held)
    names = sorted(set().union(*held.values()), key=str.encode)
    expected = {x: share(x) for size in range(2, 7) for x in combinations(names, size) if share(x) * 66 >= 14}
    assert len(expected) > 5 and len(found) == len(expected)
    for row in found:
        chance = 1.0
        for ticker in row["tickers"]:
            chance *= share([ticker])
        assert abs(row["share"] - expected[tuple(row["tickers"])]) < 1e-12 and row["accounts"] == round(66 * row["share"])
        assert abs(row["lift"] - row["share"] / chance) < 1e-9


def test_only_the_last_day_counts_and_too_few_accounts_give_nothing(spark):
    rows = [(1, "A", DAY, 1.0), (1, "B", DAY + dt.timedelta(1), 2.0), (1, "C", DAY + dt.timedelta(1), 0.0), (2, "A", DAY, None), (3, "A", DAY, 1.0)]
    fact = spark.createDataFrame(rows, "account_id long, ticker string, ingested_date date, quantity double")
    holdings = last_holdings(fact)
    assert {r["account_id"]: r["tickers"] for r in holdings.collect()} == {1: ["B"], 3: ["A"]}
    assert tickers_held_together(holdings).count() == 0
    assert tickers_held_together(holdings.limit(0)).count() == 0
