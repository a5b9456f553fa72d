"""Return clustering recovers instruments that move together."""

from __future__ import annotations

import datetime as dt
import random

from holdlake.operators.clusters import return_clusters


def test_clusters_recover_two_return_factors(spark):
    rng = random.Random(11)
    days = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(40)]
    factors = {g: [rng.gauss(0, 0.02) for _ in days] for g in ("a", "b")}
    rows = []
    truth = {}
    # Made-up instruments: ten follow factor a, ten follow factor b, each with small noise.
    for g in ("a", "b"):
        for i in range(10):
            ticker = f"{g.upper()}{i:02d}"
            truth[ticker] = g
            for d, f in zip(days, factors[g]):
                rows.append((ticker, d, f * rng.uniform(0.5, 2.0) + rng.gauss(0, 0.002)))
    # An instrument with a single return has no cluster.
    rows += [("THIN", days[0], 0.01)]
    prices = spark.createDataFrame(rows, "ticker string, ingested_date date, daily_return double")
    got = {r["ticker"]: r["cluster"] for r in return_clusters(prices, k=2).collect()}
    assert got.pop("THIN") is None
    assert set(got) == set(truth)
    by_group = {g: {got[t] for t, tg in truth.items() if tg == g} for g in ("a", "b")}
    assert len(by_group["a"]) == 1 and len(by_group["b"]) == 1 and by_group["a"] != by_group["b"]
