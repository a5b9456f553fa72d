"""Small hand-computed cases: daily fact, calendar, parsing, payload shapes, date windows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from holdlake.functions.calendar import calendar_attributes
from holdlake.functions.parsing import lenient_double, lenient_utc_timestamp
from holdlake.operators.daily import fact_positions
from holdlake.operators.dimensions import calendar_rows, dim_asset, merge_calendar
from holdlake.operators.marks import backfill_days, current_marks, incremental_days
from holdlake.schemas import SILVER_SCHEMA
from holdlake.sources.payloads import payload_dead_letters, payload_records

D = dt.date
T = dt.datetime


def _snapshot(ticker, day, time, price, cost, profit, fx):
    ts = None if time is None else T.combine(day, dt.time.fromisoformat(time))
    return {
        "account_id": 1,
        "ticker": ticker,
        "ingested_date": day,
        "ingested_timestamp": ts,
        "current_price": price,
        "total_cost": cost,
        "unrealized_profit_loss": profit,
        "fx_impact": fx,
    }


# Made-up snapshots covering nulls, zero prices, gaps and NULL timestamps.
GOLDEN = [
    ("AAA", D(2024, 1, 1), "08:20", 100.0, 200.0, 0.0, 1.5),
    ("AAA", D(2024, 1, 1), "13:20", 104.0, 200.0, 8.0, 2.0),
    ("AAA", D(2024, 1, 1), "16:30", 110.0, 200.0, 20.0, None),
    ("AAA", D(2024, 1, 2), "08:20", None, 200.0, None, None),
    ("AAA", D(2024, 1, 2), "16:30", 121.0, 200.0, 42.0, None),
    ("AAA", D(2024, 1, 4), "16:30", 242.0, 200.0, 284.0, 3.0),
    ("BBB", D(2024, 1, 1), "16:30", 0.0, 0.0, 0.0, None),
    ("BBB", D(2024, 1, 2), "16:30", 5.0, 0.0, 5.0, None),
    ("CCC", D(2024, 1, 1), "08:20", 7.0, 10.0, -3.0, None),
    ("CCC", D(2024, 1, 1), None, 9.0, 10.0, -1.0, None),
    (None, D(2024, 1, 1), "08:20", 1.0, 1.0, 0.0, None),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for g in GOLDEN:
        base = {f.name: None for f in SILVER_SCHEMA.fields}
        base.update(_snapshot(*g))
        rows.append(tuple(base[f.name] for f in SILVER_SCHEMA.fields))
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def _by_key(df):
    return {(r["ticker"], r["ingested_date"]): r for r in df.collect()}


def test_daily_fact_golden(golden):
    got = _by_key(fact_positions(golden))
    expected = {
        ("AAA", D(2024, 1, 1)): (100, 110, 2.0, 0.1, None, None),
        ("AAA", D(2024, 1, 2)): (121, 121, None, 0.21, 11, 0.1),
        ("AAA", D(2024, 1, 4)): (242, 242, 3.0, 1.42, 121, 1.0),
        ("BBB", D(2024, 1, 1)): (0, 0, None, None, None, None),
        ("BBB", D(2024, 1, 2)): (5, 5, None, None, 5, None),
        ("CCC", D(2024, 1, 1)): (7, 9, None, -0.1, None, None),
    }
    assert set(got) == set(expected)
    for k, (op, cl, fx, pct, chg, ret) in expected.items():
        r = got[k]
        assert r["open_price"] == op and r["close_price"] == cl, k
        assert r["fx_impact"] == fx, k
        assert (r["unrealized_profit_loss_pct"] is None) == (pct is None), k
        if pct is not None:
            assert r["unrealized_profit_loss_pct"] == pytest.approx(pct)
        assert r["price_change"] == chg, k
        assert (r["daily_return_pct"] is None) == (ret is None), k
        if ret is not None:
            assert r["daily_return_pct"] == pytest.approx(ret)
    assert got[("AAA", D(2024, 1, 1))]["date_id"] == 20240101


def test_null_timestamp_closes_and_timestamp_is_latest(golden):
    r = _by_key(fact_positions(golden))[("CCC", D(2024, 1, 1))]
    assert r["close_price"] == 9 and r["ingested_timestamp"] == T(2024, 1, 1, 8, 20)


def test_calendar_policy_and_single_day_runs(golden):
    cal = _by_key(fact_positions(golden, gap_policy="calendar"))
    assert cal[("AAA", D(2024, 1, 4))]["price_change"] is None
    assert cal[("AAA", D(2024, 1, 2))]["price_change"] == 11
    alone = fact_positions(golden.where(F.col("ingested_date") == D(2024, 1, 4)))
    assert _by_key(alone)[("AAA", D(2024, 1, 4))]["price_change"] is None
    jan2 = _by_key(
        fact_positions(golden.where(F.col("ingested_date") <= D(2024, 1, 2)), keep_from=D(2024, 1, 2), keep_to=D(2024, 1, 2))
    )
    assert set(jan2) == {("AAA", D(2024, 1, 2)), ("BBB", D(2024, 1, 2))}
    assert jan2[("AAA", D(2024, 1, 2))]["daily_return_pct"] == pytest.approx(0.1)


def test_repeated_rows_change_nothing(golden):
    doubled = golden.unionByName(golden)
    a = sorted(map(tuple, fact_positions(golden).collect()), key=repr)
    b = sorted(map(tuple, fact_positions(doubled).collect()), key=repr)
    assert a == b


def test_row_order_and_partitioning_do_not_matter(golden):
    a = sorted(map(tuple, fact_positions(golden).collect()), key=repr)
    b = sorted(map(tuple, fact_positions(golden.repartition(7).orderBy(F.rand(3))).collect()), key=repr)
    assert a == b


@pytest.mark.parametrize(
    "day,expected",
    [
        (D(2024, 2, 29), (20240229, D(2024, 2, 29), 2024, 2, "February", 29, 3, "Thursday", 1, False)),
        (D(2023, 12, 31), (20231231, D(2023, 12, 31), 2023, 12, "December", 31, 6, "Sunday", 4, True)),
    ],
)
def test_calendar_attributes(spark, day, expected):
    row = spark.range(1).select(*calendar_attributes(F.lit(day))).first()
    assert tuple(row) == expected


def test_calendar_runs_leave_gaps(spark):
    stored = calendar_rows(spark, D(2024, 1, 1), D(2024, 1, 3))
    stored = merge_calendar(stored, calendar_rows(spark, D(2024, 1, 3), D(2024, 1, 4)))
    stored = merge_calendar(stored, calendar_rows(spark, D(2024, 1, 8), D(2024, 1, 8)))
    ids = sorted(r["date_id"] for r in stored.collect())
    assert ids == [20240101, 20240102, 20240103, 20240104, 20240108]


def test_stored_calendar_rows_win(spark):
    old = calendar_rows(spark, D(2024, 1, 1), D(2024, 1, 1)).withColumn("day_name", F.lit("monday"))
    merged = merge_calendar(old, calendar_rows(spark, D(2024, 1, 1), D(2024, 1, 2)))
    names = {r["date_id"]: r["day_name"] for r in merged.collect()}
    assert names == {20240101: "monday", 20240102: "Tuesday"}


@pytest.mark.parametrize(
    "text,expected",
    [("2.5", 2.5), ("-3", -3.0), ("1e3", 1000.0), ("bad", None), ("", None), ("NaN", None),
     ("inf", None), ("1,5", None), ("1d", None), (None, None)],
)
def test_lenient_double(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(lenient_double(F.col("s"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-06-01T10:00:00.000+03:00", T(2023, 6, 1, 7, 0)),
        ("2025-03-01 08:20:08+00:00", T(2025, 3, 1, 8, 20, 8)),
        ("2025-03-01 08:20:08.000123+00:00", T(2025, 3, 1, 8, 20, 8, 123)),
        ("10:00:00", None),
        ("2025-02-30 08:00:00+00:00", None),
        ("garbage", None),
    ],
)
def test_lenient_utc_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(lenient_utc_timestamp(F.col("s"))).first()[0]
    assert got == expected


PAYLOADS = [
    (1, "list", '[{"a":1},{"a":2}]', 2, None),
    (2, "list", "[]", 0, None),
    (3, "object", '{"a":1}', 1, None),
    (4, "items", '{"items":[{"a":1}],"nextPagePath":null}', 1, None),
    (5, "items", '{"a":1}', 0, None),
    (6, "list", '{"a":1}', 0, "unexpected_shape"),
    (7, "list", "<html>oops</html>", 0, "not_json"),
    (8, "object", '[{"a":3}]', 1, None),
    (9, "list", '[{"a":1}', 0, "not_json"),
]


def test_payload_shapes(spark):
    df = spark.createDataFrame(
        [(c, 10, "positions", shape, T(2025, 3, 1, 8, 20), body) for c, shape, body, _, _ in PAYLOADS],
        "capture_id long, account_id long, dataset string, response_shape string, captured_at timestamp, body string",
    )
    counts = {r["capture_id"]: r["n"] for r in payload_records(df).groupBy("capture_id").agg(F.count("*").alias("n")).collect()}
    dead = {r["capture_id"]: r["reason"] for r in payload_dead_letters(df).collect()}
    for c, _, _, n, reason in PAYLOADS:
        assert counts.get(c, 0) == n, c
        assert dead.get(c) == reason, c
    recs = {(r["capture_id"], r["record_index"]): json.loads(r["record"]) for r in payload_records(df).collect()}
    assert recs[(1, 1)] == {"a": 2}


def test_unmapped_placeholder_and_case_sensitive_etf(spark):
    mapping = spark.createDataFrame(
        [(1, T(2025, 1, 1), {"S1": ("AAA", "A", "Tech", "Soft", "ETF"), "S2": ("BBB", "B", None, "x", "etf"),
                              "S3": ("DUP", "D", "s", "i", "stock"), "S4": ("DUP", "E", "s", "i", "stock")})],
        "version long, published_at timestamp, assets map<string, struct<broker_ticker string, name string, sector string, industry string, asset_type string>>",
    )
    traded = spark.createDataFrame([("AAA",), ("CCC",), ("DUP",), (None,)], "ticker string")
    rows = {r["ticker"]: tuple(r) for r in dim_asset(mapping, traded).collect()}
    assert rows["CCC"] == ("CCC", None, None, "Unknown", "Unknown", "Unknown", False)
    assert rows["DUP"] == ("DUP", None, None, "Unknown", "Unknown", "Unknown", False)
    assert rows["AAA"][6] is False and rows["BBB"][6] is True
    assert set(rows) == {"AAA", "BBB", "CCC", "DUP"}


TODAY = D(2024, 1, 10)


@pytest.mark.parametrize(
    "mark,start,end,expected",
    [
        (None, None, None, (D(2024, 1, 10), D(2024, 1, 10))),
        (D(2024, 1, 9), None, None, (D(2024, 1, 10), D(2024, 1, 10))),
        (D(2024, 1, 6), None, None, (D(2024, 1, 7), D(2024, 1, 10))),
        (D(2024, 1, 15), None, None, (D(2024, 1, 10), D(2024, 1, 10))),
        (D(2024, 1, 6), D(2024, 1, 2), D(2024, 1, 4), (D(2024, 1, 2), D(2024, 1, 4))),
        (D(2024, 1, 6), D(2024, 1, 8), None, (D(2024, 1, 8), D(2024, 1, 10))),
        (D(2024, 1, 6), D(2024, 1, 5), D(2024, 1, 3), None),
    ],
)
def test_date_windows(mark, start, end, expected):
    if start is None:
        assert incremental_days(mark, TODAY) == expected
    else:
        assert backfill_days(start, end, TODAY) == expected


def test_latest_commit_wins_even_backwards(spark):
    marks = spark.createDataFrame(
        [("j", D(2024, 1, 6), T(2024, 1, 7)), ("j", D(2024, 1, 2), T(2024, 1, 8)), ("j", None, T(2024, 1, 9)), ("k", None, T(2024, 1, 1))],
        "job string, last_processed_date date, committed_at timestamp",
    )
    got = {r["job"]: r["last_processed_date"] for r in current_marks(marks).collect()}
    assert got == {"j": D(2024, 1, 2)}


def test_stamping_keeps_null_fields_and_replaces_stamps(spark):
    from holdlake.plans.jobs import landed_records

    body = '[{"a": null, "b": {"c": null}, "ingested_date": "01/01/2020", "n": 2.50}]'
    df = spark.createDataFrame(
        [(1, 5, "positions", "list", T(2025, 3, 5, 8, 20, 13, 500000), body)],
        "capture_id long, account_id long, dataset string, response_shape string, captured_at timestamp, body string",
    )
    rec = json.loads(landed_records(df).first()["record"])
    assert rec == {
        "a": None, "b": {"c": None}, "n": 2.5,
        "ingested_timestamp": "2025-03-05 08:20:13.500000+00:00", "ingested_date": "2025-03-05",
    }
    whole = df.withColumn("captured_at", F.lit(T(2025, 3, 5, 23, 59, 59)))
    assert json.loads(landed_records(whole).first()["record"])["ingested_timestamp"] == "2025-03-05 23:59:59+00:00"


def test_mapping_document_reads_as_a_version(spark, tmp_path):
    from holdlake.sources.mapping import asset_rows, read_mapping_document

    doc = tmp_path / "mapping.json"
    # Made-up mapping document spread over several lines.
    doc.write_text('{\n "assets": {\n  "S1": {"broker_ticker": "AAA", "name": "A", "sector": "Tech",\n'
                   '          "industry": "Soft", "asset_type": "etf"}\n }\n}\n')
    rows = asset_rows(read_mapping_document(spark, str(doc), 4)).collect()
    assert [tuple(r) for r in rows] == [(4, "S1", "AAA", "A", "Tech", "Soft", "etf", True)]


def test_flatten_structs_names_leaves_by_path(spark):
    from holdlake.functions.structs import flatten_structs

    df = spark.createDataFrame([(1, (2, (3,)))], "id int, a struct<b int, c struct<d int>>")
    out = flatten_structs(df, keep=["id"])
    assert out.columns == ["id", "a_b", "a_c_d"] and tuple(out.first()) == (1, 2, 3)
