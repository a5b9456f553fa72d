"""Days reloaded after their lines changed, and stream results that rows arriving late correct."""

from __future__ import annotations

import datetime as dt

from holdlake.plans import jobs
from holdlake.sinks.tables import Lakehouse
from holdlake.streaming import overdue, run_match
from holdlake.streaming.common import table_stream


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-03-{text}+00:00")


def test_only_changed_days_are_reloaded(spark, tmp_path):
    lake = Lakehouse(str(tmp_path / "lake"))
    line = lambda n, day, text: (n, f"bronze/positions/1/2025/03/{day:02}/positions_202503{day:02}T08200{n % 10}.json", text)
    good = lambda ticker: f'{{"instrument": {{"ticker": "{ticker}"}}, "quantity": 1}}'
    frame = lambda rows: spark.createDataFrame(rows, "line_id long, file_path string, line string")
    first = frame([line(1, 3, good("A")), line(2, 3, good("B")), line(3, 4, good("A")), line(4, 5, good("A")), line(5, 6, good("A"))])
    jobs.load_silver(spark, lake, first, dt.date(2025, 3, 1), dt.date(2025, 3, 6))
    # Day 3 lies in other files and another order, day 4 got a line twice, day 5 is gone, day 6 has a cut line, day 7 is new.
    now = frame(
        [line(8, 3, good("B")), line(9, 3, good("A")), line(3, 4, good("A")), line(4, 4, good("A")), line(5, 6, good("C")), line(6, 6, '{"cut'), line(7, 7, good("D"))]
    )
    found = {r["ingested_date"].day: (r["lines_before"], r["lines_after"]) for r in jobs.reload_changed_days(spark, lake, now).collect()}
    assert found == {4: (1, 2), 5: (1, 0), 6: (1, 2), 7: (0, 1)}
    silver = sorted((r["ingested_date"].day, r["ticker"]) for r in jobs.read_silver(spark, lake).collect())
    assert silver == [(3, "A"), (3, "B"), (4, "A"), (4, "A"), (6, "C"), (7, "D")]
    assert [r["line"] for r in spark.read.parquet(lake.quarantine).collect()] == ['{"cut']
    assert jobs.read_marks(spark, lake).count() == 0
    assert jobs.reload_changed_days(spark, lake, now).count() == 0


def test_late_captures_withdraw_and_split_alerts(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / x) for x in ("feed", "days", "checkpoint"))
    schema = "account_id long, ingested_timestamp timestamp"

    def arrive(*rows):
        frame = spark.createDataFrame([(account, ts and at(ts)) for account, ts in rows], schema)
        frame.write.mode("append").parquet(feed)
        overdue.start_overdue_captures(table_stream(spark, feed, frame.schema), out, checkpoint)
        found = overdue.read_overdue_captures(spark, out).collect()
        time = lambda ts: ts and spark.createDataFrame([(ts,)], "t timestamp").selectExpr("date_format(t, 'ddHH')").first()[0]
        return sorted((r["account_id"], time(r["last_capture_at"]), time(r["resumed_at"])) for r in found)

    assert arrive((1, "01T08:00"), (1, "02T08:00"), (2, "01T08:00"), (3, None)) == []
    assert arrive((1, "05T09:00")) == [(1, "0208", "0509"), (2, "0108", None)]
    assert arrive((1, "03T20:00"), (2, "05T09:00")) == [(1, "0208", "0320"), (1, "0320", "0509"), (2, "0108", "0509")]
    assert arrive((1, "03T08:00"), (1, "04T15:00")) == [(2, "0108", "0509")]
    # Updates of a day are combined before they are shuffled, not ranked.
    plan = overdue.read_overdue_captures(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(first_at" in plan and "row_number" not in plan


def test_late_runs_replace_earlier_ones(spark, tmp_path):
    folder = lambda x: str(tmp_path / x)
    captures, runs = "capture_id long, captured_at timestamp", "invocation_id long, ts timestamp, errors long"

    def arrive(payloads, log):
        feeds = []
        for name, rows, schema in (("payloads", payloads, captures), ("log", log, runs)):
            frame = spark.createDataFrame([(i, at(ts), *more) for i, ts, *more in rows], schema)
            frame.write.mode("append").parquet(folder(name))
            feeds.append(table_stream(spark, folder(name), frame.schema))
        run_match.start_run_match(*feeds, folder("matches"), folder("checkpoint"))
        return {r["capture_id"]: (r["invocation_id"], r["errors"]) for r in run_match.read_run_match(spark, folder("matches")).collect()}

    none = (None, None)
    first = arrive([(1, "02T08:00:30"), (2, "02T08:00:31"), (3, "02T07:59:59")], [(10, "02T08:00:00", 0)])
    assert first == {1: (10, 0), 2: none, 3: none}
    second = arrive([(4, "01T08:00:00")], [(11, "02T08:00:20", None), (12, "02T08:00:20", 1), (12, "02T08:00:20", 1), (13, "02T07:59:29", 2), (14, "02T08:00:32", 0)])
    assert second == {1: (12, 1), 2: (12, 1), 3: (13, 2), 4: none}


def test_simultaneous_runs_are_not_paired_with_every_payload(spark, tmp_path):
    """Made-up rows: 300 payloads and 300 runs within half a minute, around midnight."""
    start = at("02T23:59:45")
    times = [start + dt.timedelta(milliseconds=100 * i) for i in range(300)]
    payloads = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "capture_id long, captured_at timestamp")
    log = spark.createDataFrame([(i, t, i) for i, t in enumerate(times)], "invocation_id long, ts timestamp, errors long")
    out = str(tmp_path / "matches")
    for number in range(2):  # the runs of odd numbers arrive later
        payloads.where(f"capture_id % 2 = {number}").write.mode("append").parquet(str(tmp_path / "payloads"))
        log.where(f"invocation_id % 2 = {number}").write.mode("append").parquet(str(tmp_path / "log"))
        feeds = [table_stream(spark, str(tmp_path / name), frame.schema) for name, frame in (("payloads", payloads), ("log", log))]
        run_match.start_run_match(*feeds, out, str(tmp_path / "checkpoint"))
    found = run_match.read_run_match(spark, out)
    assert sorted((r["capture_id"], r["invocation_id"]) for r in found.collect()) == [(i, i) for i in range(300)]
    written = spark.read.option("recursiveFileLookup", "true").schema("capture_id long").parquet(out)
    assert written.count() <= 4 * 300
