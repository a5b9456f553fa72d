"""Landed text files read as a stream, and the opt-in contract split."""

from __future__ import annotations

from holdlake.operators.bronze_quality import contract_check, split_by_contract
from holdlake.sources.bronze import conform_silver
from holdlake.streaming.common import bronze_file_stream


def test_bronze_file_stream_reads_lines_with_their_paths(spark, tmp_path):
    root = tmp_path / "bronze"
    # Made-up landed files in both folder layouts.
    files = {
        "positions/7/2025/03/01/positions_20250301T082000.json": '{"instrument": {"ticker": "A"}, "quantity": 1}\n',
        "positions/account_id=8/ingested_date=2025-03-02/positions_20250302T082000.json": '{"instrument": {"ticker": "B"}, "quantity": 2}\n',
    }
    for rel, text in files.items():
        path = root / rel
        path.parent.mkdir(parents=True)
        path.write_text(text)
    seen = []

    def sink(batch, batch_id):
        seen.extend(tuple(r) for r in conform_silver(batch).select("account_id", "ticker", "ingested_date").collect())

    q = (
        bronze_file_stream(spark, str(root))
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert sorted((a, t, d.isoformat()) for a, t, d in seen) == [(7, "A", "2025-03-01"), (8, "B", "2025-03-02")]


def test_split_by_contract(spark):
    lines = spark.createDataFrame(
        [
            (1, "bronze/positions/7/2025/03/01/p.json",
             '{"instrument": {"ticker": "A", "isin": "X"}, "createdAt": "2023-06-01T10:00:00.000+03:00", "quantity": 2}'),
            (2, "bronze/positions/7/2025/03/01/p.json", '{"quantity": "2"}'),
        ],
        "line_id long, file_path string, line string",
    )
    valid, rejected = split_by_contract(contract_check(lines))
    assert [r["line_id"] for r in valid.collect()] == [1]
    assert [r["line_id"] for r in rejected.collect()] == [2]


def test_error_alarm_emits_each_period_once(spark, tmp_path):
    from datetime import datetime, timedelta

    from holdlake.streaming.alerts import read_error_alerts, start_error_alerts
    from holdlake.streaming.common import table_stream

    schema = "invocation_id long, ts timestamp, errors long"
    at = lambda minutes: datetime(2025, 3, 1, 12) + timedelta(minutes=minutes)
    # Made-up reports: one period spread over three arrivals, with a repeated row, then a much later row.
    arrivals = [[(1, at(0), 1), (2, at(1), None)], [(1, at(0), 1), (3, at(2), 2)], [(4, at(4), 1), (5, at(7), 0)], [(6, at(3000), 0)]]

    def run(name, rows_of):
        feed, out = str(tmp_path / name / "feed"), str(tmp_path / name / "alerts")
        for rows in rows_of:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(feed)
            start_error_alerts(table_stream(spark, feed, schema), out, str(tmp_path / name / "checkpoint"))
        return [(r["window_start"], r["window_end"], r["errors"]) for r in read_error_alerts(spark, out).collect()]

    assert run("errors", arrivals) == [(at(0), at(5), 4)]
    assert run("healthy", [[(1, at(0), 0)], [(2, at(3000), None)]]) == []
