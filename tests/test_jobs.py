"""Job properties: reruns change nothing, backfills stay in range, marks move last."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from holdlake.operators.daily import fact_positions
from holdlake.operators.marks import current_marks
from holdlake.plans import jobs
from holdlake.plans.core import fresh_lake, read_table
from holdlake.sinks.tables import overwrite_table
from holdlake.sources.bronze import conform_silver

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return {n: read_table(spark, sf0001, n) for n in ["bronze_lines", "positions", "asset_mapping", "job_marks", "calendar_stored"]}


def test_bronze_to_silver_rerun_is_identical_and_marks_yesterday(spark, tables):
    lake = fresh_lake(spark, "test-b2s")
    today = D(2025, 4, 5)
    jobs.seed_marks(spark, lake, tables["job_marks"].where(F.col("job") == "nothing"))
    first = jobs.bronze_to_silver(spark, lake, tables["bronze_lines"], today)
    assert first.wrote and first.first_day == first.last_day == today
    before = _rows(jobs.read_silver(spark, lake))
    jobs.bronze_to_silver(spark, lake, tables["bronze_lines"], today)
    assert _rows(jobs.read_silver(spark, lake)) == before
    marks = {r["job"]: r["last_processed_date"] for r in current_marks(jobs.read_marks(spark, lake)).collect()}
    assert marks == {"bronze_to_silver": D(2025, 4, 4)}
    expected = conform_silver(tables["bronze_lines"], [today])
    assert _rows(jobs.read_silver(spark, lake)) == _rows(expected)


def test_backfill_replaces_only_its_range_and_keeps_the_mark(spark, tables):
    lake = fresh_lake(spark, "test-backfill")
    lines = tables["bronze_lines"]
    jobs.bronze_backfill(spark, lake, lines, D(2025, 4, 1), D(2025, 4, 10), D(2025, 5, 31))
    outside = _rows(jobs.read_silver(spark, lake).where(F.col("ingested_date") > D(2025, 4, 5)))
    jobs.bronze_backfill(spark, lake, lines, D(2025, 4, 1), D(2025, 4, 5), D(2025, 5, 31))
    jobs.bronze_backfill(spark, lake, lines, D(2025, 4, 1), D(2025, 4, 5), D(2025, 5, 31))
    silver = jobs.read_silver(spark, lake)
    assert _rows(silver.where(F.col("ingested_date") > D(2025, 4, 5))) == outside
    assert silver.count() == conform_silver(lines, [D(2025, 4, 1) + dt.timedelta(days=i) for i in range(10)]).count()
    assert jobs.read_marks(spark, lake).count() == 0
    assert not jobs.bronze_backfill(spark, lake, lines, D(2025, 4, 5), D(2025, 4, 3), D(2025, 5, 31)).wrote


def test_empty_input_writes_nothing_and_keeps_the_mark(spark, tables):
    lake = fresh_lake(spark, "test-empty")
    jobs.seed_marks(spark, lake, spark.createDataFrame([("silver_to_gold", D(2030, 1, 1), dt.datetime(2030, 1, 2))], "job string, last_processed_date date, committed_at timestamp"))
    run = jobs.silver_to_gold(spark, lake, tables["positions"], tables["asset_mapping"], D(2030, 1, 5))
    assert not run.wrote
    assert jobs.read_marks(spark, lake).count() == 1


def test_gold_keys_resolve_and_rerun_changes_nothing(spark, tables):
    lake = fresh_lake(spark, "test-gold")
    overwrite_table(tables["calendar_stored"], lake.dim_date)
    args = (spark, lake, tables["positions"], tables["asset_mapping"], D(2025, 4, 20), (D(2025, 4, 10), D(2025, 4, 20)))
    jobs.silver_to_gold(*args)
    fact1 = _rows(jobs.read_fact(spark, lake))
    jobs.silver_to_gold(*args)
    fact = jobs.read_fact(spark, lake)
    assert _rows(fact) == fact1
    assets = spark.read.parquet(lake.dim_asset)
    calendar = spark.read.parquet(lake.dim_date)
    assert fact.join(assets, "ticker", "left_anti").count() == 0
    assert fact.join(calendar, "date_id", "left_anti").count() == 0
    assert calendar.groupBy("date_id").count().where("count > 1").count() == 0
    assert fact.groupBy("account_id", "ticker", "ingested_date").count().where("count > 1").count() == 0
    assert spark.table(lake.name("fact_positions")).count() == fact.count()
    assert spark.table(lake.name("dim_asset")).count() == assets.count()
    assert spark.table(lake.name("dim_date")).count() == calendar.count()


def test_replay_matches_running_the_job_every_day(spark, tables):
    """The one-pass replay equals literally running the incremental job once per day."""
    span = (D(2025, 3, 1), D(2025, 3, 12))
    silver = tables["positions"].where(F.col("ingested_date") <= span[1])
    lake = fresh_lake(spark, "test-replay-loop")
    day = span[0]
    while day <= span[1]:
        jobs.silver_to_gold(spark, lake, silver, tables["asset_mapping"], day)
        day += dt.timedelta(days=1)
    looped = jobs.read_fact(spark, lake)
    fast = jobs.replay_daily_runs(spark, fresh_lake(spark, "test-replay-fast"), silver, tables["asset_mapping"], *span)
    assert _rows(fast) == _rows(looped)


def test_resumed_run_equals_uninterrupted_run(spark, tables):
    today = D(2025, 4, 20)
    seed = spark.createDataFrame([("silver_to_gold", D(2025, 4, 9), dt.datetime(2025, 4, 10))], "job string, last_processed_date date, committed_at timestamp")
    whole = fresh_lake(spark, "test-whole")
    jobs.seed_marks(spark, whole, seed)
    jobs.silver_to_gold(spark, whole, tables["positions"], tables["asset_mapping"], today)
    partial = fresh_lake(spark, "test-partial")
    jobs.seed_marks(spark, partial, seed)
    rows = tables["positions"].where(F.col("ingested_date").between(D(2025, 4, 9), D(2025, 4, 14)))
    jobs.write_fact(spark, partial, rows, D(2025, 4, 10), D(2025, 4, 14))
    jobs.silver_to_gold(spark, partial, tables["positions"], tables["asset_mapping"], today)
    assert _rows(jobs.read_fact(spark, partial)) == _rows(jobs.read_fact(spark, whole))
    marks = {r["job"]: r["last_processed_date"] for r in current_marks(jobs.read_marks(spark, partial)).collect()}
    assert marks == {"silver_to_gold": D(2025, 4, 19)}


def test_combined_refresh_extends_gold_by_one_day(spark, tables):
    lake = fresh_lake(spark, "test-combined")
    seed = spark.createDataFrame([("bronze_to_silver", D(2025, 4, 2), dt.datetime(2025, 4, 3))], "job string, last_processed_date date, committed_at timestamp")
    jobs.seed_marks(spark, lake, seed)
    run = jobs.combined_refresh(spark, lake, tables["bronze_lines"], tables["asset_mapping"], D(2025, 4, 6))
    assert (run.first_day, run.last_day) == (D(2025, 4, 3), D(2025, 4, 6))
    expected = fact_positions(conform_silver(tables["bronze_lines"], [D(2025, 4, 3) + dt.timedelta(days=i) for i in range(4)]))
    assert _rows(jobs.read_fact(spark, lake)) == _rows(expected)
    marks = {r["job"]: r["last_processed_date"] for r in current_marks(jobs.read_marks(spark, lake)).collect()}
    assert marks == {"bronze_to_silver": D(2025, 4, 5), "silver_to_gold": D(2025, 4, 5)}


def test_landing_again_adds_only_what_is_missing(spark, sf001):
    from holdlake.plans.core import landed_rows

    lake = fresh_lake(spark, "test-landing")
    payloads = read_table(spark, sf001, "payloads")
    # A first landing of some captures, as if it had stopped midway.
    first = jobs.land_bronze(spark, lake, payloads.where("capture_id % 3 = 0"))
    # Every capture stands twice in this batch.
    rest = jobs.land_bronze(spark, lake, payloads.union(payloads))
    assert set(jobs.land_bronze(spark, lake, payloads).values()) == {0}
    counts = {dataset: first[dataset] + rest[dataset] for dataset in first}
    landed = landed_rows(spark, lake)
    assert landed.count() == counts["total"] == landed.select("capture_id", "record_index").distinct().count()
    assert landed.where("dataset = 'positions'").count() == counts["positions"]
    dead = spark.read.json(lake.dead_letters)
    assert dead.count() == dead.select("capture_id").distinct().count() == jobs.payload_dead_letters(payloads).count() > 0
    # Folders follow datasets and days, not captures.
    folders = {f.rsplit("/", 1)[0] for f in landed.inputFiles()}
    assert len(folders) == landed.select("dataset", "ingested_date").distinct().count()


def test_silver_load_reads_only_the_runs_folders(spark, tmp_path):
    from holdlake.sources.bronze import run_lines

    # Made-up files below a folder whose own path contains bronze/, too.
    root = tmp_path / "bronze" / "lake" / "bronze"
    for day in ("2025/03/01", "2025/03/02"):
        (root / "positions" / "7" / day).mkdir(parents=True)
        (root / "positions" / "7" / day / "a.json").write_text('{"instrument": {"ticker": "A"}, "quantity": 1}\n')
    files = run_lines(spark, str(root), [D(2025, 3, 2)]).inputFiles()
    assert len(files) == 1 and "/2025/03/02/" in files[0]
    lake = fresh_lake(spark, "test-folders")
    assert jobs.load_silver(spark, lake, str(root), D(2025, 3, 2), D(2025, 3, 2))
    assert [(r["account_id"], r["ingested_date"]) for r in jobs.read_silver(spark, lake).collect()] == [(7, D(2025, 3, 2))]


def test_rebuilt_days_lose_rows_that_are_gone(spark, tables):
    lake = fresh_lake(spark, "test-emptied")
    silver, first, last = tables["positions"], D(2025, 4, 10), D(2025, 4, 12)
    jobs.gold_backfill(spark, lake, silver, tables["asset_mapping"], first, last, last)
    emptied = silver.where(F.col("ingested_date") != F.lit(D(2025, 4, 11)))
    jobs.gold_backfill(spark, lake, emptied, tables["asset_mapping"], first, last, last)
    days = {r["ingested_date"] for r in jobs.read_fact(spark, lake).select("ingested_date").distinct().collect()}
    assert days == {first, last}
    # Made-up lines: a day whose lines turn bad, then good again.
    line = lambda text: spark.createDataFrame(
        [("bronze/positions/7/2025/03/01/a.json", text), ("bronze/positions/7/2025/03/02/a.json", '{"quantity": 1}')], "file_path string, line string"
    )
    for text, good, bad in (('{"quantity": 1}', 2, 0), ("{", 1, 1), ('{"quantity": 1}', 2, 0)):
        jobs.load_silver(spark, lake, line(text), D(2025, 3, 1), D(2025, 3, 2))
        assert (jobs.read_silver(spark, lake).count(), spark.read.schema("line string, ingested_date date").parquet(lake.quarantine).count()) == (good, bad)


def test_range_of_bad_lines_is_quarantined_and_emptied(spark, tables):
    """Made-up lines: two days that were good, then hold only a broken line each."""
    lake = fresh_lake(spark, "test-all-bad")
    days = D(2025, 3, 1), D(2025, 3, 2)
    good = '{"instrument": {"ticker": "A"}, "quantity": 1, "currentPrice": 2}'
    lines = lambda text: spark.createDataFrame([(f"bronze/positions/7/{day:%Y/%m/%d}/a.json", text) for day in days], "file_path string, line string")
    assert jobs.bronze_backfill(spark, lake, lines("{"), *days, days[1]).emptied
    assert jobs.read_silver(spark, lake).count() == 0 and spark.read.parquet(lake.quarantine).count() == 2
    assert jobs.bronze_backfill(spark, lake, lines(good), *days, days[1]).wrote
    build = lambda: jobs.gold_backfill(spark, lake, jobs.read_silver(spark, lake), tables["asset_mapping"], *days, days[1])
    assert build().wrote and jobs.read_fact(spark, lake).count() == 2
    run = jobs.bronze_backfill(spark, lake, lines("{"), *days, days[1])
    assert run.emptied and not run.wrote
    assert jobs.read_silver(spark, lake).count() == 0 and spark.read.parquet(lake.quarantine).count() == 2
    assert not build().wrote and jobs.read_fact(spark, lake).count() == 0
    assert jobs.read_marks(spark, lake).count() == 0
    # The combined run does both in one go, and no lines at all change nothing.
    jobs.combined_refresh(spark, lake, lines(good), tables["asset_mapping"], days[1])
    assert jobs.read_fact(spark, lake).count() == 1
    jobs.combined_refresh(spark, lake, lines(good).limit(0), tables["asset_mapping"], days[1])
    assert jobs.read_fact(spark, lake).count() == 1
    jobs.combined_refresh(spark, lake, lines("{"), tables["asset_mapping"], days[1])
    assert jobs.read_fact(spark, lake).count() == 0


def test_late_rows_rebuild_only_the_days_they_change(spark, tables):
    lake = fresh_lake(spark, "test-late")
    silver = tables["positions"].where(F.col("ingested_date").between(F.lit(D(2025, 4, 7)), F.lit(D(2025, 4, 11))))
    on_time = silver.where(F.col("ingested_date") != F.lit(D(2025, 4, 9)))
    jobs.repair_late_days(spark, lake, on_time)
    before = {f for f in spark.read.parquet(lake.fact).inputFiles()}
    repaired = {r["ingested_date"]: r for r in jobs.repair_late_days(spark, lake, silver).collect()}
    assert D(2025, 4, 9) in repaired and repaired[D(2025, 4, 9)]["rows_changed"] == 0
    assert min(repaired) == D(2025, 4, 9) and all(r["rows_added"] == 0 for day, r in repaired.items() if day > D(2025, 4, 9))
    kept = before & set(spark.read.parquet(lake.fact).inputFiles())
    assert all(f"ingested_date={day}" not in f for f in kept for day in repaired) and any("2025-04-07" in f for f in kept)
    assert _rows(jobs.read_fact(spark, lake)) == _rows(fact_positions(silver))
    assert jobs.repair_late_days(spark, lake, silver).count() == 0


def _block(path: str) -> None:
    """Put a regular file where a job expects to create a folder, so its write fails."""
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("not a folder")


def test_failed_fact_write_leaves_the_mark(spark, tables):
    lake = fresh_lake(spark, "test-fail-gold")
    jobs.seed_marks(spark, lake, spark.createDataFrame([("silver_to_gold", D(2025, 4, 9), dt.datetime(2025, 4, 10))], "job string, last_processed_date date, committed_at timestamp"))
    _block(lake.fact.removeprefix("file:"))
    with pytest.raises(Exception):
        jobs.silver_to_gold(spark, lake, tables["positions"], tables["asset_mapping"], D(2025, 4, 12))
    marks = {r["job"]: r["last_processed_date"] for r in current_marks(jobs.read_marks(spark, lake)).collect()}
    assert marks == {"silver_to_gold": D(2025, 4, 9)}


def test_failed_landing_saves_the_batch_as_dead_letters(spark, sf0001):
    lake = fresh_lake(spark, "test-fail-landing")
    payloads = read_table(spark, sf0001, "payloads")
    _block(lake.bronze.removeprefix("file:"))
    with pytest.raises(Exception):
        jobs.land_bronze(spark, lake, payloads)
    dead = spark.read.json(lake.dead_letters)
    assert dead.where(F.col("reason") == "write_failed").count() == payloads.count()
    with pytest.raises(Exception):
        jobs.land_bronze(spark, lake, payloads)
    again = spark.read.json(lake.dead_letters)
    assert again.where(F.col("reason") == "write_failed").count() == payloads.count()


def test_bronze_files_in_both_layouts_skip_absent_days(spark, tmp_path, tables):
    from holdlake.sources.bronze import position_lines, read_bronze_files

    root = tmp_path / "bronze"
    # Made-up landed files: one per layout, plus a day that has no folder at all.
    files = {
        "positions/7/2025/03/01/positions_20250301T082000.json": ['{"instrument": {"ticker": "A"}, "quantity": 1}', '{"instrument": {"ticker": "B"}'],
        "positions/account_id=8/ingested_date=2025-03-02/positions_20250302T082000.json": ['{"instrument": {"ticker": "C"}, "quantity": "2.5"}'],
    }
    for rel, lines in files.items():
        path = root / rel
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(lines) + "\n")
    days = [D(2025, 3, 1), D(2025, 3, 2), D(2025, 3, 3)]
    lines = read_bronze_files(spark, str(root), "positions", days)
    dated = {(r["account_id"], r["folder_date"]) for r in position_lines(lines).collect()}
    assert dated == {(7, D(2025, 3, 1)), (8, D(2025, 3, 2))}
    silver = conform_silver(lines).collect()
    assert sorted((r["ticker"], r["quantity"]) for r in silver) == [("A", 1.0), ("C", 2.5)]
    assert read_bronze_files(spark, str(root), "positions", [D(2025, 7, 1)]).count() == 0


def test_opt_in_contract_quarantines_breaking_lines(spark, tables):
    from holdlake.operators.bronze_quality import contract_check

    lake = fresh_lake(spark, "test-contract")
    days = (D(2025, 3, 1), D(2025, 5, 31))
    assert jobs.load_silver(spark, lake, tables["bronze_lines"], *days, enforce_contract=True)
    checked = contract_check(tables["bronze_lines"])
    assert jobs.read_silver(spark, lake).count() == checked.where("valid").count()
    quarantined = spark.read.parquet(lake.quarantine)
    assert quarantined.count() == checked.where(~F.col("valid")).count()
    assert quarantined.where(~F.col("reason").startswith("contract:") & (F.col("reason") != "not_json")).count() == 0
