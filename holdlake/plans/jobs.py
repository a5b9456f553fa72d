"""Batch jobs of the pipeline: bronze -> silver -> gold, landing and replays.

Every job is rerunnable: silver and fact tables are rewritten per touched
``ingested_date`` partition, dimensions are rebuilt (assets) or extended by
appending missing rows only (calendar), and a job's mark is appended last,
after all of its writes succeed.  The driver only resolves dates and paths and
checks emptiness; executors do all row work.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.functions.parsing import is_json_object
from holdlake.operators.bronze_quality import contract_violations
from holdlake.operators.daily import daily_prices, fact_from_daily, fact_positions, with_previous_close
from holdlake.operators.day_contents import CONTENTS_SCHEMA, changed_contents, content_columns
from holdlake.operators.dimensions import (
    calendar_rows,
    mapped_assets,
    missing_calendar_rows,
    placeholder_assets,
)
from holdlake.operators.marks import incremental_days, mark_of, mark_rows
from holdlake.schemas import BRONZE_POSITION_SCHEMA, DIM_DATE_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, MARKS_SCHEMA, SILVER_SCHEMA
from holdlake.session import prepare
from holdlake.sinks.tables import (
    Lakehouse,
    append_rows,
    overwrite_partitions,
    overwrite_table,
    overwrite_with_nothing,
    read_or_empty,
    register_table,
)
from holdlake.sources.bronze import JSON_STAMPS, conform_columns, position_lines, read_landed, run_lines
from holdlake.sources.payloads import (
    classify_payloads,
    payload_dead_letters,
    stamped_records,
)
from holdlake.sources.silver import lookback_scan
from holdlake.sources.tables import path_exists

BRONZE_JOB = "bronze_to_silver"
GOLD_JOB = "silver_to_gold"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """What a job run covered and whether it wrote anything.

    ``emptied`` tells of a silver run whose lines were all bad, so that its
    days lost the rows they had.
    """

    first_day: dt.date | None
    last_day: dt.date | None
    wrote: bool
    emptied: bool = False

    def days(self) -> list[dt.date]:
        if self.first_day is None or self.last_day is None:
            return []
        return _days(self.first_day, self.last_day)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ---------------------------------------------------------------- marks


def read_marks(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return read_or_empty(spark, lake.marks, MARKS_SCHEMA)


def seed_marks(spark: SparkSession, lake: Lakehouse, marks: DataFrame) -> None:
    """Start the lake's mark log from an existing log."""
    append_rows(marks.select("job", "last_processed_date", "committed_at"), lake.marks)


def advance_marks(spark: SparkSession, lake: Lakehouse, jobs: list[str], day: dt.date) -> None:
    """Append ``day`` as the mark of ``jobs``; called only after their writes succeed."""
    append_rows(mark_rows(spark, jobs, day, now_utc()), lake.marks)
    register_table(spark, lake.name("job_marks"), lake.marks)


# ---------------------------------------------------------------- silver


def load_silver(
    spark: SparkSession,
    lake: Lakehouse,
    lines: DataFrame | str,
    first: dt.date,
    last: dt.date,
    enforce_contract: bool = False,
) -> bool | None:
    """Conform position lines landed ``first``..``last`` and rewrite those silver days.

    ``lines`` is a bronze frame, or the bronze root folder, of which only the
    run's days are read.  Lines that are not JSON objects go to the quarantine
    table (rewritten per day as well, so reruns do not repeat them).  With
    ``enforce_contract``, lines breaking the declared position contract are
    quarantined too, with the broken rules as the reason.  A day that has only
    bad lines loses the silver rows it had; days without any line stay as they
    are.  Returns whether any line qualified, and None if there was none at all.
    """
    run_days = _days(first, last)
    if isinstance(lines, str):
        lines = run_lines(spark, lines, run_days)
    dated = position_lines(lines, run_days)
    if enforce_contract:
        broken = contract_violations(F.col("line"))
        dated = dated.withColumn("_ok", F.size(broken) == 0).withColumn(
            "_reason", F.when(~F.col("_ok"), F.concat(F.lit("contract:"), F.array_join(broken, ",")))
        )
    else:
        dated = dated.withColumn("_ok", is_json_object(F.col("line"))).withColumn("_reason", F.lit("not_json"))
    # The lines are parsed once and feed the count of days, the silver write
    # and the quarantine write; lost blocks are recomputed from bronze.
    dated = dated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per day reaches the driver.
        seen = (
            dated.groupBy("folder_date")
            .agg(F.max("_ok").alias("good"), F.max(~F.col("_ok")).alias("bad"), *content_columns())
            .collect()
        )
        if not seen:
            return None
        silver = dated.where("_ok").withColumn("j", F.from_json("line", BRONZE_POSITION_SCHEMA)).select(
            *conform_columns(F.col("j"), F.col("account_id"), F.col("folder_date"))
        )
        bad = dated.where(~F.col("_ok")).select(
            *[c for c in ("line_id",) if c in dated.columns],
            "file_path",
            "line",
            F.regexp_replace("_reason", "^contract:line$", "not_json").alias("reason"),
            F.col("folder_date").alias("ingested_date"),
        )
        for rows, path, kind in ((silver, lake.silver, "good"), (bad, lake.quarantine, "bad")):
            # The first load makes the quarantine table even if it has nothing for it.
            if any(day[kind] for day in seen) or (kind == "bad" and not path_exists(spark, path)):
                overwrite_partitions(rows, path)
            overwrite_with_nothing(spark, path, [day["folder_date"] for day in seen if not day[kind]], rows.schema)
    finally:
        dated.unpersist()
    _log_contents(spark, lake, [(day["folder_date"], day["lines"], day["digest"]) for day in seen])
    if path_exists(spark, lake.silver):
        register_table(spark, lake.name("silver_positions"), lake.silver, partitioned=True, days=run_days)
    return any(day["good"] for day in seen)


def _log_contents(spark: SparkSession, lake: Lakehouse, days: list[tuple[dt.date, int, str | None]]) -> None:
    """Note what silver days were loaded from, after they are written; a run that stops before is found as a change."""
    loaded_at = now_utc()
    rows = spark.createDataFrame([(*day, loaded_at) for day in days], CONTENTS_SCHEMA)
    append_rows(rows.coalesce(1), lake.loaded_contents)


def reload_changed_days(spark: SparkSession, lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Reload the silver days whose landed lines changed since they were loaded, and report them.

    Incremental runs never look at days before their mark again.  ``lines`` are
    all landed lines.  Returns ``ingested_date``, ``lines_before`` and
    ``lines_after``; days that were never loaded count as changed, and days
    that lost all their lines are emptied.  The mark stays as it is, and a
    second run finds nothing to do.
    """
    prepare(spark)
    dated = position_lines(lines)
    schema = "ingested_date date, lines_before long, lines_after long"
    # One row per changed day reaches the driver.
    changed = changed_contents(read_or_empty(spark, lake.loaded_contents, CONTENTS_SCHEMA), dated).collect()
    filled = [day["ingested_date"] for day in changed if day["lines_after"]]
    gone = [day["ingested_date"] for day in changed if not day["lines_after"]]
    if filled:
        load_silver(spark, lake, dated.where(F.col("folder_date").isin(filled)), min(filled), max(filled))
    if gone:
        for path in (lake.silver, lake.quarantine):
            if path_exists(spark, path):
                overwrite_with_nothing(spark, path, gone, spark.read.parquet(path).schema)
        _log_contents(spark, lake, [(day, 0, None) for day in gone])
    return spark.createDataFrame([tuple(day) for day in changed], schema)


def bronze_to_silver(
    spark: SparkSession, lake: Lakehouse, lines: DataFrame | str, today: dt.date
) -> RunResult:
    """Incremental silver load from the job's mark through ``today``; then advance the mark."""
    prepare(spark)
    first, last = incremental_days(mark_of(read_marks(spark, lake), BRONZE_JOB), today)
    wrote = load_silver(spark, lake, lines, first, last)
    if wrote:
        advance_marks(spark, lake, [BRONZE_JOB], today - dt.timedelta(days=1))
    return RunResult(first, last, bool(wrote), emptied=wrote is False)


def bronze_backfill(
    spark: SparkSession,
    lake: Lakehouse,
    lines: DataFrame | str,
    start: dt.date | None,
    end: dt.date | None,
    today: dt.date,
) -> RunResult:
    """Reload silver for ``start``..``end`` (end defaults to today); the mark is untouched.

    An end without a start falls back to an incremental run.
    """
    prepare(spark)
    if start is None:
        return bronze_to_silver(spark, lake, lines, today)
    end = end or today
    if start > end:
        return RunResult(None, None, False)
    wrote = load_silver(spark, lake, lines, start, end)
    return RunResult(start, end, bool(wrote), emptied=wrote is False)


def read_silver(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return read_or_empty(spark, lake.silver, SILVER_SCHEMA)


# ---------------------------------------------------------------- gold


def write_dimensions(
    spark: SparkSession,
    lake: Lakehouse,
    run_rows: DataFrame,
    mapping: DataFrame,
    first: dt.date,
    last: dt.date,
) -> None:
    """Rebuild ``dim_asset`` and extend ``dim_date`` for a gold run.

    Placeholders cover the run's tickers and every ticker already in the
    fact, so older facts of a sold, unmapped ticker keep their dimension row.
    The fact's tickers are kept in a small append-only table, so a run reads
    an instrument-sized list instead of scanning the fact.  The calendar is
    extended by appending only the missing days.
    """
    traded = run_rows.select("ticker").unionByName(known_fact_tickers(spark, lake, run_rows))
    accepted, rejected = mapped_assets(mapping)
    assets = accepted.unionByName(placeholder_assets(traded, accepted))
    overwrite_table(assets, lake.dim_asset)
    overwrite_table(rejected, lake.rejected_assets)
    register_table(spark, lake.name("dim_asset"), lake.dim_asset)

    stored = read_or_empty(spark, lake.dim_date, DIM_DATE_SCHEMA)
    append_rows(missing_calendar_rows(stored, calendar_rows(spark, first, last)), lake.dim_date)
    register_table(spark, lake.name("dim_date"), lake.dim_date)


def known_fact_tickers(spark: SparkSession, lake: Lakehouse, run_rows: DataFrame) -> DataFrame:
    """Tickers of the fact so far, after appending the run's new ones to the ticker list.

    A lake without the list (written before it existed) is read from the
    fact once.  Appending to a folder the same plan reads is safe; only
    overwriting it is not.
    """
    listed = path_exists(spark, lake.fact_tickers)
    if listed:
        known = spark.read.parquet(lake.fact_tickers)
    else:
        known = read_or_empty(spark, lake.fact, FACT_SCHEMA).select("ticker").where(F.col("ticker").isNotNull()).distinct()
    new = run_rows.select("ticker").where(F.col("ticker").isNotNull()).distinct().join(known, "ticker", "left_anti")
    append_rows(new if listed else known.unionByName(new), lake.fact_tickers)
    return spark.read.parquet(lake.fact_tickers)


def write_fact(
    spark: SparkSession,
    lake: Lakehouse,
    rows: DataFrame,
    first: dt.date,
    last: dt.date,
    gap_policy: str = "previous_row",
) -> None:
    """Compute the fact over ``rows`` and rewrite the partitions ``first``..``last``."""
    fact = fact_positions(rows, gap_policy=gap_policy, keep_from=first, keep_to=last)
    # Rows sorted by key inside each file keep Parquet min/max statistics
    # tight, so readers filtering on an account or ticker skip row groups.
    overwrite_partitions(fact, lake.fact, order=("ticker", "account_id"))
    register_table(spark, lake.name("fact_positions"), lake.fact, partitioned=True, days=_days(first, last))


def build_gold(
    spark: SparkSession,
    lake: Lakehouse,
    silver: DataFrame,
    mapping: DataFrame,
    first: dt.date,
    last: dt.date,
    gap_policy: str = "previous_row",
) -> bool:
    """Dimensions, then fact partitions, for run days ``first``..``last``.

    Reads the run days plus one lookback day.  Days without rows lose the facts
    they had.  Returns False when that goes for all of them; nothing else is
    written then.
    """
    rows = lookback_scan(silver, first, last).drop("is_lookback")
    run_rows = rows.where(F.col("ingested_date") >= F.lit(first))
    # One row per day reaches the driver.
    filled = {day["ingested_date"] for day in run_rows.groupBy("ingested_date").agg(F.count("ticker").alias("n")).collect() if day["n"]}
    if filled:
        write_dimensions(spark, lake, run_rows, mapping, first, last)
        write_fact(spark, lake, rows, first, last, gap_policy)
    overwrite_with_nothing(spark, lake.fact, [day for day in _days(first, last) if day not in filled], FACT_SCHEMA)
    return bool(filled)


def silver_to_gold(
    spark: SparkSession,
    lake: Lakehouse,
    silver: DataFrame,
    mapping: DataFrame,
    today: dt.date,
    days: tuple[dt.date, dt.date] | None = None,
) -> RunResult:
    """Incremental gold build; ``days`` overrides the range the mark gives.

    The mark (today - 1) is appended after all three tables are written, and
    not at all on empty input.
    """
    prepare(spark)
    if days is None:
        days = incremental_days(mark_of(read_marks(spark, lake), GOLD_JOB), today)
    first, last = days
    wrote = build_gold(spark, lake, silver, mapping, first, last)
    if wrote:
        advance_marks(spark, lake, [GOLD_JOB], today - dt.timedelta(days=1))
    return RunResult(first, last, wrote)


def gold_backfill(
    spark: SparkSession,
    lake: Lakehouse,
    silver: DataFrame,
    mapping: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    today: dt.date,
) -> RunResult:
    """Rebuild fact partitions ``start``..``end`` and the dimensions; the mark is untouched."""
    prepare(spark)
    if start is None:
        return silver_to_gold(spark, lake, silver, mapping, today)
    end = end or today
    if start > end:
        return RunResult(None, None, False)
    return RunResult(start, end, build_gold(spark, lake, silver, mapping, start, end))


def repair_late_days(spark: SparkSession, lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Rebuild the fact days that no longer match silver, and report what changed.

    Returns ``ingested_date``, ``rows_added`` and ``rows_changed`` for every
    rewritten day.  Late snapshots also change later days whose previous close
    they are.  Marks stay as they are, and a second run finds nothing to do.
    """
    prepare(spark)
    keys = ["ingested_date", "account_id", "ticker"]
    measures = [name for name in FACT_COLUMNS if name not in keys]
    fresh = fact_positions(silver)
    side = lambda fact, name: fact.select(*keys, F.struct(*measures).alias(name))
    both = side(fresh, "new").join(side(read_or_empty(spark, lake.fact, FACT_SCHEMA), "old"), keys, "full")
    new, old = F.col("new"), F.col("old")
    days = both.groupBy("ingested_date").agg(
        F.count_if(old.isNull()).alias("rows_added"),
        F.count_if(new.isNotNull() & old.isNotNull() & ~new.eqNullSafe(old)).alias("rows_changed"),
        F.count_if(new.isNull()).alias("gone"),
        F.count("new").alias("left"),
    )
    # One row per stale day reaches the driver.
    stale = days.where("rows_added + rows_changed + gone > 0").collect()
    if stale:
        dates = [day["ingested_date"] for day in stale]
        rows = fresh.where(F.col("ingested_date").isin(dates))
        known_fact_tickers(spark, lake, rows)
        overwrite_partitions(rows, lake.fact, order=("ticker", "account_id"))
        overwrite_with_nothing(spark, lake.fact, [day["ingested_date"] for day in stale if not day["left"]], FACT_SCHEMA)
        register_table(spark, lake.name("fact_positions"), lake.fact, partitioned=True, days=dates)
    report = [(day["ingested_date"], day["rows_added"], day["rows_changed"]) for day in stale]
    return spark.createDataFrame(report, "ingested_date date, rows_added long, rows_changed long")


def combined_refresh(
    spark: SparkSession, lake: Lakehouse, lines: DataFrame | str, mapping: DataFrame, today: dt.date
) -> RunResult:
    """Silver incrementally, then gold for the touched days plus the following day.

    Extending gold by one day refreshes the next day's change and return
    after its previous close may have moved.
    """
    prepare(spark)
    silver_run = bronze_to_silver(spark, lake, lines, today)
    if not silver_run.wrote and not silver_run.emptied:
        return RunResult(None, None, False)
    first, last = silver_run.first_day, silver_run.last_day
    end = min(last + dt.timedelta(days=1), today)
    wrote = build_gold(spark, lake, read_silver(spark, lake), mapping, first, end)
    if wrote and silver_run.wrote:
        advance_marks(spark, lake, [GOLD_JOB], today - dt.timedelta(days=1))
    return RunResult(first, end, wrote)


def read_fact(spark: SparkSession, lake: Lakehouse, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The fact table, optionally limited to ``first``..``last`` (partition pruned)."""
    fact = spark.read.parquet(lake.fact)
    if first is not None and last is not None:
        fact = fact.where(F.col("ingested_date").between(F.lit(first), F.lit(last)))
    return fact.select(*[f.name for f in FACT_SCHEMA.fields])


# ---------------------------------------------------------------- landing


def landed_records(payloads: DataFrame) -> DataFrame:
    """Records of accepted payloads, stamped with the capture time in UTC."""
    ts = F.col("captured_at")
    # The stamp spelling of earlier landings: the fraction is omitted when it is zero.
    whole_second = F.date_format(ts, "SSSSSS") == "000000"
    ts_text = F.concat(
        F.when(whole_second, F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).otherwise(
            F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        ),
        F.lit("+00:00"),
    )
    day = F.to_date(ts)
    return stamped_records(payloads, ts_text, F.date_format(day, "yyyy-MM-dd")).select(
        "capture_id",
        "account_id",
        "dataset",
        F.col("record_index").cast("int").alias("record_index"),
        ts.alias("ingested_timestamp"),
        day.alias("ingested_date"),
        "record",
    )


def _captured(payloads: DataFrame) -> tuple[list[dt.date], list[str]]:
    """Every day from the first to the last capture, and the names of the datasets."""
    day = F.to_date("captured_at")
    span = payloads.agg(F.min(day).alias("first"), F.max(day).alias("last"), F.collect_set("dataset").alias("datasets")).first()
    return (_days(span["first"], span["last"]) if span["first"] else []), sorted(span["datasets"])


def land_bronze(spark: SparkSession, lake: Lakehouse, payloads: DataFrame) -> dict[str, int]:
    """Land payload records as JSON lines by dataset and UTC day; return how many were written.

    Each line names its account, its capture and the record's position in it.
    A capture lands once: rows of one ``capture_id`` are copies of each other,
    and records that these days already hold are not written again.  So a
    landing can be repeated, also after it stopped midway.  Bad payloads go to the
    dead-letter folder.  If the landing write fails, the whole batch of
    payloads is saved as dead letters and the error is raised again.  Counts
    are given per dataset and as ``total``, and logged.
    """
    prepare(spark)
    days, datasets = _captured(payloads)
    dead = payload_dead_letters(payloads).select(
        "capture_id", "account_id", "dataset", "response_shape", "captured_at", "reason", "body"
    )
    write_dead_letters(dead, lake.dead_letters, days)
    landed = read_landed(spark, lake.bronze, days).select("capture_id", "record_index")
    # The bodies are parsed once for the counts and the write; lost blocks are computed again.
    fresh = (
        landed_records(payloads)
        .join(landed, ["capture_id", "record_index"], "left_anti")
        .dropDuplicates(["capture_id", "record_index"])
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        found = {row["dataset"]: row["count"] for row in fresh.groupBy("dataset").count().collect()}
        (
            fresh.hint("rebalance", "dataset", "ingested_date")
            .write.mode("append")
            .options(**JSON_STAMPS)
            .partitionBy("dataset", "ingested_date")
            .json(lake.bronze)
        )
    except Exception:
        write_dead_letters(payloads.withColumn("reason", F.lit("write_failed")), lake.dead_letters, days)
        raise
    finally:
        fresh.unpersist()
    counts = {dataset: found.get(dataset, 0) for dataset in datasets} | {"total": sum(found.values())}
    for dataset, records in counts.items():
        log.info("landed %d records: %s", records, dataset)
    return counts


def write_dead_letters(dead: DataFrame, path: str, days: list[dt.date]) -> None:
    """Save payloads as JSON by reason and capture day, each capture once for that reason."""
    spark = dead.sparkSession
    dead = dead.withColumn("captured_date", F.to_date("captured_at"))
    if days and path_exists(spark, path):
        saved = spark.read.schema("capture_id long, reason string, captured_date date").json(path)
        saved = saved.where(F.col("captured_date").between(F.lit(days[0]), F.lit(days[-1])))
        dead = dead.join(saved.select("reason", "capture_id"), ["reason", "capture_id"], "left_anti")
    dead = dead.dropDuplicates(["reason", "capture_id"])
    dead.write.mode("append").options(**JSON_STAMPS).partitionBy("reason", "captured_date").json(path)


def payloads_to_gold(spark: SparkSession, lake: Lakehouse, payloads: DataFrame, mapping: DataFrame) -> RunResult:
    """Land payloads, load silver from the landed files of their days, and rebuild gold for those days.

    A backfill: the jobs' marks stay as they are, and running it again changes nothing.
    """
    land_bronze(spark, lake, payloads)
    days, _ = _captured(payloads)
    if not days or load_silver(spark, lake, lake.bronze, days[0], days[-1]) is None:
        return RunResult(None, None, False)
    return RunResult(days[0], days[-1], build_gold(spark, lake, read_silver(spark, lake), mapping, days[0], days[-1]))


def ingest_counts(payloads: DataFrame) -> DataFrame:
    """Per dataset and in total: payloads, landed records and dead letters.

    Each payload's record count is read from its body in the same pass, so a
    dataset whose payloads were all empty or dead-lettered reports zero, and
    no join is needed.
    """
    per_payload = classify_payloads(payloads)
    return per_payload.rollup("dataset").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("long").alias("records"),
        F.count("reason").alias("dead_letters"),
    )


__all__ = [
    "BRONZE_JOB",
    "GOLD_JOB",
    "RunResult",
    "advance_marks",
    "bronze_backfill",
    "bronze_to_silver",
    "build_gold",
    "combined_refresh",
    "gold_backfill",
    "ingest_counts",
    "land_bronze",
    "landed_records",
    "load_silver",
    "payloads_to_gold",
    "read_fact",
    "read_marks",
    "read_silver",
    "repair_late_days",
    "replay_daily_runs",
    "replay_schedule",
    "seed_marks",
    "silver_to_gold",
    "write_dimensions",
    "write_fact",
]


# ---------------------------------------------------------------- replay


def replay_schedule(days_with_rows: list[dt.date], first_today: dt.date, last_today: dt.date) -> list[tuple[dt.date, dt.date, dt.date]]:
    """Runs (today, first run day, last run day) that write, for one incremental run per day.

    Starts with no mark; a run whose days have no rows writes nothing and
    keeps the mark.  Only the sorted list of dates with data is needed, so
    the schedule is resolved on the driver from dates alone.
    """
    have = set(days_with_rows)
    mark: dt.date | None = None
    runs = []
    today = first_today
    while today <= last_today:
        first, last = incremental_days(mark, today)
        if any(first + dt.timedelta(days=i) in have for i in range((last - first).days + 1)):
            runs.append((today, first, last))
            mark = today - dt.timedelta(days=1)
        today += dt.timedelta(days=1)
    return runs


def replay_daily_runs(
    spark: SparkSession,
    lake: Lakehouse,
    silver: DataFrame,
    mapping: DataFrame,
    first_today: dt.date,
    last_today: dt.date,
) -> DataFrame:
    """The fact table left by one incremental gold run per day, computed in one pass.

    Each date's final value comes from the last run covering it, which read
    from that run's first day minus one.  So the date's previous close counts
    only if the pair's previous row is on or after that bound.  One mark row
    is appended per writing run and the calendar gains each run's days.
    """
    prepare(spark)
    # Only the distinct landing days reach the driver (one per calendar day).
    dates = [r["ingested_date"] for r in silver.select("ingested_date").distinct().collect()]
    runs = replay_schedule(sorted(d for d in dates if d is not None), first_today, last_today)
    bounds: dict[dt.date, dt.date] = {}
    for _, first, last in runs:
        for d in _days(first, last):
            bounds[d] = first - dt.timedelta(days=1)
    if not bounds:
        return spark.createDataFrame([], FACT_SCHEMA)
    # One row per replayed day: bounded by the replay span, not by the data.
    reads = spark.createDataFrame(sorted(bounds.items()), "ingested_date date, read_from date")
    lo, hi = min(bounds), max(bounds)
    rows = silver.where(F.col("ingested_date").between(F.lit(lo - dt.timedelta(days=1)), F.lit(hi)))
    daily = with_previous_close(daily_prices(rows)).join(F.broadcast(reads), "ingested_date")
    prev = F.when(F.col("previous_date") >= F.col("read_from"), F.col("previous_close"))
    fact = fact_from_daily(daily, prev)
    write_dimensions(spark, lake, rows.where(F.col("ingested_date") >= F.lit(lo)), mapping, lo, hi)
    overwrite_partitions(fact, lake.fact)
    register_table(spark, lake.name("fact_positions"), lake.fact, partitioned=True)
    marks = spark.createDataFrame(
        [(GOLD_JOB, t - dt.timedelta(days=1), now_utc()) for t, _, _ in runs], MARKS_SCHEMA
    )
    append_rows(marks, lake.marks)
    return read_fact(spark, lake)
