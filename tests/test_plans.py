"""Plan checks: pushdown, pruning, broadcast of small dimensions, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

from holdlake.operators.daily import fact_positions
from holdlake.plans import analytics, core, jobs
from holdlake.plans.core import fresh_lake
from holdlake.sinks.tables import overwrite_partitions
from holdlake.sources.silver import lookback_scan, partition_scan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_headline_plans(spark, sf001):
    for q in [core.fact_positions, core.star_join, core.conform_silver, analytics.market_beta, analytics.missed_schedule_slots]:
        plan = _plan(q(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, q.__name__


def test_run_window_reaches_the_scan(spark, sf001):
    rows = lookback_scan(core.positions(spark, sf001), dt.date(2025, 4, 1), dt.date(2025, 4, 7))
    plan = _plan(fact_positions(rows.drop("is_lookback")))
    assert "PushedFilters: [IsNotNull(ingested_date), GreaterThanOrEqual(ingested_date,2025-03-31)" in plan
    assert "ReadSchema: struct<account_id:bigint,ticker:string,asset_currency" in plan
    assert "name:string" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_partitioned_silver_is_pruned(spark, sf001):
    lake = fresh_lake(spark, "test-prune")
    overwrite_partitions(core.positions(spark, sf001), lake.silver)
    silver = jobs.read_silver(spark, lake)
    plan = _plan(partition_scan(silver, [dt.date(2025, 4, 15)]))
    assert "PartitionFilters: [isnotnull(ingested_date" in plan and "2025-04-15" in plan


def test_small_dimensions_are_broadcast(spark, sf001):
    df = core.star_join(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "BroadcastHashJoin" in _plan(df)
