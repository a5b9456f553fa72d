"""Which texts are JSON, and how table folders reach the catalog."""

import pytest

from holdlake.functions.parsing import is_json_object
from holdlake.session import new_run_dir, prepare
from holdlake.sinks.tables import Lakehouse, register_table
from pyspark.sql import functions as F

# Made-up lines, and whether each is a single JSON object.
LINES = {
    '{"a":1}': True,
    ' {"a":1}\t': True,
    "{}": True,
    '{"a":1,"a":2}': True,
    '{"a":1}{"b":2}': False,
    '{"a":1} x}': False,
    '{"a":1},"b":{}': False,
    '{"a":1},{"b":2}': False,
    '{"a":1},2': False,
    '{"a":1},"#end"]': False,
    '{"a":"#end"}': True,
    "{'a':1}": False,
    '{"a":1': False,
    "[1]": False,
    "1": False,
    "null": False,
    "": False,
}


def test_single_json_object(spark):
    lines = prepare(spark).createDataFrame([(line,) for line in LINES] + [(None,)], "line string")
    found = {r[0]: r[1] for r in lines.select("line", is_json_object(F.col("line"))).collect()}
    assert found == LINES | {None: False}


def test_registering_never_replaces_a_table(spark):
    folder = new_run_dir(spark, "catalog-test")
    spark.range(3).write.parquet(f"{folder}/one")
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_tables")
    spark.range(5).write.mode("overwrite").saveAsTable("kept_tables.dim_asset")
    with pytest.raises(ValueError, match="already names"):
        register_table(spark, "kept_tables.dim_asset", f"{folder}/one")
    assert spark.table("kept_tables.dim_asset").count() == 5
    name = Lakehouse(folder).name("one")
    register_table(spark, name, f"{folder}/one")
    spark.range(4).write.mode("append").parquet(f"{folder}/one")
    register_table(spark, name, f"{folder}/one")
    assert spark.table(name).count() == 7


def test_scanned_numbers_keep_their_spelling(spark):
    from datetime import date

    from holdlake.sources.bronze import bronze_scan

    # A made-up line with unusual numbers, and text that looks like a member.
    line = r'{"quantity": 1.50, "currentPrice":1e3,"instrument":{"ticker":"A, \"x\": 5","name":"{7"},"walletImpact":{"totalCost":-0.0,"fxImpact":null}}'
    rows = spark.createDataFrame([(1, "bronze/positions/7/2025/03/01/a.json", line)], "line_id long, file_path string, line string")
    row = bronze_scan(rows, [date(2025, 3, 1)]).first()
    assert (row["quantity"], row["currentPrice"], row["walletImpact_totalCost"], row["walletImpact_fxImpact"]) == ("1.50", "1e3", "-0.0", None)
    assert (row["instrument_ticker"], row["instrument_name"]) == ('A, "x": 5', "{7")


def test_paths_count_only_below_the_root(spark):
    from holdlake.sources.bronze import path_date

    # Made-up paths: both layouts, another root, a day that does not exist, and a missing file name.
    paths = [
        "bronze/positions/7/2025/03/01/a.json",
        "bronze/account/account_id=8/ingested_date=2025-03-02/a.json",
        "old/bronze/positions/7/2025/03/01/a.json",
        "bronze/positions/7/2025/02/30/a.json",
        "bronze/positions/7/2025/03/01",
    ]
    rows = path_date(spark.createDataFrame(list(enumerate(paths)), "line_id long, file_path string")).orderBy("line_id").collect()
    assert [(r["dataset"], r["account_id"], str(r["folder_date"])) for r in rows] == [
        ("positions", 7, "2025-03-01"), ("account", 8, "2025-03-02"), *[(None, None, "None")] * 3
    ]
