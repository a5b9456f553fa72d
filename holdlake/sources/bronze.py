"""Landed bronze lines: folder dating, scans and parsing to typed silver columns.

Bronze is one JSON document per line.  Files of earlier captures are keyed by
dataset, account and landing day, in either of two folder layouts::

    bronze/<dataset>/<account>/YYYY/MM/DD/<file>
    bronze/<dataset>/account_id=<account>/ingested_date=YYYY-MM-DD/<file>

This library lands all accounts of a day together, with the account and the
capture named beside each record::

    bronze/dataset=<dataset>/ingested_date=YYYY-MM-DD/<file>

A bronze frame has at least ``file_path`` and ``line``, plus an optional
``line_id``.  The folder, not the date embedded in a line, dates each line.
Frames that already carry ``dataset``, ``account_id`` and ``folder_date`` are
taken as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.functions.parsing import (
    is_json_object,
    lenient_date,
    lenient_double,
    lenient_utc_timestamp,
)
from holdlake.functions.structs import flatten_structs
from holdlake.schemas import BRONZE_POSITION_SCHEMA, MEASURES

# What follows the dataset folder in a valid path, in either layout.
_LAYOUT = r"^[^/]+/([0-9]+/[0-9]{4}/[0-9]{2}/[0-9]{2}|account_id=[0-9]+/ingested_date=[0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"

LANDED_SCHEMA = (
    "capture_id long, account_id long, record_index int, ingested_timestamp timestamp, record string, dataset string, ingested_date date"
)
# Keeps microseconds, which the default spelling may cut.
JSON_STAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def folder_parts(file_path: Column, root: str = "bronze") -> Column:
    """Struct (dataset, account_id, folder_date) parsed from a landed file path below ``root``.

    All three are NULL when the path fits neither layout or names a date that
    does not exist.  One regular expression validates the layout; the parts
    are then read by position from the split path.
    """
    below = F.when(file_path.startswith(f"{root}/"), F.substring(file_path, len(root) + 2, 2**31 - 1))
    parts = F.split(below, "/")
    keyed = F.get(parts, 1).startswith("account_id=")
    account = F.when(keyed, F.substring(F.get(parts, 1), 12, 2**31 - 1)).otherwise(F.get(parts, 1))
    day_text = F.when(keyed, F.substring(F.get(parts, 2), 15, 10)).otherwise(
        F.concat_ws("-", F.get(parts, 2), F.get(parts, 3), F.get(parts, 4))
    )
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    account_id = account.try_cast("long")
    ok = below.rlike(_LAYOUT) & day.isNotNull() & account_id.isNotNull()
    return F.struct(
        F.when(ok, F.get(parts, 0)).alias("dataset"), F.when(ok, account_id).alias("account_id"), F.when(ok, day).alias("folder_date")
    )


def path_date(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """Dataset, account and folder date of every landed line."""
    return lines.select("line_id", folder_parts(F.col("file_path"), root).alias("p")).select(
        "line_id", "p.dataset", "p.account_id", "p.folder_date"
    )


def with_folder(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """Add ``dataset``, ``account_id`` and ``folder_date`` columns from the path, unless they are there."""
    if "folder_date" in lines.columns:
        return lines
    return lines.withColumn("_folder", folder_parts(F.col("file_path"), root)).select(
        "*", "_folder.dataset", "_folder.account_id", "_folder.folder_date"
    ).drop("_folder")


def position_lines(
    lines: DataFrame, days: Iterable[dt.date] | None = None, root: str = "bronze"
) -> DataFrame:
    """Position lines dated by folder, optionally limited to the given days."""
    if "folder_date" not in lines.columns:
        lines = lines.where(F.col("file_path").startswith(f"{root}/positions/"))  # a filter that Parquet can use
    out = with_folder(lines, root).where(F.col("dataset") == "positions")
    if days is not None:
        out = out.where(F.col("folder_date").isin(list(days)))
    return out


def parsed_positions(lines: DataFrame) -> DataFrame:
    """Keep JSON-object lines and parse them once with the all-text bronze schema."""
    return lines.where(is_json_object(F.col("line"))).withColumn(
        "j", F.from_json("line", BRONZE_POSITION_SCHEMA)
    )


# A member name of an object and the bare number after it.
_NUMBER_MEMBER = r'([{,]\s*"(?:[^"\\]|\\.)*+"\s*:\s*)(-?[0-9][0-9.eE+-]*)'

_LEAVES = [
    ("instrument_ticker", "instrument.ticker"),
    ("instrument_name", "instrument.name"),
    ("instrument_isin", "instrument.isin"),
    ("instrument_currency", "instrument.currency"),
    ("createdAt", "createdAt"),
    ("quantity", "quantity"),
    ("quantityAvailableForTrading", "quantityAvailableForTrading"),
    ("quantityInPies", "quantityInPies"),
    ("currentPrice", "currentPrice"),
    ("averagePricePaid", "averagePricePaid"),
    ("walletImpact_currency", "walletImpact.currency"),
    ("walletImpact_totalCost", "walletImpact.totalCost"),
    ("walletImpact_currentValue", "walletImpact.currentValue"),
    ("walletImpact_unrealizedProfitLoss", "walletImpact.unrealizedProfitLoss"),
    ("walletImpact_fxImpact", "walletImpact.fxImpact"),
    ("ingested_timestamp", "ingested_timestamp"),
]


def bronze_scan(lines: DataFrame, days: Iterable[dt.date], root: str = "bronze") -> DataFrame:
    """Position lines of the given days with every leaf as text, one row per line.

    Numbers keep their spelling (``1.50``, ``1e3``); they are quoted before
    parsing, as the parser would rewrite them.
    """
    objects = position_lines(lines, days, root).where(is_json_object(F.col("line")))
    quoted = F.regexp_replace("line", _NUMBER_MEMBER, '$1"$2"')
    parsed = objects.withColumn("j", F.from_json(quoted, BRONZE_POSITION_SCHEMA))
    flat = flatten_structs(parsed.select("line_id", "folder_date", "j.*"), keep=["line_id", "folder_date"])
    return flat.select("line_id", "folder_date", *[name for name, _ in _LEAVES])


def _leaf(j: Column, path: str) -> Column:
    for part in path.split("."):
        j = j.getField(part)
    return j


def conform_columns(j: Column, account_id: Column, ingested_date: Column) -> list[Column]:
    """The silver columns (with the account) from a parsed bronze struct ``j``."""
    measures = {name: lenient_double(_leaf(j, path)) for name, path in MEASURES}
    return [
        account_id.alias("account_id"),
        j["instrument"]["name"].alias("name"),
        j["instrument"]["ticker"].alias("ticker"),
        j["instrument"]["isin"].alias("isin"),
        lenient_utc_timestamp(j["createdAt"]).alias("created_at"),
        j["instrument"]["currency"].alias("asset_currency"),
        measures["avg_price_paid"].alias("avg_price_paid"),
        measures["current_price"].alias("current_price"),
        measures["quantity"].alias("quantity"),
        measures["quantity_available_for_trading"].alias("quantity_available_for_trading"),
        measures["quantity_in_pies"].alias("quantity_in_pies"),
        j["walletImpact"]["currency"].alias("account_currency"),
        measures["current_value"].alias("current_value"),
        measures["fx_impact"].alias("fx_impact"),
        measures["total_cost"].alias("total_cost"),
        measures["unrealized_profit_loss"].alias("unrealized_profit_loss"),
        lenient_utc_timestamp(j["ingested_timestamp"]).alias("ingested_timestamp"),
        ingested_date.alias("ingested_date"),
    ]


def conform_silver(
    lines: DataFrame, days: Iterable[dt.date] | None = None, root: str = "bronze"
) -> DataFrame:
    """Flatten, rename and type position lines into silver rows; drops no object line."""
    parsed = parsed_positions(position_lines(lines, days, root))
    return parsed.select(*conform_columns(F.col("j"), F.col("account_id"), F.col("folder_date")))


def lenient_measures(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """The nine measures of each position line as doubles (junk becomes NULL)."""
    parsed = parsed_positions(position_lines(lines, None, root))
    cols = []
    for name, path in [
        ("quantity", "quantity"),
        ("quantity_available_for_trading", "quantityAvailableForTrading"),
        ("quantity_in_pies", "quantityInPies"),
        ("current_price", "currentPrice"),
        ("avg_price_paid", "averagePricePaid"),
        ("total_cost", "walletImpact.totalCost"),
        ("current_value", "walletImpact.currentValue"),
        ("unrealized_profit_loss", "walletImpact.unrealizedProfitLoss"),
        ("fx_impact", "walletImpact.fxImpact"),
    ]:
        cols.append(lenient_double(F.col("j." + path)).alias(name))
    return parsed.select("line_id", *cols)


def lenient_timestamps(lines: DataFrame, root: str = "bronze") -> DataFrame:
    """Creation and ingestion stamps of each position line in UTC, plus the embedded date."""
    parsed = parsed_positions(position_lines(lines, None, root))
    return parsed.select(
        "line_id",
        lenient_utc_timestamp(F.col("j.createdAt")).alias("created_at"),
        lenient_utc_timestamp(F.col("j.ingested_timestamp")).alias("ingested_timestamp"),
        lenient_date(F.col("j.ingested_date")).alias("embedded_date"),
    )


def read_bronze_files(
    spark: SparkSession, bronze_root: str, dataset: str, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Read text files landed per account into a bronze frame (``file_path``, ``line``).

    With ``days``, only the folders of those days are listed, in both layouts;
    absent days are skipped.  The driver only resolves folder names; executors
    read the files.  Paths are given from ``bronze/`` on, wherever the root is.
    """
    base = f"{bronze_root.rstrip('/')}/{dataset}"
    patterns = [base] if days is None else [
        pattern for d in days for pattern in (f"{base}/*/{d:%Y/%m/%d}", f"{base}/account_id=*/ingested_date={d:%Y-%m-%d}")
    ]
    paths = [pattern for pattern in patterns if _glob_has_match(spark, pattern)]
    if not paths:
        return spark.createDataFrame([], "file_path string, line string")
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(paths)
        .select(path_below(spark, bronze_root).alias("file_path"), F.col("value").alias("line"))
    )


def path_below(spark: SparkSession, bronze_root: str) -> Column:
    """The path of a row's file, starting with ``bronze/`` in place of ``bronze_root``."""
    root = spark._jvm.org.apache.hadoop.fs.Path(bronze_root).toUri().getRawPath().rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    return F.concat(F.lit("bronze/"), F.substring(path, F.locate(root, path) + len(root), F.length(path)))


def read_landed(
    spark: SparkSession, bronze_root: str, days: Iterable[dt.date] | None = None, dataset: str = "*"
) -> DataFrame:
    """Records landed by this library, one row per capture and record; only the folders of ``days`` are read."""
    root = bronze_root.rstrip("/")
    patterns = [f"{root}/dataset={dataset}" if days is None else f"{root}/dataset={dataset}/ingested_date={d}" for d in days or [None]]
    paths = [pattern for pattern in patterns if _glob_has_match(spark, pattern)]
    if not paths:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).options(basePath=root, **JSON_STAMPS).json(paths)


def run_lines(spark: SparkSession, bronze_root: str, days: list[dt.date]) -> DataFrame:
    """Position lines of the given days from all layouts below ``bronze_root``, with their folder's parts."""
    per_account = with_folder(read_bronze_files(spark, bronze_root, "positions", days))
    landed = read_landed(spark, bronze_root, days, "positions").select(
        F.lit("bronze/dataset=positions").alias("file_path"),
        F.col("record").alias("line"),
        "dataset",
        "account_id",
        F.col("ingested_date").alias("folder_date"),
    )
    return per_account.unionByName(landed)


def _glob_has_match(spark: SparkSession, pattern: str) -> bool:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


__all__ = [
    "bronze_scan",
    "conform_silver",
    "folder_parts",
    "lenient_measures",
    "lenient_timestamps",
    "path_date",
    "position_lines",
    "read_bronze_files",
    "read_landed",
    "run_lines",
    "with_folder",
]


# DuckDB formulations used as independent checks.
PATH_DATE_SQL = r"""
WITH p AS (
  SELECT line_id, file_path,
    regexp_matches(file_path, '^bronze/[^/]+/[0-9]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+$') AS a,
    regexp_matches(file_path, '^bronze/[^/]+/account_id=[0-9]+/ingested_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+$') AS b
  FROM bronze_lines
),
q AS (
  SELECT line_id,
    CASE WHEN a OR b THEN regexp_extract(file_path, '^bronze/([^/]+)/', 1) END AS ds,
    CASE WHEN a THEN regexp_extract(file_path, '^bronze/[^/]+/([0-9]+)/', 1)
         WHEN b THEN regexp_extract(file_path, 'account_id=([0-9]+)/', 1) END AS acct,
    CASE WHEN a THEN try_strptime(regexp_extract(file_path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$', 1), '%Y/%m/%d')
         WHEN b THEN try_strptime(regexp_extract(file_path, 'ingested_date=([0-9-]+)/', 1), '%Y-%m-%d') END AS d
  FROM p
)
SELECT line_id, CASE WHEN d IS NOT NULL THEN ds END AS dataset,
  CASE WHEN d IS NOT NULL THEN TRY_CAST(acct AS BIGINT) END AS account_id, CAST(d AS DATE) AS folder_date
FROM q
"""

def object_lines_sql() -> str:
    """DuckDB rows (line_id, line, account_id, folder_date) of position lines that are JSON objects."""
    return _OBJECT_LINES_SQL


_OBJECT_LINES_SQL = f"""
SELECT line_id, CASE WHEN obj THEN raw END AS line, account_id, folder_date FROM (
  SELECT b.line_id, b.line AS raw, p.account_id, p.folder_date,
    CASE WHEN json_valid(b.line) THEN json_type(b.line) = 'OBJECT' ELSE false END AS obj
  FROM bronze_lines b JOIN ({PATH_DATE_SQL}) p ON b.line_id = p.line_id
  WHERE p.dataset = 'positions'
) WHERE obj
"""


def number_sql(path: str) -> str:
    v = f"json_extract_string(line, '$.{path}')"
    return (
        f"CASE WHEN regexp_matches({v}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({v} AS DOUBLE) END"
    )


def timestamp_sql(path: str) -> str:
    v = f"json_extract_string(line, '$.{path}')"
    return (
        f"CAST(CASE WHEN regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]') THEN "
        f"try_strptime({v}, ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z', '%Y-%m-%dT%H:%M:%S%z']) END AS TIMESTAMPTZ)"
    )


LENIENT_DOUBLE_SQL = f"""
SELECT line_id, {number_sql('quantity')} AS quantity, {number_sql('quantityAvailableForTrading')} AS quantity_available_for_trading,
  {number_sql('quantityInPies')} AS quantity_in_pies, {number_sql('currentPrice')} AS current_price,
  {number_sql('averagePricePaid')} AS avg_price_paid, {number_sql('walletImpact.totalCost')} AS total_cost,
  {number_sql('walletImpact.currentValue')} AS current_value,
  {number_sql('walletImpact.unrealizedProfitLoss')} AS unrealized_profit_loss, {number_sql('walletImpact.fxImpact')} AS fx_impact
FROM ({_OBJECT_LINES_SQL})
"""

LENIENT_UTC_TIMESTAMP_SQL = f"""
SELECT line_id, {timestamp_sql('createdAt')} AS created_at, {timestamp_sql('ingested_timestamp')} AS ingested_timestamp,
  CASE WHEN regexp_matches(json_extract_string(line, '$.ingested_date'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
       THEN TRY_CAST(json_extract_string(line, '$.ingested_date') AS DATE) END AS embedded_date
FROM ({_OBJECT_LINES_SQL})
"""

def conform_silver_sql(lines: str = _OBJECT_LINES_SQL) -> str:
    """DuckDB rows of silver from a query that gives ``line``, ``account_id`` and ``folder_date``."""
    return f"""
SELECT account_id, json_extract_string(line, '$.instrument.name') AS name,
  json_extract_string(line, '$.instrument.ticker') AS ticker, json_extract_string(line, '$.instrument.isin') AS isin,
  {timestamp_sql('createdAt')} AS created_at, json_extract_string(line, '$.instrument.currency') AS asset_currency,
  {number_sql('averagePricePaid')} AS avg_price_paid, {number_sql('currentPrice')} AS current_price, {number_sql('quantity')} AS quantity,
  {number_sql('quantityAvailableForTrading')} AS quantity_available_for_trading, {number_sql('quantityInPies')} AS quantity_in_pies,
  json_extract_string(line, '$.walletImpact.currency') AS account_currency,
  {number_sql('walletImpact.currentValue')} AS current_value, {number_sql('walletImpact.fxImpact')} AS fx_impact,
  {number_sql('walletImpact.totalCost')} AS total_cost, {number_sql('walletImpact.unrealizedProfitLoss')} AS unrealized_profit_loss,
  {timestamp_sql('ingested_timestamp')} AS ingested_timestamp, folder_date AS ingested_date
FROM ({lines})
"""


CONFORM_SILVER_SQL = conform_silver_sql()

QUARANTINE_BAD_LINES_SQL = f"""
SELECT b.line_id, b.file_path,
  CASE WHEN p.folder_date IS NULL THEN 'bad_path' ELSE 'not_json' END AS reason
FROM bronze_lines b JOIN ({PATH_DATE_SQL}) p ON b.line_id = p.line_id
WHERE p.folder_date IS NULL OR NOT CASE WHEN json_valid(b.line) THEN json_type(b.line) = 'OBJECT' ELSE false END
"""

BRONZE_SCAN_SQL = f"""
SELECT line_id, folder_date,
  {", ".join(f"json_extract_string(line, '$.{path}') AS {name}" for name, path in _LEAVES)}
FROM ({_OBJECT_LINES_SQL})
WHERE folder_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-31' OR folder_date = DATE '2025-07-01'
"""
