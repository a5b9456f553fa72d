"""Bronze object keys derived from capture metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capture_key(dataset: Column, account_id: Column, captured_at: Column, prefix: str = "bronze") -> Column:
    """``<prefix>/<dataset>/<account>/YYYY/MM/DD/<dataset>_YYYYMMDDTHHMMSS.json`` in UTC."""
    return F.concat(
        F.lit(prefix + "/"),
        dataset,
        F.lit("/"),
        account_id.cast("string"),
        F.lit("/"),
        F.date_format(captured_at, "yyyy/MM/dd"),
        F.lit("/"),
        dataset,
        F.lit("_"),
        F.date_format(captured_at, "yyyyMMdd'T'HHmmss"),
        F.lit(".json"),
    )


# DuckDB formulation used as an independent check.
CAPTURE_KEYS_SQL = """
SELECT capture_id, 'bronze/' || dataset || '/' || account_id || '/' || strftime(captured_at, '%Y/%m/%d') || '/'
  || dataset || '_' || strftime(captured_at, '%Y%m%dT%H%M%S') || '.json' AS file_key
FROM payloads
"""
