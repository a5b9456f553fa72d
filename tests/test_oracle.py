"""Each query equals an independent DuckDB formulation over the same tables."""

from __future__ import annotations

import pytest
from holdlake.operators import  asset_history, marks
from holdlake.plans import core, oracles
from holdlake.sources import bronze, payloads, silver
from tests.compare import assert_same_rows


JSON_CASES = [
    ("payload_records", core.payload_records_query, payloads.PAYLOAD_RECORDS_SQL, ["capture_id", "record_index"]),
    ("land_bronze", core.land_bronze, oracles.LAND_BRONZE_SQL, ["capture_id", "record_index"]),
]


@pytest.mark.parametrize("name,query,sql,key", JSON_CASES, ids=[c[0] for c in JSON_CASES])
def test_records_match_duckdb(spark, sf001, name, query, sql, key):
    assert_same_rows(query(spark, sf001), sf001, sql, key, json_cols=("record",))
