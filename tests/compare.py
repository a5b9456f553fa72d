"""Row-set comparison of Spark results with expected rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import numpy as np

INPUT_TABLES = [
    "positions",
    "bronze_lines",
    "payloads",
    "run_log",
    "asset_mapping",
    "job_marks",
    "calendar_stored",
]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def _json_canon(v):
    return None if v is None else canon(json.loads(v))


def assert_same_rows(
    spark_df, root: str, sql: str, key: list[str] | None = None, rel: float = 1e-9, json_cols: tuple[str, ...] = ()
) -> None:
    """Spark result equals the DuckDB result as a multiset of rows (columns by name).

    Columns in ``json_cols`` hold JSON text and are compared as parsed values.
    """
    cols, expected = duck_rows(root, sql)
    got_cols = spark_df.columns
    assert sorted(cols) == sorted(got_cols), (cols, got_cols)
    order = [got_cols.index(c) for c in cols]
    conv = [_json_canon if c in json_cols else canon for c in cols]
    got = [tuple(f(r[i]) for f, i in zip(conv, order)) for r in spark_df.collect()]
    want = [tuple(f(x) for f, x in zip(conv, r)) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key:
        idx = [cols.index(k) for k in key]
        def kf(r):
            return tuple((r[i] is None, repr(r[i])) for i in idx)

        got.sort(key=kf)
        want.sort(key=kf)
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(a, b, rel) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ; first: spark={bad[0][0]} duckdb={bad[0][1]} cols={cols}"
