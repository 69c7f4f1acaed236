"""Helpers to compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("sensor_samples", "imported_recordings", "recording_files", "flat_exports",
          "run_metrics", "model_registry")


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, Decimal):
        return round(float(v), digits)
    return v


def rows_of(records, columns, digits):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def assert_same(spark_df, con, sql, digits: int = 6, columns=None):
    """Spark rows equal DuckDB rows as multisets, doubles rounded to `digits` places."""
    columns = list(columns or spark_df.columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = set(columns) - set(names)
    assert not missing, f"oracle lacks columns {missing}"
    expected = [dict(zip(names, r)) for r in cur.fetchall()]
    got = [r.asDict() for r in spark_df.collect()]
    a = rows_of(got, columns, digits)
    b = rows_of(expected, columns, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark  {x}\n oracle {y}"
