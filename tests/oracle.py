"""Run a job and a DuckDB statement over the same table folder and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["detections", "staging_detections", "weather_readings", "camera_changes", "road_segments",
          "traffic_series", "frames", "frame_boxes", "accidents"]


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9, drop=()) -> tuple[Counter, Counter]:
    """Rows only the job returned, and rows only the SQL returned (as Counters)."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = Counter(tuple(_norm(r[c], digits) for c in cols) for r in spark_df.select(*cols).collect())
    rel = con.sql(sql)
    want_rows = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(_norm(row[i], digits) for i in idx) for row in want_rows)
    return got - want, want - got
