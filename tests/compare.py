"""Compare a Spark result with a reference result row by row, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("study_specs", "participants", "responses", "call_archive")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(b, float) and isinstance(a, (int,)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, ref_rows, columns, rel: float = 1e-6, abs_: float = 1e-9):
    """Every Spark row matches one reference row (sorted by all columns), values within tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"


def check_against_sql(spark, fn, sql: str, data_dir: str, **tol):
    df = fn(spark, data_dir)
    cols = df.columns
    con = duck(data_dir)
    ref = con.sql(sql)
    assert [c.lower() for c in ref.columns] == [c.lower() for c in cols], f"columns differ: {ref.columns} vs {cols}"
    assert_same_rows(df.collect(), ref.fetchall(), cols, **tol)
