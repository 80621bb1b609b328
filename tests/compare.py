"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("resort_dimensions", "guest_demographics", "guest_visitation",
              "guest_transactions", "season_renewals", "ml_models")


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def normalised(rows) -> list[tuple]:
    out = [tuple(list(v) if isinstance(v, (list, tuple)) else _norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def _assert_close(a, b, tol, context):
    if isinstance(a, float) and isinstance(b, float):
        assert math.isclose(a, b, rel_tol=tol, abs_tol=tol), context
    elif isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        assert len(a) == len(b), context
        for x, y in zip(a, b):
            _assert_close(_norm(x), _norm(y), tol, context)
    else:
        assert a == b, context


def assert_same_rows(spark_df, raw_dir: str, sql: str, float_tol: float = 1e-9) -> int:
    names, expected = duckdb_rows(raw_dir, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = normalised([tuple(r) for r in spark_df.collect()])
    want = normalised(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            _assert_close(a, b, float_tol, (g, w))
    return len(got)
