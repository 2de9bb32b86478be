"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["ledger_archives", "held_archives", "ledger_members", "ledger_lines", "archive_blobs",
          "operator_registry", "wh_operators", "wh_expenses", "wh_summary"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (required)."""
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = f"{base_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, duck_rows, rel=1e-9, abs_=1e-6, places=6):
    a = normalize(spark_rows, places)
    b = normalize(duck_rows, places)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}; first spark {a[:3]} duck {b[:3]}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def spark_vs_sql(df, base_dir: str, sql: str, **kw):
    rows = [tuple(r) for r in df.collect()]
    con = duck(base_dir)
    drows = con.execute(sql).fetchall()
    assert [c for c in df.columns] == [d[0] for d in con.execute(sql).description], \
        f"columns {df.columns} vs {[d[0] for d in con.execute(sql).description]}"
    assert_same(rows, drows, **kw)
    return rows
