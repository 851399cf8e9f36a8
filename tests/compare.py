"""Compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("users", "sessions", "shop_orders", "order_items", "payments", "shipments", "refunds", "coupons",
          "products", "experiment_arms", "fraud_outcomes")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}" if math.isfinite(v) else str(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, columns, ref_cols, ref_rows, ordered: bool = False):
    assert list(columns) == list(ref_cols), (columns, ref_cols)
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        bad = [(c, p, q) for c, p, q in zip(columns, x, y) if not _close(p, q)]
        assert not bad, f"rows differ in {bad}\n spark: {x}\n ref:   {y}"
