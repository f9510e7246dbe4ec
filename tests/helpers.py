"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = [
    "shop_orders", "order_items", "customers", "products", "suppliers", "raw_materials",
    "manufacturers", "purchase_orders", "purchase_order_items", "production_runs",
    "production_run_inputs", "inventory_movements", "supplier_materials",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    recs = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(recs, columns)


def assert_same_rows(df, con, sql: str, key: list[str] | None = None, tol: float = 1.01e-4,
                     ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the SQL return the same rows (per key, or as multisets)."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    if not ordered:
        idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

        def sort_key(row):
            return tuple((v is None, "" if v is None else str(v)) for v in (row[i] for i in idx))

        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    bad = []
    for g, w in zip(got, want):
        if not all(_close(a, b, tol) for a, b in zip(g, w)):
            bad.append((g, w))
    detail = "\n".join(
        "  " + ", ".join(f"{c}: {a!r} vs {b!r}" for c, a, b in zip(cols, g, w) if not _close(a, b, tol))
        for g, w in bad[:5]
    )
    assert not bad, f"{len(bad)} of {len(got)} rows differ, e.g.\n{detail}"
    return len(got)
