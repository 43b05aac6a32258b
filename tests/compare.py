"""Comparing a Spark result with check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ("raw_orders", "raw_deliveries", "raw_inventory", "raw_products", "raw_stores",
              "raw_receipts")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(df, tables_dir: str, sql: str, float_tol: float = 1e-6) -> None:
    """Assert the Spark DataFrame and the SQL give the same bag of rows (order ignored)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (float, int)):
                assert math.isclose(va, ve, rel_tol=float_tol, abs_tol=float_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)
