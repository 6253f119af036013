"""Helpers for comparing a Spark result with an independent DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("region_dim", "country_dim", "category_dim", "product_dim", "customer_dim",
          "order_line", "order_feed", "sales_export")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row multisets agree (floats to ``rel``), else a description."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b):
            return f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
