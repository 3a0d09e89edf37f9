"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["order_headers", "order_lines", "order_history", "line_patches", "arrival_fixes", "order_holds",
          "shipments", "shipment_lines", "customer_sites", "plants", "products", "planning_weeks", "source_lines", "source_fulfilments",
          "order_records", "reference_values"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, "", 0))
        elif isinstance(v, float):
            out.append((1, "num", round(v, 2)))
        elif isinstance(v, (int, bool)):
            out.append((1, "num", v))
        else:
            out.append((1, type(v).__name__, v))
    return tuple(out)


def _same(a, b, rel: float = 1e-6, abs_tol: float = 1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(got: list[tuple], expected: list[tuple], limit: int = 5) -> str:
    """Empty when both row lists hold the same rows (any order, floats within tolerance)."""
    if len(got) != len(expected):
        only_s = list((Counter(got) - Counter(expected)).elements())[:limit]
        only_d = list((Counter(expected) - Counter(got)).elements())[:limit]
        return f"{len(got)} rows vs {len(expected)} expected; spark-only {only_s}; duckdb-only {only_d}"
    bad = [(a, b) for a, b in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key))
           if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b))]
    return "" if not bad else f"{len(bad)} differing rows, e.g. {bad[:limit]}"
