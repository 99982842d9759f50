"""Comparison of result tables as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pandas as pd


def data_root() -> Path:
    """The folder holding the table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


class Table:
    """Column names and rows as plain Python values (None for null, nan for NaN)."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self):
        return len(self.rows)

    def itertuples(self, index=False, name=None):
        return iter(self.rows)


def duck_query(data_dir: str, sql: str) -> Table:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("order_lines", "client_relations", "run_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Table(cols, cur.fetchall())


def spark_table(df) -> Table:
    return Table(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return ("null",)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", pd.Timestamp(v).isoformat())
    if isinstance(v, dt.date):
        return ("ts", pd.Timestamp(v).isoformat())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return ("list",) + tuple(_norm(x) for x in list(v))
    if v is pd.NaT:
        return ("null",)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    return ("val", v)


def _rows(df) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v.item() if hasattr(v, "item") and not isinstance(v, (list, tuple)) else v) for v in rec))
    return sorted(out, key=repr)


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "list" and b[0] == "list" and len(a) == len(b):
        return all(_close(p, q, rel) for p, q in zip(a[1:], b[1:]))
    return False


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    ra, rb = _rows(actual), _rows(expected)
    if all(_close(a_i, b_i, rel) for a, b in zip(ra, rb) for a_i, b_i in zip(a, b)):
        return
    # Rounding can reorder rows whose floats differ in the last bits; match greedily.
    remaining = list(rb)
    for row in ra:
        for i, cand in enumerate(remaining):
            if all(_close(x, y, rel) for x, y in zip(row, cand)):
                del remaining[i]
                break
        else:
            raise AssertionError(f"row {row} has no match; first expected rows {remaining[:3]}")


