"""Comparing a Spark job's result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """True when the Spark DataFrame and the SQL give the same columns and the same rows."""
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    got_cols = df.columns
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    if got_cols != want_cols:
        return False, f"columns differ: spark {got_cols} vs sql {want_cols}"
    if ordered:
        if got != want:
            return False, f"order or rows differ; first spark {got[:3]} sql {want[:3]}"
        return True, f"{len(got)} rows"
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        return False, f"{len(got)} vs {len(want)} rows; spark only {extra}; sql only {missing}"
    return True, f"{len(got)} rows"
