"""Comparing a job's DataFrame with rows computed another way.

Rows are compared as multisets after normalizing: floats rounded to 6
places, timestamps as UTC instants, arrays as tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalize_rows(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = expected - actual
    extra = actual - expected
    if not missing and not extra:
        return ""
    out = [f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows"]
    for r in list(missing)[:limit]:
        out.append(f"  missing: {str(r)[:300]}")
    for r in list(extra)[:limit]:
        out.append(f"  extra:   {str(r)[:300]}")
    return "\n".join(out)


def spark_rows(df):
    cols = df.columns
    return [r.asDict(recursive=True) for r in df.collect()], cols


def duckdb_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()], cols


def duckdb_with_tables(tables_dir: str, names):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
