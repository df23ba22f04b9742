"""Helpers to compare a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        return round(float(v), places) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def same_rows(spark_df, sql: str, root: str, places: int = 6):
    """Return (missing_in_spark, extra_in_spark) as row lists, normalised."""
    cols, want = duck_rows(sql, root)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(norm(x, places) for x in r) for r in spark_df.collect()]
    want = [tuple(norm(x, places) for x in r) for r in want]
    from collections import Counter
    g, w = Counter(got), Counter(want)
    missing, extra = list((w - g).elements()), list((g - w).elements())
    # Sums of doubles depend on the order of addition, which neither engine
    # fixes; a value near a rounding boundary may round either way.  Rows
    # left over are paired when every number differs by at most one unit in
    # the last kept place.
    unit = 1.5 * 10.0 ** -places
    still_extra = []
    for row in extra:
        match = next((i for i, m in enumerate(missing) if close(row, m, unit)), None)
        if match is None:
            still_extra.append(row)
        else:
            missing.pop(match)
    return missing, still_extra


def close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b
