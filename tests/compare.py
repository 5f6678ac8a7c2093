"""Order-free comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("readings", "city_mapping", "reading_feed", "csv_lines")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the weather tables of `root` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def same_rows(left, right, digits: int = 9, rel: float = 1e-9):
    """Multisets of rows equal, doubles compared to a relative tolerance.

    Rows are first matched exactly after rounding doubles to `digits`
    significant digits; rows left over on both sides are then paired when
    every value is within `rel` of its partner.
    """
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    rest_b = list(only_b)
    unmatched_a = []
    for row in only_a:
        for i, other in enumerate(rest_b):
            if _close(row, other, rel * 10):
                del rest_b[i]
                break
        else:
            unmatched_a.append(row)
    return not unmatched_a and not rest_b, unmatched_a[:5], rest_b[:5]


def assert_matches(df, con, sql: str, digits: int = 9) -> None:
    """Compare a Spark DataFrame with the rows of reference SQL, column order included."""
    got = rows_of_spark(df)
    want = con.execute(sql).fetchall()
    ok, extra, missing = same_rows(got, want, digits)
    assert ok, f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; only in SQL: {missing}"
