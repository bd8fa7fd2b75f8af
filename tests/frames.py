"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["bar_feed", "fetch_log", "listings", "universe_lists", "asset_eod"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


def duckdb_frame(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run with the tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def normalize(cols: list[str], rows: list[tuple], key: list[str]) -> tuple[list[str], list[tuple]]:
    order = sorted(range(len(cols)), key=lambda i: cols[i])
    names = [cols[i] for i in order]
    out = [tuple(_norm_value(r[i]) for i in order) for r in rows]
    idx = [names.index(k) for k in key]
    out.sort(key=lambda r: tuple(("" if r[i] is None else str(r[i])) for i in idx) + (str(r),))
    return names, out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], key: list[str],
                     tol: float = 1e-9):
    got_cols = spark_df.columns
    got_rows = [tuple(r) for r in spark_df.collect()]
    exp_cols, exp_rows = expected
    assert sorted(got_cols) == sorted(exp_cols), (got_cols, exp_cols)
    names, a = normalize(got_cols, got_rows, key)
    _, b = normalize(exp_cols, exp_rows, key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(names, ra, rb):
            assert _close(x, y, tol), f"column {c}: spark {x!r} vs oracle {y!r}\n{ra}\n{rb}"


def cluster_cost(points, labels) -> float:
    """Squared distances of points to the means of their clusters, 0 and 1."""
    return sum(((own - own.mean(axis=0)) ** 2).sum() for own in (points[labels == 0], points[labels == 1]) if len(own))
