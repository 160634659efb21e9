"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from decimal import Decimal
import os
from datetime import date, datetime, timezone

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ticks", "bar_messages", "vendor_responses", "ohlc_table", "watchlist", "splits")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:+.6e}") for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) or isinstance(b, float):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return abs(a - b) <= rel * max(abs(a), abs(b), 1e-12) + 1e-12
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, key: list[str] | None = None, rel: float = 1e-9) -> None:
    """Assert the Spark result equals the SQL result as a multiset of rows.

    Rows are matched by ``key`` when given (all columns otherwise); doubles agree
    within ``rel`` relative error.
    """
    columns = list(spark_df.columns)
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    pick = [names.index(c) for c in columns]
    exp = [tuple(_norm(row[i]) for i in pick) for row in cur.fetchall()]
    assert len(got) == len(exp), f"row count {len(got)} != reference {len(exp)}"
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))

    def order(r):
        return _sort_key(tuple(r[i] for i in idx)) + _sort_key(r)

    got_sorted = sorted(got, key=order)
    exp_sorted = sorted(exp, key=order)
    bad = [(g, e) for g, e in zip(got_sorted, exp_sorted) if not all(_close(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} reference={bad[0][1]}"
