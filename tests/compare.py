"""Compare a Spark DataFrame with the result of a DuckDB query.

Rows are compared as multisets. Floats compare with a relative tolerance, NaN
equals NaN, maps compare as sets of entries, timestamps as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["metric_catalog", "scrape_targets", "host_readings", "process_readings",
          "gauge_writes", "metric_samples", "exposition_scrapes", "query_responses"]


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        # a struct: compare by field name, like DuckDB's dict-shaped structs
        return tuple(sorted((str(k), _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, (list, tuple)):
        # a map collected as a list of (key, value) pairs
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int):
        return v
    return v


def _approx(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_approx(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return repr(row)


def diff(spark_df, con, sql: str, max_show: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(spark_df)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    if len(got) != len(expected):
        g, e = set(map(_key, got)), set(map(_key, expected))
        return (f"row count spark={len(got)} sql={len(expected)}; "
                f"only spark: {sorted(g - e)[:max_show]}; only sql: {sorted(e - g)[:max_show]}")
    gs, es = sorted(got, key=_key), sorted(expected, key=_key)
    bad = [(a, b) for a, b in zip(gs, es) if not _approx(a, b)]
    if bad:
        # a tolerance difference can change the sort order; retry matching greedily
        remaining = list(es)
        unmatched = []
        for a in gs:
            for i, b in enumerate(remaining):
                if _approx(a, b):
                    del remaining[i]
                    break
            else:
                unmatched.append(a)
        if unmatched:
            return f"{len(unmatched)} rows differ; spark: {unmatched[:max_show]}; sql: {remaining[:max_show]}"
    return None
