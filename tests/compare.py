"""Multiset comparison of a Spark result with a DuckDB result."""

import datetime
import decimal
import math

import duckdb
import numpy as np

TABLES = ["reviews", "review_feed", "run_requests"]


def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return "NaN" if math.isnan(f) else f
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 4)) if isinstance(x, float) else (2, str(x)) for x in row)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], rel.columns


def assert_same(spark_df, con, sql, ordered=False):
    got = spark_rows(spark_df)
    want, cols = duck_rows(con, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
