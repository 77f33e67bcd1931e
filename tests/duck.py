"""Run the DuckDB statements of ``monsoon.plans.expected_sql`` and compare with Spark."""

import datetime
import math
import os

import duckdb

from monsoon.sources.tables import RAW_TABLES


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((v is not None, str(type(v).__name__) if v is None else "", round(v, 4) if isinstance(v, float) else v) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_matches(df, data_dir: str, sql: str, ordered: bool = False, key_columns=None):
    """Spark DataFrame ``df`` returns the same columns and rows as ``sql``."""
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    if not ordered:
        if key_columns:
            idx = [cols.index(c) for c in key_columns]
            sk = lambda r: tuple((r[i] is None, "" if r[i] is None else r[i]) for i in idx)
        else:
            sk = _key
        got, expected = sorted(got, key=sk), sorted(expected, key=sk)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for c, a, b in zip(cols, g, e):
            assert _close(a, b), f"column {c}: {a!r} vs {b!r} in rows {g} / {e}"
