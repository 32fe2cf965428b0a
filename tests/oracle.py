"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    return v


def same_rows(spark_df, expected: pd.DataFrame, key, tol: float = 1e-6):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    expected = expected[cols]
    assert len(got) == len(expected), (len(got), len(expected))
    for frame in (got, expected):
        for c in cols:
            if str(frame[c].dtype).startswith("datetime64") and getattr(frame[c].dt, "tz", None) is not None:
                frame[c] = frame[c].dt.tz_convert("UTC").dt.tz_localize(None)
    g = got.sort_values(key, na_position="first").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    bad = []
    for i in range(len(g)):
        for c in cols:
            a, b = _norm(g.at[i, c]), _norm(e.at[i, c])
            if a is None or b is None:
                ok = a is None and b is None
            elif a == b:
                ok = True
            elif isinstance(a, float) or isinstance(b, float):
                ok = abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
            else:
                ok = a == b
            if not ok:
                bad.append((i, c, a, b))
    assert not bad, bad[:10]
