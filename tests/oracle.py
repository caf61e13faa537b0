"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["shipments", "shipment_uploads", "city_weather", "model_weights", "candidate_metrics"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def _eq(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = a.isoformat(), b.isoformat()
        return sa == sb if type(a) is type(b) else sa[:10] == sb[:10]
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, keys: list[str] | None = None, tol: float = 1e-9):
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    order = keys or cols
    def rows(df):
        recs = [tuple(_norm(r[c]) for c in cols) for _, r in df[cols].iterrows()]
        idx = [cols.index(k) for k in order]
        return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))
    for g, w in zip(rows(got), rows(want)):
        for c, a, b in zip(cols, g, w):
            assert _eq(a, b, tol), (c, a, b, g, w)
