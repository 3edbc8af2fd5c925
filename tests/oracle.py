"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("broker_messages", "dim_store", "dim_product", "fact_sales", "fact_inventory",
          "fact_ml_predictions", "model_registry", "job_runs", "user_scopes")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in row)


def _close(a, b, rel, approx=False):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if approx:
            return abs(a - b) <= max(1.0, 0.05 * abs(b))
        return abs(a - b) <= max(rel * max(abs(a), abs(b)), 1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_df, sql: str, con, key=None, approx=(), rel=1e-6, ordered=False):
    """Return a list of differences (empty when equal)."""
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    problems = []
    if set(got.columns) != set(exp.columns):
        problems.append(f"columns differ: spark={list(got.columns)} sql={list(exp.columns)}")
        return problems
    cols = list(exp.columns)
    if len(got) != len(exp):
        problems.append(f"row count differs: spark={len(got)} sql={len(exp)}")
    g, e = _rows(got, cols), _rows(exp, cols)
    if key:
        idx = [cols.index(k) for k in key]
        gm = {tuple(r[i] for i in idx): r for r in g}
        em = {tuple(r[i] for i in idx): r for r in e}
        missing = [k for k in em if k not in gm]
        extra = [k for k in gm if k not in em]
        if missing:
            problems.append(f"{len(missing)} keys missing, e.g. {missing[:3]}")
        if extra:
            problems.append(f"{len(extra)} extra keys, e.g. {extra[:3]}")
        pairs = [(gm[k], em[k]) for k in em if k in gm]
    elif ordered:
        pairs = list(zip(g, e))
    else:
        pairs = list(zip(sorted(g, key=_key), sorted(e, key=_key)))
    bad = 0
    for gr, er in pairs:
        for c, a, b in zip(cols, gr, er):
            if not _close(a, b, rel, c in approx):
                bad += 1
                if bad <= 5:
                    problems.append(f"{c}: spark={a!r} sql={b!r} row={er[:4]}")
    if bad > 5:
        problems.append(f"... {bad} differing values in total")
    return problems
