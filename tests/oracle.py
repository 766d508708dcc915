"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["result_rows", "result_files", "fixture_requests", "team_strengths", "team_aliases", "prob_overrides"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def compare(spark_df, con, sql: str, key: list[str], tol: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        return problems
    cols = list(got.columns)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g = {tuple(_norm(x) for x in r[: len(key)]): r for r in rows_of(got, key + [c for c in cols if c not in key])}
    w = {tuple(_norm(x) for x in r[: len(key)]): r for r in rows_of(want, key + [c for c in cols if c not in key])}
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {sorted(missing, key=str)[:3]}")
    if extra:
        problems.append(f"{len(extra)} extra keys, e.g. {sorted(extra, key=str)[:3]}")
    names = key + [c for c in cols if c not in key]
    bad = 0
    for k in set(g) & set(w):
        for name, a, b in zip(names, g[k], w[k]):
            if not _close(a, b, tol):
                bad += 1
                if bad <= 5:
                    problems.append(f"{k} {name}: spark={a!r} duckdb={b!r}")
    if bad > 5:
        problems.append(f"... {bad} differing values in total")
    return problems
