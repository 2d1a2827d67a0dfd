"""Compare a Spark job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "dump_pages",
    "corpus_lines",
    "labelled_docs",
    "morph_analyses",
    "keyword_requests",
    "point_lines",
    "documents",
    "benchmark",
    "conversations",
    "labels",
]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, sql: str, data_dir: str, key: list[str]) -> list[str]:
    """Differences between the Spark result and the reference SQL, as text."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    w = {tuple(_norm(r[k]) for k in key): r for _, r in want.iterrows()}
    for k_ in w:
        if k_ not in g:
            problems.append(f"missing key {k_}")
            continue
        for c in got.columns:
            a, b = _norm(g[k_][c]), _norm(w[k_][c])
            if not _close(a, b):
                problems.append(f"key {k_} column {c}: got {a!r} want {b!r}")
    for k_ in g:
        if k_ not in w:
            problems.append(f"extra key {k_}")
    return problems
