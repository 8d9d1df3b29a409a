"""Comparing a Spark result with an SQL statement run by DuckDB.

DuckDB reads the same Parquet files as views named after the relations, so a
query can be checked against an independently written statement.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame

RELATIONS = ["student_terms", "degrees", "registrations", "class_sections", "tests",
             "financial_aid", "service_indicators", "score_history"]


def duckdb_frame(location: str, sql: str, relations: Iterable[str] = RELATIONS) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each relation registered as a view."""
    import duckdb

    con = duckdb.connect()
    try:
        for name in relations:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    return v


def frames_differ(spark_df: DataFrame, expected: pd.DataFrame, key: list[str],
                  tol: float = 1e-9) -> list[str]:
    """Differences between a Spark result and an expected frame, matched on ``key``.

    Returns human-readable problems (empty when they agree): missing or extra
    columns, keys present on one side only, and differing values, with floats
    compared to a relative tolerance.
    """
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        return problems
    if got.duplicated(key).any():
        problems.append("duplicate keys in result")
    rows_g = {tuple(_normal(x) for x in r[key]): r for _, r in got.iterrows()}
    rows_e = {tuple(_normal(x) for x in r[key]): r for _, r in expected.iterrows()}
    only_g = set(rows_g) - set(rows_e)
    only_e = set(rows_e) - set(rows_g)
    if only_g:
        problems.append(f"{len(only_g)} unexpected keys, e.g. {sorted(map(str, only_g))[:3]}")
    if only_e:
        problems.append(f"{len(only_e)} missing keys, e.g. {sorted(map(str, only_e))[:3]}")
    bad = 0
    for k in set(rows_g) & set(rows_e):
        for c in got.columns:
            a, b = _normal(rows_g[k][c]), _normal(rows_e[k][c])
            if a is None or b is None:
                same = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                same = math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
            else:
                same = str(a) == str(b)
            if not same:
                bad += 1
                if bad <= 5:
                    problems.append(f"{k} {c}: {a!r} != {b!r}")
    if bad > 5:
        problems.append(f"... {bad} differing values in all")
    return problems
