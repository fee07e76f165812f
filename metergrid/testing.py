"""Helpers to compare a job's rows with reference SQL run in DuckDB.

Rows are normalised to plain Python values (arrays to lists, maps to sorted
key/value lists, floats rounded) and compared as multisets, or in order when
the order is part of the result.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("readings", "reading_lines", "stored_days", "profile_lines", "labelled_lines")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and isinstance(v, list) and _looks_like_map(v):
            return tuple(sorted((str(k), _norm(x, digits)) for k, x in v))
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _looks_like_map(v) -> bool:
    return all(isinstance(k, str) for k, _ in v)


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duckdb_rows(sql: str, tables_dir: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x, digits) for x in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def compare(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False, digits: int = 6) -> list[str]:
    """Differences between the job's rows and the SQL's rows; empty when they agree."""
    problems = []
    cols, expected = duckdb_rows(sql, tables_dir, digits)
    if list(df.columns) != cols:
        problems.append(f"columns differ: {df.columns} vs {cols}")
    got = spark_rows(df, digits)
    if ordered:
        if got != expected:
            first = next((i for i, (a, b) in enumerate(zip(got, expected)) if a != b), min(len(got), len(expected)))
            problems.append(f"order or rows differ at {first}: {len(got)} vs {len(expected)} rows")
    else:
        cg, ce = Counter(got), Counter(expected)
        if cg != ce:
            extra = list((cg - ce).elements())[:3]
            missing = list((ce - cg).elements())[:3]
            problems.append(f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}")
    return problems
