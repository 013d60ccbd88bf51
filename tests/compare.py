"""Helpers to compare a Spark result with DuckDB's answer to reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from supplyspark.schemas import COST_SCHEMAS, RAW_SCHEMAS


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_SCHEMAS | COST_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def _key(row):
    return tuple((x is None, _is_number(x), float(x) if _is_number(x) else x if x is not None else 0) for x in row)


def _is_number(v) -> bool:
    return isinstance(v, (int, float, decimal.Decimal))


def _equal(a, b) -> bool:
    """Whole numbers and decimals must be equal; where either side is a float, rounding errors may differ."""
    if isinstance(a, float) and _is_number(b) or isinstance(b, float) and _is_number(a):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, source_dir: str, sql: str):
    cols, expected = duck_rows(source_dir, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    got_n, exp_n = normalized(got), normalized(expected)
    assert len(got_n) == len(exp_n), f"row count {len(got_n)} != {len(exp_n)}"
    mismatches = []
    for g, e in zip(got_n, exp_n):
        if len(g) != len(e) or not all(map(_equal, g, e)):
            mismatches.append((g, e))
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
