"""Compare a job's DataFrame with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ("patient_catalog", "study_catalog", "series_catalog", "patient_feed", "study_feed",
               "series_feed", "server_instances", "stored_files", "transfer_log", "archive_files",
               "organized_files")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, tables_dir: str, sql: str, ordered: bool = False):
    """Return a list of differences (empty when the job matches its reference SQL)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns {list(df.columns)} != {cols}")
        return problems
    got = spark_rows(df)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        if g != e:
            problems.append("row order differs")
    g, e = normalized(got), normalized(expected)
    if g != e:
        gs, es = set(g), set(e)
        problems.append(f"rows: got {len(g)}, expected {len(e)}; "
                        f"extra {sorted(gs - es, key=_key)[:3]}; missing {sorted(es - gs, key=_key)[:3]}")
    return problems
