"""Run reference SQL on DuckDB over the same Parquet tables and compare results
with a Spark DataFrame as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ("sessions", "weights", "plans", "labs", "drug_orders", "drug_codes",
               "intake", "cards", "readings", "manual_vitals", "calibration_rules",
               "model_replies")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def assert_same_rows(spark_df, con, sql: str, digits: int = 6, columns=None):
    columns = columns or spark_df.columns
    got = [tuple(_norm(v, digits) for v in r) for r in rows_of(spark_df, columns)]
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall()]
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n spark:  {a}\n duckdb: {b}"
