"""Comparison of Spark results with DuckDB results over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "workbook_uploads", "workbook_sheets", "sheet_rows", "manifest_entries",
    "landed_objects", "asset_classes",
)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    rows = [tuple(norm(x) for x in r) for r in df.collect()]
    return rows


def rows_of_sql(root: str, sql: str):
    con = duck(root)
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, root: str, sql: str):
    got = sorted(spark_rows(df), key=sort_key)
    want = sorted(rows_of_sql(root, sql), key=sort_key)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in spark: {only_got}\nonly in duckdb: {only_want}"
        )
