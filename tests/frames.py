"""Comparing a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = (
    "raw_listings", "listing_pages", "sensor_readings", "api_pages", "catalog_lines",
    "lake_objects", "brand_marks", "memory_facts",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            target = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    return con


def _norm(v, places):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((str(type(x)), str(x)) for x in row)


def normalise(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def diff(spark_rows, duck_rows, places=6, show=5):
    """Multiset difference in both directions; empty lists mean equal."""
    from collections import Counter

    a = Counter(normalise(spark_rows, places))
    b = Counter(normalise(duck_rows, places))
    only_spark = list((a - b).elements())[:show]
    only_duck = list((b - a).elements())[:show]
    return only_spark, only_duck


def assert_same(df, con, sql, places=6):
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.execute(f"SELECT {', '.join(f'\"{c}\"' for c in cols)} FROM ({sql}) q")
    duck_rows = rel.fetchall()
    only_spark, only_duck = diff(spark_rows, duck_rows, places)
    assert not only_spark and not only_duck, (
        f"rows {len(spark_rows)} vs {len(duck_rows)}\nonly in Spark: {only_spark}\nonly in SQL: {only_duck}"
    )
    return len(spark_rows)
