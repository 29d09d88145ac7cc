"""Comparison helpers: Spark results against DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "area_tree", "currency_snapshots", "employer_docs", "vacancy_feed", "api_responses",
    "location_dim", "currency_dim", "employer_dim", "vacancy_hist",
]


def duck_connect(tables_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if v is None:
        return ("0",)
    if hasattr(v, "asDict"):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    return ("s", str(v))


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    a = spark_rows(df)
    b = duck_rows(con, sql)
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark  {x}\n duckdb {y}"
