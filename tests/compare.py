"""Comparing a Spark result with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row


def _norm(v, digits: int):
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return repr(row)


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str, digits: int = 9, ordered_columns: bool = True) -> None:
    """The Spark rows equal the SQL's rows as multisets, floats to ``digits`` places."""
    names, expected = duck(tables_dir, sql)
    if ordered_columns:
        assert df.columns == names, f"columns differ:\n spark {df.columns}\n sql   {names}"
    else:
        assert sorted(df.columns) == sorted(names)
        df = df.select(*names)
    got = sorted((_norm(tuple(r), digits) for r in df.collect()), key=_key)
    want = sorted((_norm(tuple(r), digits) for r in expected), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"rows differ:\n spark {g}\n sql   {w}"
