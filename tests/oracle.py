"""Run reference SQL on DuckDB and compare with a Spark result."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def compare(df, con, sql: str, ordered: bool = False) -> None:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    got = rows_of(df.collect())
    assert df.columns == cols, (df.columns, cols)
    if ordered:
        assert got == expected
    else:
        assert sorted(map(repr, got)) == sorted(map(repr, expected)), (
            f"spark-only {sorted(set(map(repr, got)) - set(map(repr, expected)))[:5]} "
            f"sql-only {sorted(set(map(repr, expected)) - set(map(repr, got)))[:5]}")
