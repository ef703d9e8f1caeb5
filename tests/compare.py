"""Helpers that run a query in Spark and its reference SQL in DuckDB and compare rows."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from martlake.plans import ( products,
                            )
COLLECT_LIMIT = 200_000


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(map(_norm, v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(map(_norm, v))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def differences(spark, df, con, sql: str) -> str | None:
    """None when ``df`` and the SQL result hold the same multiset of rows and column names."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    if cols != df.columns:
        return f"columns differ: {df.columns} vs {cols}"
    n = df.count()
    if n <= COLLECT_LIMIT:
        a = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
        b = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
        if a != b:
            sa, sb = set(a), set(b)
            return f"{len(a)} vs {len(b)} rows; only spark {list(sa - sb)[:3]}; only duckdb {list(sb - sa)[:3]}"
        return None
    table = res.to_arrow_table()
    other = spark.createDataFrame(table.to_pandas())
    other = other.select(*[other[c].cast(f.dataType).alias(f.name) for c, f in zip(other.columns, df.schema.fields)])
    extra, missing = df.exceptAll(other).count(), other.exceptAll(df).count()
    if extra or missing:
        return f"{extra} rows only in spark, {missing} only in duckdb"
    return None
