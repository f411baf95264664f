"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from eventflow.sources.tables import TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    return v


def spark_rows(df):
    return [canon(r) for r in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [canon(r) for r in cur.fetchall()]


def assert_same(df, con, sql: str):
    cols, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"rows differ: expected {len(expected)}, got {len(got)}; missing {missing}; unexpected {extra}"
        )
    return len(got)


def assert_same_summary(df, con, sql: str):
    """Row count and per-column sums (numbers) or summed lengths (strings) agree."""
    from pyspark.sql import functions as F

    exprs, dexprs = [F.count(F.lit(1))], ["count(*)"]
    for field in df.schema.fields:
        name = field.name
        if field.dataType.typeName() in ("long", "integer", "double"):
            exprs.append(F.sum(F.col(name).cast("decimal(38,0)")))
            dexprs.append(f'sum(CAST("{name}" AS HUGEINT))')
        else:
            exprs.append(F.sum(F.length(F.col(name).cast("string"))))
            dexprs.append(f'sum(length(CAST("{name}" AS VARCHAR)))')
    got = [int(x) if x is not None else None for x in df.agg(*exprs).first()]
    exp = [int(x) if x is not None else None for x in con.execute(f"SELECT {', '.join(dexprs)} FROM ({sql})").fetchone()]
    assert got == exp, (got, exp)
