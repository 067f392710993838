"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return "<null>"
    if isinstance(value, float):
        if value != value:
            return "nan"
        return f"{value:.6f}"
    if isinstance(value, decimal.Decimal):
        return f"{value:.6f}"
    if hasattr(value, "asDict"):
        return canon(value.asDict(recursive=False))
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    if isinstance(value, dict):
        return "{" + ",".join(f"{canon(k)}:{canon(v)}" for k, v in sorted(value.items(), key=lambda kv: str(kv[0]))) + "}"
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(canon(v) for v in value) + "]"
    return str(value)


def spark_rows(df, columns):
    out = []
    for row in df.select(*columns).collect():
        out.append(tuple(canon(row[c]) for c in columns))
    return sorted(out)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted(tuple(canon(r[i]) for i in idx) for r in rows)


def assert_same(df, folder, sql):
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(duck(folder), sql, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} rows differ; first: {diff[:3]}"
