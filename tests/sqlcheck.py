"""Compare a DataFrame with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import collections
import decimal
import math
import os

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["pay_orders", "pay_receipts", "feed_lines", "text_lines", "int_feed"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    desc = con.execute(f"DESCRIBE ({sql})").fetchall()
    sel = []
    for name, typ, *_ in desc:
        q = f'"{name}"'
        if typ == "DATE":
            q = f"CAST({q} - DATE '1970-01-01' AS BIGINT)"
        elif typ.startswith("TIMESTAMP"):
            q = f"epoch_us({q})"
        sel.append(q)
    rows = con.execute(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()
    return [d[0] for d in desc], collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            c = F.unix_date(c).cast("long")
        elif isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        cols.append(c.alias(f.name))
    return list(df.columns), collections.Counter(
        tuple(_norm(v) for v in r) for r in df.select(*cols).collect())
