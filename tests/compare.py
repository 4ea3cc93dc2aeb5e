"""Run a job in Spark and its reference SQL in DuckDB and compare the rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "batches",
    "manifest_lines",
    "result_files",
    "result_lines",
    "experiments",
    "de_results",
    "ingest_log",
    "genes",
)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", round(v, 9))
    if isinstance(v, Decimal):
        return ("num", round(float(v), 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm_value(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if v is None:
        return ("null",)
    return ("val", v)


def normalize_rows(rows) -> list:
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def oracle_rows(con, sql: str) -> list:
    return con.execute(sql).fetchall()


def diff(spark_side: list, oracle_side: list, limit: int = 5) -> str:
    a, b = normalize_rows(spark_side), normalize_rows(oracle_side)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} oracle={len(b)}\n only spark: {only_a}\n only oracle: {only_b}"
