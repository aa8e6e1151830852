"""Comparing query results as bags of rows, across Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("nps_responses", "sales_transactions", "customer_profile", "dim_store", "reason_mapping", "order_stores")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) + 0.0
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(data_dir: Path, sql: str, more: dict | None = None) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` over the tables of ``data_dir`` and ``more``
    Arrow tables by name."""
    con = duckdb.connect()
    for name, table in (more or {}).items():
        con.register(name, table)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, spark_cols, ref_cols, ref_rows, limit: int = 5) -> str:
    assert list(spark_cols) == list(ref_cols), f"columns differ: {spark_cols} vs {ref_cols}"
    a, b = bag(spark_rows), bag(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"{sum((a - b).values())} rows only in Spark, e.g. {only_a}\n{sum((b - a).values())} only in reference, e.g. {only_b}"
