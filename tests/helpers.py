"""Comparison helpers: results as sorted multisets of plain Python values."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

PROJECT_TABLES = (
    "export_files", "meesho_lines", "flipkart_lines", "amazon_lines", "sku_sheet",
    "combo_sheet", "inventory_sheet", "stock_movements", "questions",
)


def plain(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return sorted((tuple(plain(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(folder: str, sql: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(plain(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
