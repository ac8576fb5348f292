"""Derived numeric fields and trailing date windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.labels import stock_status


def round2(x: Column) -> Column:
    """Round to 2 decimals: x * 100 to the nearest integer, halves to even, then / 100."""
    return F.rint(x * 100) / 100


def revenue(total_sold: Column, unit_price: Column) -> Column:
    """Units sold times unit price."""
    return total_sold * unit_price


def profit_margin(unit_cost: Column, selling_price: Column) -> Column:
    """(price - cost) / price * 100 rounded to 2 places; NULL when the price is 0."""
    return F.when(selling_price != 0, round2((selling_price - unit_cost) / selling_price * 100))


def stock_change(current: Column, opening: Column) -> Column:
    """Stock now minus opening stock."""
    return current - opening


def stock_change_pct(current: Column, opening: Column) -> Column:
    """Change since opening as a percentage of opening, 2 places; NULL when opening is 0."""
    return F.when(opening != 0, round2((current - opening) / opening * 100))


def add_calculated_fields(df: DataFrame) -> DataFrame:
    """Add each derived field whose input columns are all present, keeping the inputs."""
    cols = set(df.columns)
    new = {}
    if {"current_stock", "buffer_stock"} <= cols:
        new["stock_status"] = stock_status(F.col("current_stock"), F.col("buffer_stock"))
    if {"total_sold", "unit_price"} <= cols:
        new["revenue"] = revenue(F.col("total_sold"), F.col("unit_price"))
    if {"unit_cost", "selling_price"} <= cols:
        new["profit_margin"] = profit_margin(F.col("unit_cost"), F.col("selling_price"))
    if {"current_stock", "opening_stock"} <= cols:
        new["stock_change"] = stock_change(F.col("current_stock"), F.col("opening_stock"))
        new["stock_change_pct"] = stock_change_pct(F.col("current_stock"), F.col("opening_stock"))
    return df.withColumns(new) if new else df


def as_date(value) -> Column:
    """A date literal column from a date, ISO text, or a column passed through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def trailing_days(df: DataFrame, as_of, days: int | None = 7, bounded: bool = False,
                  date_col: str = "sale_date") -> DataFrame:
    """Rows with date >= as_of - days. Unbounded keeps later dates too; bounded stops at as_of.
    days=None keeps every row. No clock is read."""
    if days is None:
        return df
    d = F.col(date_col)
    start = F.date_sub(as_date(as_of), days)
    cond = d >= start
    if bounded:
        cond = cond & (d <= as_date(as_of))
    return df.where(cond)
