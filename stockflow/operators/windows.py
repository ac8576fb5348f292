"""Running totals per key that stay parallel when one key holds a large share of the rows.

A plain window partitioned by key puts every row of a hot key into one task. Here the
ordering column is cut into ranges ("chunks") sized so that a chunk holds about
`rows_per_chunk` rows over all keys. Totals per (key, chunk) come from a partially
aggregated group-by; a window over those few chunk totals gives each chunk's offset; the
window inside a (key, chunk) is bounded by the chunk size. Rows of a hot key spread over
as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chunk_width(df: DataFrame, order_col: str, rows_per_chunk: int) -> int:
    """Width of an order-column range that holds about rows_per_chunk rows on average."""
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats is None or not stats["n"]:
        return 1
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    return max(1, span * rows_per_chunk // int(stats["n"]))


def running_total_before(df: DataFrame, key: str, order_col: str, value: str, out: str,
                         rows_per_chunk: int = 200_000, tiebreak: str | None = None,
                         stats_from: DataFrame | None = None) -> DataFrame:
    """Add `out`: the sum of `value` over earlier rows of the same key, 0 for the first
    row. Rows are ordered by the integer `order_col`, then by `tiebreak` if given; the
    pair must be unique per key. Ties of order_col always share a chunk.

    The chunk width comes from the range and count of `order_col` in `stats_from`
    (default df): a cheap source such as the raw input table avoids evaluating df twice."""
    width = chunk_width(stats_from if stats_from is not None else df, order_col,
                        rows_per_chunk)
    chunked = df.withColumn("_chunk", F.expr(f"`{order_col}` div {width}"))
    totals = chunked.groupBy(key, "_chunk").agg(F.sum(value).alias("_chunk_total"))
    by_key = Window.partitionBy(key).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(key).alias("_key"), F.col("_chunk").alias("_c"),
        F.coalesce(F.sum("_chunk_total").over(by_key), F.lit(0)).alias("_offset"))
    order = [order_col] + ([tiebreak] if tiebreak else [])
    inside = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_chunk") == F.col("_c"))
    return (
        chunked.join(offsets, same).drop("_key", "_c")
        .withColumn(out, (F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
                    .cast("long"))
        .drop("_chunk", "_offset")
    )
