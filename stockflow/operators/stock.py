"""Stock deduction for a batch of mapped order files.

Units per master code are summed per file (partial aggregation happens before the shuffle,
so a hot master code costs one row per map task), merged over the batch, and deducted from
the inventory sheet's opening stock. Nothing is mutated: each call returns a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import file_name_of, parse_decimal
from stockflow.operators.mapping import COMBO_COMPONENT, SINGLE

NO_SKU_COLUMN = "No SKU column found for platform "
NO_DATA = "No data processed"


def units(col: str = "quantity"):
    """Sum of a quantity column where NULLs count as nothing (0 when all are NULL)."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def moves_stock():
    """Whether a mapped row moves stock: Single or Combo_Component with a non-empty master code."""
    return (F.col("product_type").isin(SINGLE, COMBO_COMPONENT)
            & F.col("msku").isNotNull() & (F.col("msku") != ""))


def deductible(mapped: DataFrame) -> DataFrame:
    """Mapped rows that move stock."""
    return mapped.where(moves_stock())


def inventory_deltas(mapped: DataFrame) -> DataFrame:
    """Units to deduct per (file_id, msku)."""
    return deductible(mapped).groupBy("file_id", "msku").agg(units().alias("quantity_sold"))


def merge_deltas(deltas: DataFrame) -> DataFrame:
    """Units to deduct per msku over every file of the batch."""
    return deltas.groupBy("msku").agg(F.sum("quantity_sold").cast("long").alias("quantity_sold"))


def units_per_msku(mapped: DataFrame) -> DataFrame:
    """merge_deltas computed from mapped rows directly: per msku, the units of its
    deductible rows (NULL quantities count as nothing)."""
    return deductible(mapped).groupBy("msku").agg(units().alias("quantity_sold"))


def file_results(export_files: DataFrame, platforms: DataFrame, mapped: DataFrame) -> DataFrame:
    """Per uploaded file: success with row and change counts, or the error. Both counts follow from
    the rows of each file and changed master code, so the mapped rows are read once."""
    changed = F.when(moves_stock(), F.col("msku")).alias("_changed")
    by_code = mapped.groupBy("file_id", changed).agg(F.count(F.lit(1)).alias("_rows"))
    counts = by_code.groupBy("file_id").agg(
        F.sum("_rows").alias("processed_rows"), F.count("_changed").alias("inventory_changes"))
    j = (
        export_files.select("file_id", "file_path")
        .join(platforms, "file_id", "left")
        .join(counts, "file_id", "left")
    )
    rejected = F.col("sku_column").isNull()
    empty = F.col("processed_rows").isNull()
    ok = ~rejected & ~empty
    return j.select(
        "file_id", "platform",
        F.when(ok, "success").otherwise("error").alias("status"),
        F.when(rejected, F.concat(F.lit(NO_SKU_COLUMN), F.col("platform")))
        .when(empty, F.lit(NO_DATA)).alias("message"),
        F.when(ok, F.col("processed_rows")).cast("long").alias("processed_rows"),
        F.when(ok, F.col("inventory_changes")).cast("long").alias("inventory_changes"),
        F.when(ok, F.concat(F.lit("processed_"), file_name_of(F.col("file_path"))))
        .alias("output_file"),
    )


def sheet_stock(inventory_sheet: DataFrame) -> DataFrame:
    """row_no, msku and opening stock as a number (non-numbers are 0)."""
    return inventory_sheet.select(
        "row_no", "msku",
        F.coalesce(parse_decimal(F.col("opening_stock")), F.lit(0.0)).alias("opening_stock"),
    )


def first_row_per_msku(df: DataFrame, value: str) -> DataFrame:
    """The value of the lowest row_no row of each non-null msku."""
    return (
        df.where(F.col("msku").isNotNull())
        .groupBy("msku").agg(F.min_by(value, "row_no").alias(value))
    )


def apply_stock_deltas(inventory_sheet: DataFrame, merged: DataFrame) -> DataFrame:
    """Per sheet row: opening stock, units sold of its msku, and the new stock. Every row of
    a sold msku gets the first row's opening stock minus the units; others keep theirs."""
    stock = sheet_stock(inventory_sheet)
    first = first_row_per_msku(stock, "opening_stock").withColumnRenamed(
        "opening_stock", "_first_opening")
    sold = merged.select("msku", F.col("quantity_sold").alias("_sold"))
    j = stock.join(sold, "msku", "left").join(first, "msku", "left")
    return j.select(
        "row_no", "msku", "opening_stock",
        F.coalesce(F.col("_sold"), F.lit(0)).cast("long").alias("quantity_sold"),
        F.when(F.col("_sold").isNotNull(), F.col("_first_opening") - F.col("_sold"))
        .otherwise(F.col("opening_stock")).alias("current_stock"),
    )


def stock_warnings(inventory_sheet: DataFrame, merged: DataFrame, applied: DataFrame) -> DataFrame:
    """Warnings for sold master codes: not_found when off the sheet, negative below 0,
    low below 5 (first sheet row's new stock); unsold codes never warn."""
    on_sheet = first_row_per_msku(applied, "current_stock").withColumnRenamed(
        "current_stock", "new_stock")
    j = merged.join(on_sheet.withColumn("_on", F.lit(True)), "msku", "left")
    warning = (
        F.when(F.col("_on").isNull(), "not_found")
        .when(F.col("new_stock") < 0, "negative")
        .when(F.col("new_stock") < 5, "low")
    )
    return (
        j.select("msku", "quantity_sold", "new_stock", warning.alias("warning"))
        .where(F.col("warning").isNotNull())
    )


def stock_snapshot(inventory_sheet: DataFrame, merged: DataFrame, applied: DataFrame,
                   warnings: DataFrame) -> DataFrame:
    """One row per master code sold or on the sheet: opening stock (first sheet row), units
    sold, new stock (NULL when off the sheet) and any warning."""
    sheet_codes = inventory_sheet.select("msku")
    keys = (
        merged.select("msku").unionByName(sheet_codes)
        .where(F.col("msku").isNotNull() & (F.col("msku") != "")).distinct()
    )
    opening = first_row_per_msku(applied, "opening_stock")
    j = (
        keys.join(opening, "msku", "left")
        .join(merged, "msku", "left")
        .join(warnings.select("msku", "warning"), "msku", "left")
    )
    sold = F.coalesce(F.col("quantity_sold"), F.lit(0)).cast("long")
    return j.select(
        "msku", "opening_stock", sold.alias("quantity_sold"),
        (F.col("opening_stock") - sold).alias("current_stock"), "warning",
    )


def file_fingerprints(raw_lines: DataFrame) -> DataFrame:
    """An order-independent fingerprint of each file's lines: line count plus two sums of
    64-bit line hashes. Equal fingerprints mean the same multiset of lines (up to hash
    collisions); computed by one partial aggregate, so no file is compared with another."""
    text = [c for c in raw_lines.columns if c not in ("file_id",)]
    # Spark's hashes skip nulls, so which fields are null goes in as a field of its own.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in text])
    h1 = F.xxhash64(nulls, *[F.col(c) for c in text])
    h2 = F.hash(nulls, *[F.col(c) for c in text])
    return raw_lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(h1.cast("decimal(38,0)")).cast("string").alias("_h1"),
        F.sum(h2.cast("long")).alias("_h2"),
    )


def duplicate_uploads(raw_lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier upload: each with the earliest file (by upload
    time, then id) holding the same lines. Re-uploads deduct their units a second time."""
    prints = file_fingerprints(raw_lines).join(
        export_files.select("file_id", "uploaded_at", "file_path"), "file_id")
    first = prints.groupBy("line_count", "_h1", "_h2").agg(
        F.min(F.struct("uploaded_at", "file_id")).alias("_first"),
        F.count(F.lit(1)).alias("copies"))
    return (
        prints.join(first, ["line_count", "_h1", "_h2"])
        .where(F.col("file_id") != F.col("_first.file_id"))
        .select("file_id", "file_path", "uploaded_at", "line_count",
                F.col("_first.file_id").alias("original_file_id"), "copies")
    )
