"""Sales reports over mapped order rows and ledger sales records.

Each report is a group-by with partial aggregation, so hot master codes or dates cost one
row per map task before the shuffle. Joins to products happen after aggregating sales per
master code, so the product table meets one row per code, not one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.calc import trailing_days
from stockflow.functions.labels import AMAZON, FLIPKART, MEESHO
from stockflow.operators.joins import attach_one_row
from stockflow.operators.mapping import COMBO_COMPONENT
from stockflow.operators.stock import units

PLATFORMS = (AMAZON, FLIPKART, MEESHO)


def _keyed(mapped: DataFrame) -> DataFrame:
    return mapped.where(F.col("msku").isNotNull() & (F.col("msku") != ""))


def sales_by_msku(mapped: DataFrame) -> DataFrame:
    """Units per (file, msku), unmapped rows included, largest first within a file."""
    return (
        _keyed(mapped).groupBy("file_id", "msku").agg(units().alias("quantity"))
        .orderBy("file_id", F.desc("quantity"), "msku")
    )


def daily_sales_by_msku(mapped: DataFrame) -> DataFrame:
    """Units per (file, calendar date, msku)."""
    return (
        _keyed(mapped).where(F.col("sale_date").isNotNull())
        .groupBy("file_id", "sale_date", "msku").agg(units().alias("quantity"))
        .orderBy("file_id", "sale_date", "msku")
    )


def order_state_sales_by_msku(mapped: DataFrame) -> DataFrame:
    """Units per (Flipkart file, order status, msku)."""
    return (
        _keyed(mapped).where((F.col("platform") == FLIPKART) & F.col("order_state").isNotNull())
        .groupBy("file_id", "order_state", "msku").agg(units().alias("quantity"))
    )


def customer_state_sales_by_msku(mapped: DataFrame) -> DataFrame:
    """Units per (Meesho file, buyer's state, msku)."""
    return (
        _keyed(mapped)
        .where((F.col("platform") == MEESHO) & F.col("customer_state").isNotNull())
        .groupBy("file_id", "customer_state", "msku").agg(units().alias("quantity"))
    )


def combo_sales(mapped: DataFrame) -> DataFrame:
    """Units per (file, bundle code, component)."""
    return (
        mapped.where(F.col("product_type") == COMBO_COMPONENT)
        .groupBy("file_id", "original_sku", "msku").agg(units().alias("quantity"))
    )


def combo_catalog(combo_map: DataFrame, first_rows: DataFrame, limit: int = 50) -> DataFrame:
    """The first `limit` bundles by their earliest listing row, with component counts and
    the total number of bundles on every row."""
    ranked = combo_map.join(first_rows, "combo_sku")
    top = ranked.orderBy("first_row_no", "combo_sku").limit(limit)
    total = combo_map.agg(F.count(F.lit(1)).alias("total_combos"))
    # Numbering runs over the at most `limit` rows already taken, so one task is enough.
    pos = F.row_number().over(Window.orderBy("first_row_no", "combo_sku"))
    return attach_one_row(top, total).select(
        pos.cast("int").alias("position"), "combo_sku", "components", "component_count",
        "total_combos",
    )


def pivot_sum(mapped: DataFrame) -> DataFrame:
    """Heatmap data: units by sale date (rows) and marketplace (columns), gaps as 0."""
    rows = deductible_any(mapped).where(F.col("sale_date").isNotNull())
    return (
        rows.groupBy("sale_date").pivot("platform", list(PLATFORMS)).agg(units())
        .fillna(0, subset=list(PLATFORMS))
        .select("sale_date", *[F.col(p).cast("long").alias(p) for p in PLATFORMS])
    )


def deductible_any(mapped: DataFrame) -> DataFrame:
    """Single and Combo_Component rows, whatever their master code."""
    return mapped.where(F.col("product_type").isin("Single", COMBO_COMPONENT))


def series_shares(mapped: DataFrame) -> DataFrame:
    """Units per marketplace and each one's percentage of all units."""
    per = deductible_any(mapped).groupBy("platform").agg(units().alias("units"))
    total = per.agg(F.sum("units").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("units") * 100.0 / F.col("_total"))
    return attach_one_row(per, total).select("platform", "units", share.alias("share_pct"))


def platform_sales(sales: DataFrame, as_of, days: int | None = 30) -> DataFrame:
    """Sales records (rows) and units per marketplace in a trailing window, largest first."""
    return (
        trailing_days(sales, as_of, days)
        .groupBy("platform").agg(F.count(F.lit(1)).alias("order_count"),
                                 units().alias("total_quantity"))
        .orderBy(F.desc("total_quantity"), "platform")
    )


def sales_per_msku(sales: DataFrame) -> DataFrame:
    """Sales records and units per master code, aggregated before any join."""
    return sales.groupBy("msku").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("total_sold"))


def top_selling(sales: DataFrame, products: DataFrame, as_of, days: int | None = 30,
                limit: int = 10) -> DataFrame:
    """The `limit` products with most units sold in the window, ties by msku."""
    per = sales_per_msku(trailing_days(sales, as_of, days))
    return (
        per.join(products.select("msku", "product_name"), "msku")
        .select("product_name", "msku", F.col("total_sold").cast("long").alias("total_sold"))
        .orderBy(F.desc("total_sold"), "msku").limit(limit)
    )


def category_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales records and units per product category, largest first."""
    per = sales_per_msku(sales)
    return (
        per.join(products.select("msku", "category"), "msku")
        .groupBy("category").agg(F.sum("order_count").cast("long").alias("order_count"),
                                 F.coalesce(F.sum("total_sold"), F.lit(0)).cast("long")
                                 .alias("total_quantity"))
        .orderBy(F.desc("total_quantity"), "category")
    )


def revenue_per_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold times selling price per known product."""
    per = sales_per_msku(sales)
    return per.join(products.select("msku", F.col("selling_price").alias("unit_price")),
                    "msku").select(
        "msku", F.col("total_sold").cast("long").alias("total_sold"), "unit_price",
        (F.col("total_sold") * F.col("unit_price")).alias("revenue"),
    )


def movement_summary(movements: DataFrame, products: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Net change and count per (product, movement type) in a trailing window."""
    recent = trailing_days(movements, as_of, days, date_col="movement_date")
    per = recent.groupBy("msku", "movement_type").agg(
        F.sum("quantity_change").cast("long").alias("total_movement"),
        F.count(F.lit(1)).alias("movement_count"))
    return (
        per.join(products.select("msku", "product_name"), "msku")
        .select("msku", "product_name", "movement_type", "total_movement", "movement_count")
        .orderBy(F.desc("total_movement"), "msku", "movement_type")
    )


def weekly_sales_by_shop(mapped: DataFrame, export_files: DataFrame) -> DataFrame:
    """Units per shop, week (Monday of the sale date's week) and master code, from the
    rows that move stock. A shop is the seller account a file was exported from."""
    shops = export_files.select("file_id", "shop")
    rows = deductible_any(mapped).where(
        F.col("sale_date").isNotNull() & F.col("msku").isNotNull() & (F.col("msku") != ""))
    return (
        rows.join(shops, "file_id")
        .groupBy("shop", F.date_trunc("week", "sale_date").cast("date").alias("week_start"),
                 "msku")
        .agg(units().alias("quantity"))
    )
