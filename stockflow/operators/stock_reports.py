"""Stock reports: dashboard counts, bands, filters, pages and product lists.

Counts over a table are one aggregate with conditional counts (one scan). Metrics from
several tables are combined as scalar subqueries, never by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.labels import stock_tier
from stockflow.functions.text import like_to_regex
from stockflow.operators.joins import attach_one_row

STOCK_BANDS = (
    (1, "Negative Stock", "stock < 0"),
    (2, "Low Stock (1-9)", "stock >= 1 AND stock <= 9"),
    (3, "Normal Stock (10-99)", "stock >= 10 AND stock <= 99"),
    (4, "High Stock (100+)", "stock >= 100"),
)
INVENTORY_BANDS = {
    "all": None,
    "low": "current_stock >= 1 AND current_stock <= 9",
    "out": "current_stock = 0",
    "negative": "current_stock < 0",
    "good": "current_stock >= 10",
}


def count_rows():
    """Row count as an aggregate column."""
    return F.count(F.lit(1))


def dashboard_kpis(inventory_sheet: DataFrame, combo_map: DataFrame, sku_sheet: DataFrame,
                   applied: DataFrame) -> DataFrame:
    """Products, bundles, mapping rows, and sheet rows with stock below 10 and below 0."""
    def scalar_count(df):
        return df.agg(count_rows()).scalar()

    # The deducted stock is the heavy input: one aggregate row, with the sheet counts
    # attached as scalar subqueries.
    return applied.agg(
        F.count_if(F.col("current_stock") < 10).alias("low_stock_count"),
        F.count_if(F.col("current_stock") < 0).alias("negative_stock_count"),
    ).select(
        scalar_count(inventory_sheet).alias("total_products"),
        scalar_count(combo_map).alias("total_combos"),
        scalar_count(sku_sheet).alias("total_mappings"),
        "low_stock_count", "negative_stock_count",
    )


def stock_distribution(applied: DataFrame) -> DataFrame:
    """Rows per stock band; zero and fractional stock between bands are in none."""
    s = applied.withColumnRenamed("current_stock", "stock")
    counts = s.agg(*[F.count_if(F.expr(cond)).alias(f"b{pos}") for pos, _, cond in STOCK_BANDS])
    stack = ", ".join(f"{pos}, '{label}', b{pos}" for pos, label, _ in STOCK_BANDS)
    return counts.selectExpr(f"stack({len(STOCK_BANDS)}, {stack}) AS (position, label, count)") \
        .select(F.col("position").cast("int"), "label", F.col("count").cast("long"))


def inventory_summary(applied: DataFrame) -> DataFrame:
    """All rows, and disjoint counts of negative, zero and low (0 < stock < 10) stock."""
    s = F.col("current_stock")
    return applied.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(s < 0).alias("negative_count"),
        F.count_if(s == 0).alias("out_of_stock_count"),
        F.count_if((s > 0) & (s < 10)).alias("low_stock_count"),
    )


def inventory_rows(applied: DataFrame, inventory_sheet: DataFrame) -> DataFrame:
    """Deducted sheet rows with the sheet's product name (same row_no, so no shuffle of a
    hot key: row_no is unique)."""
    return applied.join(inventory_sheet.select("row_no", "product_name"), "row_no")


def filter_inventory(rows: DataFrame, term: str = "", band: str = "all") -> DataFrame:
    """Rows whose msku or name contains the literal term (case-insensitive), in a band."""
    out = rows
    if term:
        t = term.lower()
        out = out.where(
            F.coalesce(F.lower(F.col("msku")).contains(t), F.lit(False))
            | F.coalesce(F.lower(F.col("product_name")).contains(t), F.lit(False)))
    cond = INVENTORY_BANDS[band]
    if cond:
        out = out.where(F.expr(cond))
    return out.select("row_no", "msku", "product_name", "current_stock")


def low_stock_report(rows: DataFrame) -> DataFrame:
    """Rows with stock under 10, Out of Stock at or below 0, else Low Stock."""
    return rows.where(F.col("current_stock") < 10).select(
        "row_no", "msku", "product_name", "current_stock",
        F.when(F.col("current_stock") <= 0, "Out of Stock").otherwise("Low Stock").alias("status"),
    )


def inventory_page(rows: DataFrame, page: int = 1, page_size: int = 50) -> DataFrame:
    """Page `page` of the rows in sheet order, with the total row count on each row."""
    taken = rows.orderBy("row_no").offset((page - 1) * page_size).limit(page_size)
    total = rows.agg(F.count(F.lit(1)).alias("total_count"))
    return attach_one_row(taken, total).select(
        "row_no", "msku", "product_name", "opening_stock", "current_stock", "total_count"
    ).orderBy("row_no")


def list_products(products: DataFrame, limit: int = 0, offset: int = 0) -> DataFrame:
    """Products by name (NULLs first), then msku; skip offset, take limit (0 = all)."""
    out = products.orderBy(F.col("product_name").asc_nulls_first(), "msku")
    if offset:
        out = out.offset(offset)
    if limit and limit > 0:
        out = out.limit(limit)
    return out


def lookup_products(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Products whose msku equals one of the keys exactly."""
    distinct = keys.where(F.col("msku").isNotNull()).select("msku").distinct()
    return products.join(distinct, "msku", "left_semi")


def search_products(products: DataFrame, term: str = "cover", limit: int = 100) -> DataFrame:
    """Products whose name or msku matches LIKE '%term%' (ASCII letters without case)."""
    rx = like_to_regex(term)
    hit = F.coalesce(F.col("product_name").rlike(rx), F.lit(False)) | \
        F.coalesce(F.col("msku").rlike(rx), F.lit(False))
    return products.where(hit).select("msku", "product_name", "current_stock") \
        .orderBy("msku").limit(limit)


def low_stock(products: DataFrame, threshold: int = 10) -> DataFrame:
    """Products whose current stock is below the threshold (zero and negative included)."""
    return products.where(F.col("current_stock") < threshold).select(
        "msku", "product_name", "current_stock")


def negative_stock(products: DataFrame) -> DataFrame:
    """Products with negative stock, lowest first, with their opening stock."""
    return products.where(F.col("current_stock") < 0).select(
        "product_name", "msku", "current_stock", "opening_stock"
    ).orderBy("current_stock", "msku")


def below_buffer(products: DataFrame) -> DataFrame:
    """Products under their buffer stock with the shortfall, worst first."""
    return products.where(F.col("current_stock") < F.col("buffer_stock")).select(
        "product_name", "msku", "current_stock", "buffer_stock",
        (F.col("current_stock") - F.col("buffer_stock")).alias("stock_difference"),
    ).orderBy("stock_difference", "msku")


def top_stocked(products: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` products with the most stock, ties by msku."""
    return products.select(
        "product_name", "msku", "current_stock", "selling_price", "category"
    ).orderBy(F.desc("current_stock"), "msku").limit(limit)


def inventory_status(products: DataFrame) -> DataFrame:
    """Every product with its stock tier, lowest stock first."""
    return products.select(
        "product_name", "msku", "current_stock",
        stock_tier(F.col("current_stock")).alias("stock_status"),
    ).orderBy("current_stock", "msku")


def overview_stats(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Products, sales records, marketplaces sold on, and products with stock under 50."""
    prod = products.agg(F.struct(F.count(F.lit(1)).alias("products"),
                                 F.count_if(F.col("current_stock") < 50).alias("low_stock"))
                        .alias("p"))
    p = prod.scalar()
    # Sales are the heavy input: one aggregate row, the product counts attached as one
    # scalar subquery.
    return sales.agg(F.count(F.lit(1)).alias("sales"),
                     F.count_distinct("platform").alias("platforms")).select(
        p.getField("products").alias("products"), "sales", "platforms",
        p.getField("low_stock").alias("low_stock"))


def table_stats(tables: list[tuple[str, DataFrame]], sales_name: str = "sales_records") -> DataFrame:
    """Row count per table; first and last sale date on the sales row only."""
    parts = None
    for name, df in tables:
        if name == sales_name:
            row = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.min("sale_date").alias("first_sale_date"),
                         F.max("sale_date").alias("last_sale_date"))
        else:
            row = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.lit(None).cast("date").alias("first_sale_date"),
                         F.lit(None).cast("date").alias("last_sale_date"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", "first_sale_date",
                         "last_sale_date")
        parts = row if parts is None else parts.unionByName(row)
    return parts


def insights(top: DataFrame, critical_count: DataFrame, top_platform: DataFrame) -> DataFrame:
    """Up to three (position, type, title, message) rows, each only when its source has
    data: best seller, count of critically low products, top marketplace."""
    first = top.limit(1).select(
        F.lit(1).alias("position"), F.lit("success").alias("type"),
        F.lit("Top Performer").alias("title"),
        F.format_string("%s is your best seller with %d units sold this week",
                        F.col("product_name"), F.col("total_sold")).alias("message"))
    second = critical_count.where(F.col("n") > 0).select(
        F.lit(2).alias("position"), F.lit("warning").alias("type"),
        F.lit("Stock Alert").alias("title"),
        F.format_string("%d products have critically low stock levels", F.col("n"))
        .alias("message"))
    third = top_platform.limit(1).select(
        F.lit(3).alias("position"), F.lit("info").alias("type"),
        F.lit("Platform Performance").alias("title"),
        F.format_string("%s is your top platform with %d units sold",
                        F.col("platform"), F.col("total_quantity")).alias("message"))
    return first.unionByName(second).unionByName(third).select(
        F.col("position").cast("int"), "type", "title", "message").orderBy("position")
