"""Report jobs: sales reports, stock reports, derived fields and dashboard numbers.

Each function takes a SparkSession and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import calc, labels
from stockflow.operators import sales_reports as sales
from stockflow.operators import stock_reports as stock
from stockflow.plans.workspace import DEFAULT_AS_OF, Workspace
from stockflow.sources.sinks import export_combo_report


# Sales per order file ------------------------------------------------------------------
def sales_by_msku(spark: SparkSession, folder: str) -> DataFrame:
    """Units per master code for each order file, largest first."""
    return sales.sales_by_msku(Workspace(spark, folder).mapped)


def daily_sales_by_msku(spark: SparkSession, folder: str) -> DataFrame:
    """Units per order date and master code for each order file."""
    return sales.daily_sales_by_msku(Workspace(spark, folder).mapped)


def order_state_sales_by_msku(spark: SparkSession, folder: str) -> DataFrame:
    """Units per Flipkart order status and master code for each Flipkart file."""
    return sales.order_state_sales_by_msku(Workspace(spark, folder).mapped)


def customer_state_sales_by_msku(spark: SparkSession, folder: str) -> DataFrame:
    """Units per buyer's state and master code for each Meesho file."""
    return sales.customer_state_sales_by_msku(Workspace(spark, folder).mapped)


def combo_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units per bundle code and component for each order file."""
    return sales.combo_sales(Workspace(spark, folder).mapped)


def combo_catalog(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """The first bundles with their components and the total bundle count."""
    ws = Workspace(spark, folder)
    sheet = ws.table("combo_sheet")
    listed = F.size(F.array_compact(F.array(*[F.col(f"sku{i}") for i in range(1, 15)]))) > 0
    first_rows = sheet.where(F.col("combo").isNotNull() & listed).groupBy(
        F.col("combo").alias("combo_sku")).agg(F.min("row_no").alias("first_row_no"))
    return sales.combo_catalog(ws.combo_map, first_rows, limit)


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The bundle report written as one CSV file and read back as text."""
    from stockflow.sources.store import new_run_dir
    return export_combo_report(Workspace(spark, folder).combo_map,
                               new_run_dir(spark, "combo_report"))


def weekly_sales_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Units per shop, week and master code."""
    ws = Workspace(spark, folder)
    return sales.weekly_sales_by_shop(ws.mapped, ws.export_files)


def pivot_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Units by sale date and marketplace, gaps as zero."""
    return sales.pivot_sum(Workspace(spark, folder).mapped)


def series_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Units per marketplace with each one's share of all units."""
    return sales.series_shares(Workspace(spark, folder).mapped)


# Ledger sales --------------------------------------------------------------------------
def platform_sales(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                   days: int | None = 30) -> DataFrame:
    """Sales records and units per marketplace over a trailing window."""
    return sales.platform_sales(Workspace(spark, folder).sales_records, as_of, days)


def top_selling(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int | None = 30,
                limit: int = 10) -> DataFrame:
    """Best-selling products by units over a trailing window."""
    ws = Workspace(spark, folder)
    return sales.top_selling(ws.sales_records, ws.products, as_of, days, limit)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Sales records and units per product category."""
    ws = Workspace(spark, folder)
    return sales.category_performance(ws.sales_records, ws.products)


def revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold times selling price per product."""
    ws = Workspace(spark, folder)
    return sales.revenue_per_product(ws.sales_records, ws.products)


def insights(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """This week's best seller, count of critically low products, top marketplace."""
    ws = Workspace(spark, folder)
    top = sales.top_selling(ws.sales_records, ws.products, as_of, 7, 5)
    critical = stock.below_buffer(ws.posted_products).where(F.col("stock_difference") < -5) \
        .agg(F.count(F.lit(1)).alias("n"))
    platform = sales.platform_sales(ws.sales_records, as_of, 7)
    return stock.insights(top, critical, platform)


# Batch stock (inventory sheet after deducting the batch) -------------------------------
def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Products, bundles, mapping rows, and items with stock below ten or zero."""
    ws = Workspace(spark, folder)
    return stock.dashboard_kpis(ws.inventory_sheet, ws.combo_map, ws.table("sku_sheet"),
                                ws.applied)


def stock_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows in four stock bands."""
    return stock.stock_distribution(Workspace(spark, folder).applied)


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All inventory rows and disjoint negative, zero and low counts."""
    return stock.inventory_summary(Workspace(spark, folder).applied)


def stock_badge(spark: SparkSession, folder: str) -> DataFrame:
    """A stock badge for each inventory row."""
    a = Workspace(spark, folder).applied
    return a.select("row_no", "msku", "current_stock",
                    labels.stock_badge(F.col("current_stock")).alias("badge"))


def filter_inventory(spark: SparkSession, folder: str, term: str = "",
                     band: str = "all") -> DataFrame:
    """Inventory rows matching a literal search text and a stock band."""
    return stock.filter_inventory(Workspace(spark, folder).inventory_rows, term, band)


def low_stock_report(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows under ten, labelled out of stock or low stock."""
    return stock.low_stock_report(Workspace(spark, folder).inventory_rows)


def inventory_page(spark: SparkSession, folder: str, page: int = 1,
                   page_size: int = 50) -> DataFrame:
    """One page of the inventory in sheet order with the total row count."""
    return stock.inventory_page(Workspace(spark, folder).inventory_rows, page, page_size)


# Posted products (product table after the movement ledger) -----------------------------
def inventory_status(spark: SparkSession, folder: str) -> DataFrame:
    """All products with a stock tier, lowest stock first."""
    return stock.inventory_status(Workspace(spark, folder).posted_products)


def stock_status(spark: SparkSession, folder: str) -> DataFrame:
    """Critical, Low or Normal against each product's buffer stock."""
    p = Workspace(spark, folder).posted_products
    return p.select("msku", "current_stock", "buffer_stock",
                    labels.stock_status(F.col("current_stock"), F.col("buffer_stock"))
                    .alias("stock_status"))


def stock_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Low, Medium or High stock tier per product."""
    p = Workspace(spark, folder).posted_products
    return p.select("msku", "current_stock", labels.stock_tier(F.col("current_stock"))
                    .alias("stock_tier"))


def stock_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's change since opening, absolute and in percent."""
    p = Workspace(spark, folder).posted_products
    cur, opening = F.col("current_stock"), F.col("opening_stock")
    return p.select("msku", "opening_stock", "current_stock",
                    calc.stock_change(cur, opening).alias("stock_change"),
                    calc.stock_change_pct(cur, opening).alias("stock_change_pct"))


def add_calculated_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Posted products with every derived field whose inputs are present."""
    return calc.add_calculated_fields(Workspace(spark, folder).posted_products)


def lookup_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products named by the master codes of the movement requests."""
    ws = Workspace(spark, folder)
    return stock.lookup_products(ws.posted_products, ws.movements)


def search_products(spark: SparkSession, folder: str, term: str = "cover",
                    limit: int = 100) -> DataFrame:
    """Products whose name or master code matches a search term."""
    return stock.search_products(Workspace(spark, folder).posted_products, term, limit)


def low_stock(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    """Products below a stock threshold."""
    return stock.low_stock(Workspace(spark, folder).posted_products, threshold)


def negative_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Products with negative stock, lowest first."""
    return stock.negative_stock(Workspace(spark, folder).posted_products)


def below_buffer(spark: SparkSession, folder: str) -> DataFrame:
    """Products below their buffer stock, worst first."""
    return stock.below_buffer(Workspace(spark, folder).posted_products)


def list_products(spark: SparkSession, folder: str, limit: int = 0,
                  offset: int = 0) -> DataFrame:
    """Products ordered by name, paged."""
    return stock.list_products(Workspace(spark, folder).posted_products, limit, offset)


def top_stocked(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The products with the most stock."""
    return stock.top_stocked(Workspace(spark, folder).posted_products, limit)
