"""Master-data jobs: inventory cleaning, product, mapping and bundle tables, and the load.

Each function takes a SparkSession and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.calc import profit_margin as margin
from stockflow.functions.labels import platform_from_sku as sku_platform
from stockflow.functions.labels import product_category as category_of
from stockflow.operators import master_data
from stockflow.plans.workspace import Workspace
from stockflow.sources import store
from stockflow.sources.workbook import read_workbook_sheets, sheet_table


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows with every numeric column as a double, bad values 0."""
    return master_data.coerce_numeric(Workspace(spark, folder).inventory_sheet)


def standardize_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory key, name and stock columns found by name and renamed."""
    return master_data.standardize_inventory(Workspace(spark, folder).inventory_sheet)


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows cast to the product schema with defaults."""
    return master_data.conform_table(Workspace(spark, folder).inventory_sheet)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, integer-stock product list, last row per code winning."""
    return master_data.clean_products(Workspace(spark, folder).inventory_sheet)


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products from the inventory sheet upserted into an empty product table."""
    return Workspace(spark, folder).products


def merge_sku_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listing-code to master-code pairs with a guessed marketplace."""
    return Workspace(spark, folder).sku_mappings


def merge_combos(spark: SparkSession, folder: str) -> DataFrame:
    """Every bundle code with its generated name."""
    return Workspace(spark, folder).combo_products


def resolve_combo_components(spark: SparkSession, folder: str) -> DataFrame:
    """Bundle components resolved through the mapping table, quantity one each."""
    return Workspace(spark, folder).resolved_components


def combo_components(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved components of the bundle codes seen on order lines."""
    ws = Workspace(spark, folder)
    from stockflow.operators.mapping import flag_combos
    flags = flag_combos(ws.normalized, ws.table("combo_sheet"))
    return master_data.combo_components(flags, ws.resolved_components)


def platform_from_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Marketplace guessed from each distinct listing code of the mapping sheet."""
    codes = Workspace(spark, folder).table("sku_sheet").where(F.col("sku").isNotNull()) \
        .select("sku").distinct()
    return codes.select("sku", sku_platform(F.col("sku")).alias("platform"))


def product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category of each inventory row from keywords in its name."""
    inv = Workspace(spark, folder).inventory_sheet
    return inv.select("row_no", "product_name", category_of(F.col("product_name")).alias("category"))


def profit_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Profit margin percentage per product."""
    p = Workspace(spark, folder).products
    return p.select("msku", "unit_cost", "selling_price",
                    margin(F.col("unit_cost"), F.col("selling_price")).alias("profit_margin"))


MASTER_TABLES = ("products", "sku_mappings", "combo_products", "combo_components")


def run_master_load(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Load products, mappings, bundles and bundle components, in that order, each on top
    of its committed version under out_root. A table is replaced only once its new
    version is fully written, so a rerun on the same sheets changes nothing."""
    ws = Workspace(spark, folder)
    return load_sheets(ws.inventory_sheet, ws.table("sku_sheet"), ws.table("combo_sheet"), out_root)


def run_workbook_load(spark: SparkSession, workbook_folder: str, out_root: str) -> DataFrame:
    """The same load from the master workbook (.xlsx) in a folder."""
    store.output_root(spark)
    rows = read_workbook_sheets(spark, workbook_folder).checkpoint()
    return load_sheets(*[sheet_table(rows, name) for name in (
        "inventory_sheet", "sku_sheet", "combo_sheet")], out_root)


def load_sheets(inventory_sheet: DataFrame, sku_sheet: DataFrame, combo_sheet: DataFrame,
                out_root: str) -> DataFrame:
    """Merge the three sheets into the master tables under out_root; their sizes."""
    spark = inventory_sheet.sparkSession

    def current(name):
        return store.read_current(spark, out_root, name)

    products = master_data.upsert_products(inventory_sheet, current("products"))
    store.commit_table(products, out_root, "products")
    mappings = master_data.merge_sku_mappings(sku_sheet, current("sku_mappings"))
    store.commit_table(mappings, out_root, "sku_mappings")
    combos = master_data.merge_combos(combo_sheet, current("combo_products"))
    store.commit_table(combos, out_root, "combo_products")
    resolved = master_data.resolve_combo_components(
        combo_sheet, current("sku_mappings"), current("combo_products"))
    old = current("combo_components")
    if old is not None:
        resolved = old.unionByName(resolved.join(old.select("combo_sku", "msku"),
                                                 ["combo_sku", "msku"], "left_anti"))
    store.commit_table(resolved, out_root, "combo_components")
    return store.committed(spark, out_root).where(
        F.col("table_name").isin(*MASTER_TABLES)).select("table_name", "row_count")


def load_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """The whole master-data load into a fresh store; one row per table with its size."""
    return run_master_load(spark, folder, store.new_run_dir(spark, "master_data"))
