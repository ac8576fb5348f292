"""The whole database from files alone: the master workbook and a folder of order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.stock import NO_SKU_COLUMN
from stockflow.plans.ledger import ingest
from stockflow.plans.master import load_sheets
from stockflow.plans.workspace import Workspace
from stockflow.sources import store
from stockflow.sources.order_folder import read_order_folder
from stockflow.sources.workbook import SHEET_TABLES, read_workbook_sheets, sheet_table


def run_rebuild(spark: SparkSession, workbook_folder: str, orders_folder: str, out_root: str) -> DataFrame:
    """Load the workbook and all order files below orders_folder; each product's stock after all sales.

    Master tables go to `master` and the sales ledger to `ledger` under out_root, each committed as
    one. Files that can't be read for want of a listing-code column are listed in the table
    `rejected_files`. On a second run only new and changed files are mapped, and what a file took from
    stock before it was changed or removed comes back."""
    store.output_root(spark)
    # One task reads a workbook; its rows are spread for the steps after it.
    rows = read_workbook_sheets(spark, workbook_folder).repartition(spark.sparkContext.defaultParallelism).checkpoint()
    sheets = {name: sheet_table(rows, name) for name in SHEET_TABLES}
    load_sheets(sheets["inventory_sheet"], sheets["sku_sheet"], sheets["combo_sheet"], f"{out_root}/master")
    files, lines = read_order_folder(spark, orders_folder)
    ws = Workspace.of_frames(spark, lines, export_files=files, **sheets)
    rejected = files.join(ws.platforms.where("sku_column IS NULL").select("file_id", "platform"), "file_id")
    store.commit_table(rejected.select("file_path", F.concat(F.lit(NO_SKU_COLUMN), "platform").alias("message")),
                       out_root, "rejected_files")
    movements = ingest(ws, f"{out_root}/ledger", forget_missing=True)
    sold = movements.groupBy("msku").agg((-F.sum("quantity_change")).alias("quantity_sold"))
    return ws.products.join(sold, "msku", "left").fillna(0, ["quantity_sold"]).select(
        "msku", "product_name", "opening_stock", "quantity_sold",
        (F.col("opening_stock") - F.col("quantity_sold")).alias("current_stock"))
