"""Order jobs: layouts, normalized lines, mapping to master codes, and stock deduction.

Each function takes a SparkSession and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.labels import platform_from_filename as filename_hint
from stockflow.functions.text import file_name_of
from stockflow.operators import mapping, stock
from stockflow.plans.workspace import Workspace
from stockflow.sources import csv


def detect_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Marketplace, listing-code field and Quantity presence of every uploaded file."""
    return Workspace(spark, folder).platforms


def platform_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """A display hint of each file's marketplace from its name."""
    files = Workspace(spark, folder).export_files
    return files.select("file_id", file_name_of(F.col("file_path")).alias("file_name"),
                        filename_hint(F.col("file_path")).alias("platform_hint"))


def scan_order_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue entries a recursive scan takes: .csv names that are not mapping outputs."""
    return csv.scan_order_folder(Workspace(spark, folder).export_files)


def normalize_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of every layout in one shape."""
    return Workspace(spark, folder).normalized.select(*mapping.NORMALIZED_COLUMNS)


def filter_valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a listing code and a quantity that is not zero or less."""
    return Workspace(spark, folder).valid.select(*mapping.NORMALIZED_COLUMNS)


def filter_amazon_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines, with Amazon lines kept only as sellable shipments."""
    return Workspace(spark, folder).shipments.select(*mapping.NORMALIZED_COLUMNS)


def build_combo_map(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered component list per bundle code."""
    return Workspace(spark, folder).combo_map


def map_sku_to_msku(spark: SparkSession, folder: str) -> DataFrame:
    """Master code per listing code, first sheet row winning."""
    return Workspace(spark, folder).sku_map


def map_orders(spark: SparkSession, folder: str, handle_combos: bool = True) -> DataFrame:
    """Valid order lines mapped to master codes, bundles expanded per component."""
    ws = Workspace(spark, folder)
    if handle_combos:
        return ws.mapped
    return mapping.map_orders(ws.shipments, targets=ws.targets,
                              handle_combos=False).select(*mapping.MAPPED_COLUMNS)


def expand_combos(spark: SparkSession, folder: str) -> DataFrame:
    """Bundle lines expanded into one row per component."""
    ws = Workspace(spark, folder)
    return mapping.expand_combos(ws.shipments, ws.combo_map)


def flag_combos(spark: SparkSession, folder: str) -> DataFrame:
    """Which listing codes seen on order lines are bundle codes."""
    ws = Workspace(spark, folder)
    return mapping.flag_combos(ws.normalized, ws.table("combo_sheet"))


def inventory_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Units to deduct per master code and file."""
    return Workspace(spark, folder).deltas


def merge_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Units to deduct per master code over the whole batch."""
    return Workspace(spark, folder).merged


def file_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: success with counts, or the error."""
    ws = Workspace(spark, folder)
    return stock.file_results(ws.export_files, ws.platforms, ws.mapped)


def apply_stock_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Opening stock minus the batch's units sold, per inventory sheet row."""
    return Workspace(spark, folder).applied


def stock_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Sold master codes left negative, low, or missing from the sheet."""
    return Workspace(spark, folder).warnings


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that re-upload the lines of an earlier file, with that earlier file."""
    ws = Workspace(spark, folder)
    lines = ws.raw_lines.drop("row_no")
    return stock.duplicate_uploads(lines, ws.export_files)
