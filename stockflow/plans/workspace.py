"""Bind a folder of tables to the derived frames that every job starts from.

A Workspace reads each table lazily from `<folder>/<name>.parquet` and builds the shared
chain (platforms, normalized lines, mapped rows, deltas, products...) once per object, so a
job that needs several of them plans one DataFrame graph. Nothing is cached or collected.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import ledger, mapping, master_data, stock
from stockflow.operators.stock_reports import inventory_rows
from stockflow.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 7, 5)
DEFAULT_RUN_AT = dt.datetime(2025, 7, 5, 0, 0, 0)


class Workspace:
    """The tables of one folder and the frames derived from them, built lazily once."""

    def __init__(self, spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                 run_at=DEFAULT_RUN_AT):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.as_of = as_of
        self.run_at = run_at
        self._tables: dict[str, DataFrame] = {}

    def of_files(self, export_files: DataFrame) -> Workspace:
        """The same folder with these export files only; lines of others are not mapped."""
        part = Workspace(self.spark, self.folder, self.as_of, self.run_at)
        part._tables = self._tables
        if "raw_lines" in self.__dict__:
            part.raw_lines = self.raw_lines
        part.export_files = export_files
        return part

    @classmethod
    def of_frames(cls, spark: SparkSession, raw_lines: DataFrame, **tables: DataFrame) -> Workspace:
        """A workspace over frames that were read elsewhere, such as from files, instead of tables."""
        ws = cls(spark, "")
        ws._tables.update(tables)
        ws.raw_lines = raw_lines
        return ws

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    # Order lines -------------------------------------------------------------------------
    @cached_property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @cached_property
    def platforms(self) -> DataFrame:
        return mapping.detect_platform(self.export_files)

    @cached_property
    def raw_lines(self) -> DataFrame:
        return mapping.raw_order_lines(
            self.table("meesho_lines"), self.table("flipkart_lines"), self.table("amazon_lines"))

    @cached_property
    def normalized(self) -> DataFrame:
        """Normalized lines plus the Amazon fulfillment center used by the ledger."""
        return mapping.normalize_order_lines(self.raw_lines, self.platforms,
                                             with_fulfillment_center=True)

    @cached_property
    def valid(self) -> DataFrame:
        return mapping.filter_valid_lines(self.normalized)

    @cached_property
    def shipments(self) -> DataFrame:
        return mapping.filter_amazon_shipments(self.valid)

    @cached_property
    def combo_map(self) -> DataFrame:
        return mapping.build_combo_map(self.table("combo_sheet"))

    @cached_property
    def sku_map(self) -> DataFrame:
        return mapping.map_sku_to_msku(self.table("sku_sheet"))

    @cached_property
    def targets(self) -> DataFrame:
        """The listing-code dimension (bundle components and plain mappings)."""
        return mapping.sheet_targets(self.table("combo_sheet"), self.table("sku_sheet"))

    @cached_property
    def mapped_full(self) -> DataFrame:
        """map_orders rows plus fulfillment_center."""
        return mapping.map_orders(self.shipments, targets=self.targets)

    @cached_property
    def mapped(self) -> DataFrame:
        return self.mapped_full.select(*mapping.MAPPED_COLUMNS)

    # Batch stock -------------------------------------------------------------------------
    @cached_property
    def deltas(self) -> DataFrame:
        return stock.inventory_deltas(self.mapped)

    @cached_property
    def merged(self) -> DataFrame:
        """Units per msku over the batch, summed straight from the mapped rows (the same
        totals as merging the per-file deltas, one shuffle fewer)."""
        return stock.units_per_msku(self.mapped)

    @cached_property
    def inventory_sheet(self) -> DataFrame:
        return self.table("inventory_sheet")

    @cached_property
    def applied(self) -> DataFrame:
        return stock.apply_stock_deltas(self.inventory_sheet, self.merged)

    @cached_property
    def warnings(self) -> DataFrame:
        return stock.stock_warnings(self.inventory_sheet, self.merged, self.applied)

    # Master data and ledger --------------------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        return master_data.upsert_products(self.inventory_sheet)

    @cached_property
    def sku_mappings(self) -> DataFrame:
        return master_data.merge_sku_mappings(self.table("sku_sheet"))

    @cached_property
    def combo_products(self) -> DataFrame:
        return master_data.merge_combos(self.table("combo_sheet"))

    @cached_property
    def resolved_components(self) -> DataFrame:
        return master_data.resolve_combo_components(
            self.table("combo_sheet"), self.sku_mappings, self.combo_products)

    @cached_property
    def movements(self) -> DataFrame:
        return self.table("stock_movements")

    @cached_property
    def posted_movements(self) -> DataFrame:
        return ledger.post_movements(self.products, self.movements)

    @cached_property
    def posted_products(self) -> DataFrame:
        return ledger.posted_products(self.products, self.movements)

    @cached_property
    def sales_records(self) -> DataFrame:
        return ledger.to_sales_records(self.mapped_full, self.run_at, self.as_of)

    @cached_property
    def inventory_rows(self) -> DataFrame:
        """Deducted sheet rows with the sheet's product name."""
        return inventory_rows(self.applied, self.inventory_sheet)

    def accepted_movements_in_window(self) -> DataFrame:
        acc = ledger.accepted_movements(self.products, self.movements)
        return acc.withColumn("movement_date", F.to_date("created_at"))
