"""Planning jobs: stock after the whole ledger, what to reorder, bundles, returns, repairs.

Each function takes a SparkSession and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import forecast, mapping, planning
from stockflow.plans.stock_ledger import inventory_ledger
from stockflow.plans.workspace import DEFAULT_AS_OF, Workspace
from stockflow.sources import store


def _position(ws: Workspace) -> DataFrame:
    return planning.stock_position(ws.products, ws.sales_records, ws.movements)


def stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's stock after all order files and stock requests. The product table with
    its new stock is written to a store of its own; this returns it as written."""
    root = store.new_run_dir(spark, "stock_position")
    store.commit_table(_position(Workspace(spark, folder)), root, "products")
    return store.read_current(spark, root, "products").select(
        "msku", "product_name", "opening_stock", "units_sold", "requested_change", "current_stock")


def restock_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Products to reorder now, most urgent first, by the sales of the last `days`."""
    ws = Workspace(spark, folder, as_of=as_of)
    return planning.restock_plan(_position(ws), ws.sales_records, as_of, days)


def bundle_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Complete sets of each bundle that the present stock allows."""
    ws = Workspace(spark, folder)
    return planning.bundle_availability(ws.combo_map, _position(ws))


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Repair list for the mapping sheet: codes that sold but lead to no master code."""
    ws = Workspace(spark, folder)
    known = planning.known_codes(ws.sku_map, ws.combo_map, ws.inventory_sheet)
    return planning.unmapped_codes(ws.mapped, known)


def return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sold units that came back, per marketplace and master code."""
    ws = Workspace(spark, folder)
    return planning.return_rates(mapping.map_orders(ws.valid, targets=ws.targets))


def reupload_free_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Units to deduct per master code, with a file that was uploaded again counted once."""
    ws = Workspace(spark, folder)
    return ws.of_files(planning.first_uploads(ws.export_files, ws.raw_lines)).merged


def run_repair(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Write the codes that can be repaired, those that can't, and the missed units per master code,
    all committed as one; returns the units as written. A rerun replaces them and books nothing twice."""
    store.output_root(spark)
    ws, run = Workspace(spark, folder), store.new_version()
    known = planning.known_codes(ws.sku_map, ws.combo_map, ws.inventory_sheet)
    unmapped = planning.unmapped_codes(ws.mapped, known).checkpoint()
    repaired = store.write_version(planning.repaired_codes(unmapped), out_root, "repaired_codes", run)
    store.write_version(unmapped.join(repaired, "sku", "left_anti"), out_root, "unrepaired_codes", run)
    missed = store.write_version(planning.missed_sales(ws.mapped, repaired, ws.targets, ws.merged),
                                 out_root, "missed_sales", run)
    store.commit_versions(spark, out_root, run, ["repaired_codes", "unrepaired_codes", "missed_sales"])
    return missed


def repair_unmapped_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units per master code whose sales were lost to misspelt or unmapped listing codes."""
    return run_repair(spark, folder, store.new_run_dir(spark, "repaired_sales"))


def listing_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Which listings earn or lose money. Amazon's exports hold no prices."""
    ws = Workspace(spark, folder)
    lines = mapping.filter_valid_lines(mapping.normalize_order_lines(ws.raw_lines, ws.platforms, carry_raw=True))
    price = F.when(F.col("platform") == "Flipkart", F.col("raw_selling_price_per_item")).when(
        F.col("platform") == "Meesho", F.col("raw_supplier_discounted_price"))
    sold = lines.where(~planning.is_cancelled() & ~planning.is_returned())
    return planning.listing_profit(sold.select("platform", "sku", "quantity", price.alias("price")), ws.targets, ws.products)


def inventory_turnover(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """How fast each product's stock turned over in the `days` up to as_of."""
    return planning.turnover(inventory_ledger(spark, folder), Workspace(spark, folder).products, as_of, days)


def run_forecast(spark: SparkSession, folder: str, out_root: str, as_of, horizon: int) -> DataFrame:
    """Write the forecast and, as `forecast_error`, how far each tried mix was off on the last period,
    which it was not learned from; returns the forecast as written."""
    store.output_root(spark)
    ws, run = Workspace(spark, folder), store.new_version()
    units = forecast.period_units(ws.products, ws.mapped, as_of, horizon).checkpoint()
    level = forecast.levels(units)
    tried = store.write_version(forecast.tried_mixes(units, level), out_root, "forecast_error", run)
    best = tried.orderBy("units_off", "mix").first()
    found = store.write_version(forecast.forecast(units, best.mix, level), out_root, "forecast", run)
    store.commit_versions(spark, out_root, run, ["forecast_error", "forecast"])
    return found


def demand_forecast(spark: SparkSession, folder: str, as_of=dt.date(2025, 6, 7), horizon: int = 28) -> DataFrame:
    """Units of each product that are expected to sell in the `horizon` days after as_of."""
    return run_forecast(spark, folder, store.new_run_dir(spark, "forecast"), as_of, horizon)
