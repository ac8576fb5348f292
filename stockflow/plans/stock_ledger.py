"""One ledger of order files and stock requests, posted period by period on the stored stock.

A run posts what arrived since the last one. It starts from each product's stored stock, so it reads
no earlier movement, however long the ledger is. Sales records, movements, rejected requests and log
rows of a run are parts of growing tables; the new stock and the list of runs are committed as one.
Before that commit readers see the ledger without the run, and after a stop the run starts anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import ledger
from stockflow.plans.workspace import Workspace
from stockflow.sources import store

MOVEMENTS, SALES, REJECTED, LOGS = "stock_ledger", "sales_records", "rejected_requests", "processing_logs"
RUNS = "run string, posted_from date, posted_through date"


def post_through(ws: Workspace, root: str, last_day: dt.date) -> bool:
    """Post all files and requests up to the end of last_day that earlier runs haven't posted.

    Days that a run has covered are closed: posting one of them again changes nothing and returns
    False. Products that are new on the inventory sheet start with their opening stock."""
    spark = ws.spark
    store.output_root(spark)
    tables, run = store.snapshot(spark, root), store.new_version()
    runs = tables.get("runs", spark.createDataFrame([], RUNS))
    closed = runs.agg(F.max("posted_through")).first()[0]
    if closed is not None and closed >= last_day:
        return False

    def arrived(rows: DataFrame, at: str) -> DataFrame:
        day = F.to_date(at)
        return rows.where(day <= F.lit(last_day) if closed is None else (day > F.lit(closed)) & (day <= F.lit(last_day)))

    files, requests = arrived(ws.export_files, "uploaded_at"), arrived(ws.movements, "created_at")
    new = ws.of_files(files)
    products = ws.products
    if "products" in tables:
        stored = tables["products"].select("msku", F.col("current_stock").alias("_stored"))
        products = products.join(stored, "msku", "left").withColumn(
            "current_stock", F.coalesce("_stored", "current_stock")).drop("_stored")
    mapped = new.mapped_full.checkpoint()
    sales = ledger.to_sales_records(mapped, ws.run_at, ws.as_of)
    store.write_part(sales, root, SALES, run)
    store.write_part(ledger.rejected_movements(products, requests), root, REJECTED, run)
    store.write_part(ledger.processing_log(mapped, files, new.platforms), root, LOGS, run)
    postings = ledger.file_postings(sales, products, files).unionByName(
        ledger.request_postings(requests, products)).checkpoint()
    store.write_part(ledger.post_on_stock(postings, products), root, MOVEMENTS, run)
    store.write_version(ledger.with_changes(products, postings), root, "products", run)
    this = spark.createDataFrame([(run, closed and closed + dt.timedelta(1), last_day)], RUNS)
    store.write_version(runs.unionByName(this).coalesce(1), root, "runs", run)
    store.commit_versions(spark, root, run, ["products", "runs"])
    return True


def read_stock_ledger(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Movements, sales records, rejected requests, logs and products at one moment."""
    tables = store.snapshot(spark, root)
    if tables:
        tables |= {name: store.read_parts(tables["runs"], root, name).drop("run")
                   for name in (MOVEMENTS, SALES, REJECTED, LOGS)}
    return tables


def last_arrival(ws: Workspace) -> dt.date | None:
    """The day of the last uploaded file or stock request."""
    days = ws.export_files.select(F.to_date("uploaded_at").alias("day")).union(
        ws.movements.select(F.to_date("created_at")))
    return days.agg(F.max("day")).first()[0]


def inventory_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All movements of order files and stock requests with the stock before and after each. A fresh
    ledger takes everything up to a week before the last arrival, and then that week on top."""
    ws, root = Workspace(spark, folder), store.new_run_dir(spark, "stock_ledger")
    last = last_arrival(ws) or ws.as_of
    for day in (last - dt.timedelta(7), last):
        post_through(ws, root, day)
    return read_stock_ledger(spark, root)[MOVEMENTS].select(
        *ledger.POSTING_COLUMNS, "stock_before", "stock_after")
