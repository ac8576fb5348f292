"""Ledger: sales records, stock movements with before/after balances, and batch logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.calc import as_date
from stockflow.functions.text import file_name_of
from stockflow.operators.windows import running_total_before

PRODUCT_NOT_FOUND = "Product not found"

MOVEMENT_COLUMNS = [
    "seq", "msku", "movement_type", "quantity_change", "stock_before", "stock_after",
    "reference_id", "notes", "movement_date", "created_at",
]

def as_timestamp(value):
    """A timestamp without zone as a literal column (ISO text or datetime)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def to_sales_records(mapped: DataFrame, run_at, as_of) -> DataFrame:
    """Mapped rows with a quantity as ledger sales records; one batch per order file.
    Rows without a quantity fail and are left out; unmapped rows are kept."""
    fc = F.col("fulfillment_center") if "fulfillment_center" in mapped.columns else F.lit(None)
    return mapped.where(F.col("quantity").isNotNull()).select(
        F.col("file_id").cast("string").alias("batch_id"), "row_no", "component_pos",
        "order_id", "platform", F.coalesce("original_sku", "sku").alias("original_sku"), "msku",
        "quantity", F.coalesce(F.col("sale_date"), as_date(as_of)).alias("sale_date"),
        "product_type", as_timestamp(run_at).alias("processed_at"), "customer_state",
        fc.cast("string").alias("fulfillment_center"), "event_type", "disposition",
    )


def processing_log(mapped: DataFrame, export_files: DataFrame, platforms: DataFrame,
                   processing_time: float = 0.0) -> DataFrame:
    """One row per file with mapped rows: total, successful (quantity present) and failed
    records, and Success / Partial / Failed."""
    counts = mapped.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("quantity").alias("successful_records"),
    )
    ok, total = F.col("successful_records"), F.col("total_records")
    failed = total - ok
    status = F.when(failed == 0, "Success").when(ok > 0, "Partial").otherwise("Failed")
    return (
        counts.join(export_files.select("file_id", "file_path"), "file_id")
        .join(platforms.select("file_id", "platform"), "file_id", "left")
        .select(
            F.col("file_id").cast("string").alias("batch_id"),
            file_name_of(F.col("file_path")).alias("file_name"), "platform",
            total.cast("long").alias("total_records"), ok.cast("long").alias("successful_records"),
            failed.cast("long").alias("failed_records"), status.alias("status"),
            F.lit(float(processing_time)).alias("processing_time"),
        )
    )


def unique_requests(movements: DataFrame) -> DataFrame:
    """Movement requests with copies of a seq counted once."""
    return movements.dropDuplicates(["seq"])


def accepted_movements(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Requests whose msku is exactly a product's, with that product's starting stock."""
    start = products.select("msku", F.col("current_stock").alias("_start"))
    return unique_requests(movements).join(start, "msku")


def rejected_movements(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Requests for unknown (or NULL) master codes, with the reason."""
    return (
        unique_requests(movements).join(products.select("msku"), "msku", "left_anti")
        .withColumn("reason", F.lit(PRODUCT_NOT_FOUND))
    )


def post_movements(products: DataFrame, movements: DataFrame,
                   rows_per_chunk: int = 200_000) -> DataFrame:
    """Accepted requests in seq order with stock before and after each; stock may go
    negative. Balances chain per master code through every earlier accepted request."""
    acc = accepted_movements(products, movements)
    with_prior = running_total_before(acc, "msku", "seq", "quantity_change", "_prior",
                                      rows_per_chunk=rows_per_chunk,
                                      stats_from=movements.select("seq"))
    before = (F.col("_start") + F.col("_prior")).cast("long")
    return with_prior.select(
        "seq", "msku", "movement_type", "quantity_change", before.alias("stock_before"),
        (before + F.col("quantity_change")).cast("long").alias("stock_after"),
        "reference_id", "notes", F.to_date("created_at").alias("movement_date"), "created_at",
    )


def posted_products(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Products with current stock after every accepted movement."""
    return with_changes(products, unique_requests(movements))


def with_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Products with each code's quantity changes added to its current stock (a per-code
    sum, so no ordering is needed)."""
    net = changes.groupBy("msku").agg(F.sum("quantity_change").alias("_net"))
    return products.join(net, "msku", "left").withColumn(
        "current_stock", (F.col("current_stock") + F.coalesce("_net", F.lit(0))).cast("long")
    ).select(*products.columns)


def sale_movements(sales: DataFrame, products: DataFrame, export_files: DataFrame,
                   rows_per_chunk: int = 200_000) -> DataFrame:
    """One Sale movement per (batch, msku) of known products, batches in upload order
    (uploaded_at, then file id); stock chains from the product's current stock through
    earlier batches. Sales are summed per batch and code first; the chain is a chunked
    running total, so a code sold in every batch is spread over many tasks."""
    per_batch = (
        sales.groupBy("batch_id", "msku").agg(F.sum("quantity").alias("_units"))
        .join(products.select("msku", F.col("current_stock").alias("_start")), "msku")
    )
    upload_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', uploaded_at)")
    files = export_files.select(
        F.col("file_id").cast("string").alias("batch_id"), "file_id",
        upload_micros.alias("_upload"), file_name_of(F.col("file_path")).alias("_file_name"))
    j = per_batch.join(files, "batch_id").withColumn(
        "quantity_change", (-F.col("_units")).cast("long"))
    # A code has at most one row per batch, so chunks sized in files bound every
    # (code, chunk) window; the stats come from the file table, not the sales.
    chained = running_total_before(j, "msku", "_upload", "quantity_change", "_prior",
                                   rows_per_chunk=rows_per_chunk, tiebreak="file_id",
                                   stats_from=files.select("_upload"))
    before = (F.col("_start") + F.col("_prior")).cast("long")
    return chained.select(
        "batch_id", "msku", "quantity_change", before.alias("stock_before"),
        (before + F.col("quantity_change")).cast("long").alias("stock_after"),
        F.col("batch_id").alias("reference_id"),
        F.concat(F.lit("Sales from "), F.col("_file_name")).alias("notes"),
    )


POSTING_COLUMNS = ["source", "source_id", "msku", "posted_at", "movement_type", "quantity_change"]


def file_postings(sales: DataFrame, products: DataFrame, export_files: DataFrame) -> DataFrame:
    """What each order file takes from the stock of known products, posted when it was uploaded."""
    units = sales.groupBy("batch_id", "msku").agg(F.sum("quantity").alias("_units"))
    files = export_files.select(F.col("file_id").cast("string").alias("batch_id"), "file_id", "uploaded_at")
    return units.join(products.select("msku"), "msku").join(files, "batch_id").select(
        F.lit("file").alias("source"), F.col("file_id").alias("source_id"), "msku",
        F.col("uploaded_at").alias("posted_at"), F.lit("Sale").alias("movement_type"),
        (-F.col("_units")).cast("long").alias("quantity_change"))


def request_postings(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted stock change requests, posted when they were created."""
    return accepted_movements(products, movements).select(
        F.lit("request").alias("source"), F.col("seq").alias("source_id"), "msku",
        F.col("created_at").alias("posted_at"), "movement_type", "quantity_change")


def post_on_stock(postings: DataFrame, stock: DataFrame, rows_per_chunk: int = 200_000) -> DataFrame:
    """Postings with the stock before and after each, from the stock (msku, current_stock) that
    earlier ones left. They follow posted_at, then files before requests, then source_id."""
    started = postings.join(stock.select("msku", F.col("current_stock").alias("_start")), "msku").withColumn(
        "_at", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', posted_at)")).withColumn(
        "_tie", F.struct("source", "source_id"))
    chained = running_total_before(started, "msku", "_at", "quantity_change", "_prior",
                                   rows_per_chunk=rows_per_chunk, tiebreak="_tie")
    before = (F.col("_start") + F.col("_prior")).cast("long")
    return chained.select(*POSTING_COLUMNS, before.alias("stock_before"),
                          (before + F.col("quantity_change")).cast("long").alias("stock_after"))


def recent(df: DataFrame, limit: int, *order) -> DataFrame:
    """The first `limit` rows by the given order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(limit)
