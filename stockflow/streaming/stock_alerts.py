"""Watch stock requests as they arrive and alert when a product falls below its buffer.

An alert belongs to the request that takes a product's stock from at or above its buffer to below it.
Balances follow the requests' sequence numbers, whatever the order of arrival. Between batches the
stream keeps each product's stock and the requests, in ranges of sequence numbers. A batch reads only
the ranges from its earliest new request on: the stock before that request is the kept stock less all
later changes. A late request can thus raise alerts after it and withdraw others, and both are written.

Restarts are exact: a replayed batch overwrites what it wrote and reads only the batches before it.
Its results count once its stock is committed. Repeated requests count once, however late they come;
requests for unknown products are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators import ledger
from stockflow.sources import store

REQUEST_SCHEMA = ("seq bigint, msku string, movement_type string, quantity_change bigint, "
                  "reference_id string, notes string, created_at timestamp_ntz")
ALERT_COLUMNS = ["seq", "msku", "product_name", "stock_after", "buffer_stock", "created_at"]
#: Sequence numbers in one stored range.
RANGE = 1_000_000


def below_buffer_alerts(posted: DataFrame, products: DataFrame) -> DataFrame:
    """Posted requests that take their product from at or above its buffer to below it."""
    limits = products.select("msku", "product_name", "buffer_stock")
    crossing = (F.col("stock_before") >= F.col("buffer_stock")) & (F.col("stock_after") < F.col("buffer_stock"))
    return posted.join(limits, "msku").where(crossing).select(*ALERT_COLUMNS)


def _latest(changes: DataFrame) -> DataFrame:
    """Alerts that stand after all changes to them."""
    last = changes.groupBy("seq").agg(F.max_by(F.struct(*ALERT_COLUMNS[1:], "raised"), "batch").alias("_last"))
    return last.where("_last.raised").select("seq", *[f"_last.{c}" for c in ALERT_COLUMNS[1:]])


def _write_ranges(rows: DataFrame, path: str) -> None:
    (rows.withColumn("range", F.expr(f"seq div {RANGE}")).write.mode("overwrite")
     .partitionBy("range").parquet(path))


def _before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    rows = store.read_or_none(spark, path)
    return None if rows is None else rows.where(F.col("batch") < batch_id)


def post_batch(spark: SparkSession, requests: DataFrame, products: DataFrame, root: str, batch_id: int) -> None:
    """Post one batch of requests on the kept stock and write the alerts that it changes."""
    version = f"{batch_id:015d}"
    kept = store.read_version_before(spark, root, "stock", version)
    stock = products.select("msku", "current_stock") if kept is None else kept
    fresh = ledger.unique_requests(requests).join(products.select("msku"), "msku", "left_semi")
    earlier = _before(spark, f"{root}/requests", batch_id)
    if earlier is not None:
        # One number for each stored folder that the batch touches.
        touched = [r[0] for r in fresh.select(F.expr(f"seq div {RANGE}")).distinct().collect()]
        fresh = fresh.join(earlier.where(F.col("range").isin(touched)).select("seq"), "seq", "left_anti")
    path = f"{root}/requests/batch={version}"
    _write_ranges(fresh.select("seq", "msku", "quantity_change", "created_at", "movement_type", "reference_id", "notes"), path)
    fresh = store.read_or_none(spark, path)
    if fresh is None:
        return
    lowest = fresh.agg(F.min("range")).first()[0]
    first = fresh.groupBy("msku").agg(F.min("seq").alias("_first"))
    posted_on, rows = stock, fresh.drop("range")
    if earlier is not None:
        later = (earlier.where(F.col("range") >= lowest).join(first, "msku").where("seq > _first")
                 .select(rows.columns))
        posted_on = ledger.with_changes(stock, later.withColumn("quantity_change", -F.col("quantity_change")))
        rows = rows.unionByName(later)
    alerts = below_buffer_alerts(ledger.post_movements(posted_on, rows), products)
    changes = alerts.withColumn("raised", F.lit(True))
    before = _before(spark, f"{root}/alerts", batch_id)
    if before is not None:
        alerts = alerts.checkpoint()
        standing = _latest(before.where(F.col("range") >= lowest)).join(first, "msku").where("seq >= _first").drop("_first")
        changes = (alerts.join(standing, ["seq", "stock_after"], "left_anti").withColumn("raised", F.lit(True))
                   .unionByName(standing.join(alerts, "seq", "left_anti").withColumn("raised", F.lit(False))))
    _write_ranges(changes, f"{root}/alerts/batch={version}")
    store.commit_table(ledger.with_changes(stock, fresh), root, "stock", version)


def start_stock_alerts(spark: SparkSession, landing: str, products: DataFrame, root: str,
                       available_now: bool = True, files_per_batch: int = 20) -> StreamingQuery:
    """Start the stream over Parquet files of requests in `landing`; state and alerts live under root."""
    store.output_root(spark)
    requests = (spark.readStream.schema(REQUEST_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = (requests.writeStream.option("checkpointLocation", f"{root}/checkpoint")
              .foreachBatch(lambda batch, batch_id: post_batch(spark, batch, products, root, batch_id)))
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts that stand after the last committed batch."""
    log = store.committed(spark, root)
    changes = None if log is None else store.read_or_none(spark, f"{root}/alerts")
    if changes is None:
        return spark.createDataFrame([], "seq bigint, msku string, product_name string, stock_after bigint, "
                                         "buffer_stock bigint, created_at timestamp_ntz")
    last = log.where("table_name = 'stock'").first()["version"]
    return _latest(changes.where(F.col("batch") <= int(last)))
