"""Process export files as they land, keeping running units sold per master code.

Raw order lines (file_id, row_no and the layout text columns, as read_order_csv returns
them) arrive as files in a landing folder; the lines of an export file may come in parts.
Each micro-batch maps its lines against the fixed master sheets, writes its per-file
deltas into a folder keyed by the batch id, and commits new running totals: the totals
committed before this batch plus this batch's units and the files that are new to a code.
Lines are mapped once; of earlier batches, only the codes and files of their deltas are read.

Restarts are exact: the stream's checkpoint records which files each batch took, and a
replayed batch id overwrites its own deltas and rebuilds its totals from the version
before it, so no file is lost or counted twice. There is no event-time cutoff: lines with
old order dates count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.operators import mapping, stock
from stockflow.sources import store
from stockflow.sources.layouts import ORDER_TEXT_COLUMNS

RAW_LINE_SCHEMA = "file_id bigint, row_no bigint, " + ", ".join(
    f"{c} string" for c in ORDER_TEXT_COLUMNS)


def file_deltas(lines: DataFrame, platforms: DataFrame, combo_map: DataFrame,
                sku_map: DataFrame) -> DataFrame:
    """Units per (file, msku) of a set of raw lines, mapped as the upload job maps them."""
    normalized = mapping.normalize_order_lines(lines, platforms)
    shipments = mapping.filter_amazon_shipments(mapping.filter_valid_lines(normalized))
    return stock.inventory_deltas(mapping.map_orders(shipments, combo_map, sku_map))


def running_totals(deltas: DataFrame) -> DataFrame:
    """Units sold and contributing files per master code, over every delta so far."""
    return deltas.groupBy("msku").agg(
        F.sum("quantity_sold").cast("long").alias("quantity_sold"),
        F.count_distinct("file_id").alias("files_seen"))


def add_totals(before: DataFrame | None, added: DataFrame) -> DataFrame:
    """Running totals plus one batch's totals, which count only files not seen before."""
    if before is None:
        return added
    j = before.alias("a").join(added.alias("b"), "msku", "full")
    return j.select(
        "msku",
        (F.coalesce("a.quantity_sold", F.lit(0)) + F.coalesce("b.quantity_sold", F.lit(0)))
        .cast("long").alias("quantity_sold"),
        (F.coalesce("a.files_seen", F.lit(0)) + F.coalesce("b.files_seen", F.lit(0)))
        .cast("long").alias("files_seen"),
    )


def first_seen(deltas: DataFrame, earlier: DataFrame) -> DataFrame:
    """Deltas whose file_id is null where an earlier batch has the same code and file, so
    that a file whose lines arrive in parts counts once."""
    known = earlier.select("msku", "file_id", F.lit(True).alias("_known")).distinct()
    return deltas.join(known, ["msku", "file_id"], "left").withColumn(
        "file_id", F.when(F.col("_known").isNull(), F.col("file_id"))).drop("_known")


def start_order_stream(spark: SparkSession, landing: str, catalogue: str,
                       sku_sheet: DataFrame, combo_sheet: DataFrame, out_root: str,
                       available_now: bool = True, files_per_batch: int = 20) -> StreamingQuery:
    """Start the stream over `landing`; state and outputs live under out_root.

    `catalogue` is the path of the export files table. It is read anew for each batch, and
    lines of files that it lacks wait for the next batch."""
    combo_map = mapping.build_combo_map(combo_sheet)
    sku_map = mapping.map_sku_to_msku(sku_sheet)
    deltas_path = f"{out_root}/file_deltas"

    def process(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:015d}"
        platforms = mapping.detect_platform(spark.read.parquet(catalogue))
        waiting = store.read_version_before(spark, out_root, "waiting_lines", version)
        lines = batch if waiting is None else batch.unionByName(waiting)
        store.commit_table(lines.join(platforms.select("file_id"), "file_id", "left_anti"),
                           out_root, "waiting_lines", version)
        deltas = file_deltas(lines, platforms, combo_map, sku_map)
        path = f"{deltas_path}/batch={version}"
        deltas.write.mode("overwrite").parquet(path)
        earlier = spark.read.parquet(deltas_path).where(F.col("batch") < batch_id)
        added = running_totals(first_seen(spark.read.parquet(path), earlier))
        before = store.read_version_before(spark, out_root, "totals", version)
        store.commit_table(add_totals(before, added), out_root, "totals", version)

    lines = (spark.readStream.schema(RAW_LINE_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = (lines.writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{out_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def current_totals(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The latest committed running totals."""
    return store.read_current(spark, out_root, "totals")
