"""The order stream gives the batch totals, across restarts, parts of files and late entries."""

from pyspark.sql import functions as F

from stockflow.plans import orders
from stockflow.plans.workspace import Workspace
from stockflow.streaming.order_stream import current_totals, start_order_stream


def test_stream_counts_each_file_once_and_loses_no_lines(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    ws = Workspace(spark, folder)
    raw = ws.raw_lines
    ids = sorted(r.file_id for r in raw.select("file_id").distinct().collect())
    half = ids[: len(ids) // 2]
    landing, out, catalogue = (f"{scratch}/{x}" for x in ("landing", "out", "catalogue"))

    def arrive(lines, drop):
        lines.write.parquet(f"{landing}/{drop}")
        start_order_stream(spark, f"{landing}/*", catalogue, ws.table("sku_sheet"),
                           ws.table("combo_sheet"), out, files_per_batch=1).awaitTermination()

    # A third of the files are catalogued only after their lines came; all files come in parts.
    late = F.col("file_id") % 3 == 0
    ws.export_files.where(~late).write.parquet(catalogue)
    arrive(raw.where(F.col("file_id").isin(half)).repartition(3, "row_no"), "drop1")
    ws.export_files.where(late).write.mode("append").parquet(catalogue)
    arrive(raw.where(~F.col("file_id").isin(half)).repartition(2, "row_no"), "drop2")
    got = {r.msku: (r.quantity_sold, r.files_seen) for r in current_totals(spark, out).collect()}
    deltas = orders.inventory_deltas(spark, folder)
    want = {r.msku: (r.q, r.n) for r in deltas.groupBy("msku").agg(
        F.sum("quantity_sold").alias("q"), F.count("*").alias("n")).collect()}
    assert got == want
