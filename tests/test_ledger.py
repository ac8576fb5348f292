"""Movement posting, running totals, batch ingest replays and the master-data load."""

import random

import pytest
from pyspark.sql import functions as F

from stockflow.operators import ledger
from stockflow.operators.windows import running_total_before
from stockflow.plans import master as master_jobs
from stockflow.sources import store


def test_running_total_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 400):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        rows.append((seq * 3, key, rnd.randint(-5, 5)))
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint")
    got = {r.seq: r.prior for r in running_total_before(df, "k", "seq", "v", "prior",
                                                         rows_per_chunk=17).collect()}
    want, acc = {}, {}
    for seq, k, v in rows:
        want[seq] = acc.get(k, 0)
        acc[k] = acc.get(k, 0) + v
    assert got == want


def test_post_movements_chain_and_rejects(spark):
    products = spark.createDataFrame(
        [("A", 10), ("B", 0)], "msku string, current_stock bigint")
    moves = spark.createDataFrame(
        [(3, "A", "Sale", -4, "r", "n", "2025-01-03 00:00:00"),
         (1, "A", "Restock", 5, "r", "n", "2025-01-05 00:00:00"),
         (1, "A", "Restock", 5, "r", "n", "2025-01-05 00:00:00"),
         (2, "B", "Sale", -2, "r", "n", "2025-01-01 00:00:00"),
         (4, "a", "Sale", -1, "r", "n", "2025-01-01 00:00:00"),
         (5, None, "Sale", -1, "r", "n", "2025-01-01 00:00:00")],
        "seq bigint, msku string, movement_type string, quantity_change bigint, "
        "reference_id string, notes string, created_at string",
    ).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    posted = {r.seq: (r.stock_before, r.stock_after)
              for r in ledger.post_movements(products, moves).collect()}
    assert posted == {1: (10, 15), 3: (15, 11), 2: (0, -2)}
    assert ledger.rejected_movements(products, moves).count() == 2
    after = dict(ledger.posted_products(products, moves).select("msku", "current_stock").collect())
    assert after == {"A": 11, "B": -2}


def test_master_load_twice_changes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    first = dict(master_jobs.run_master_load(spark, folder, scratch).collect())
    products = sorted(map(tuple, store.read_current(spark, scratch, "products").collect()))
    second = dict(master_jobs.run_master_load(spark, folder, scratch).collect())
    assert first == second
    assert products == sorted(map(tuple, store.read_current(spark, scratch, "products").collect()))
    assert first["products"] == master_jobs.upsert_products(spark, folder).count()
    assert first["combo_components"] == master_jobs.resolve_combo_components(spark, folder).count()


def test_sale_chain_matches_upload_order(spark, data_dir):
    from stockflow.plans.workspace import Workspace
    ws = Workspace(spark, f"{data_dir}/odd")
    moves = ledger.sale_movements(ws.sales_records, ws.products, ws.export_files,
                                  rows_per_chunk=50).collect()
    start = dict(ws.products.select("msku", "current_stock").collect())
    order = {str(r.file_id): (r.uploaded_at, r.file_id) for r in ws.export_files.collect()}
    by_code = {}
    for m in moves:
        by_code.setdefault(m.msku, []).append(m)
    for code, ms in by_code.items():
        stock = start[code]
        for m in sorted(ms, key=lambda m: order[m.batch_id]):
            assert m.stock_before == stock
            stock += m.quantity_change
            assert m.stock_after == stock
