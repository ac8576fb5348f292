"""The common ledger of order files and stock requests: any cut into runs gives the same rows."""

import datetime as dt

import pytest

from stockflow.operators import ledger
from stockflow.plans import planning, stock_ledger
from stockflow.plans.workspace import Workspace
from stockflow.sources import store

DAY = dt.timedelta(1)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_postings_chain_over_files_and_requests(spark):
    at = dt.datetime(2025, 1, 2, 10)
    postings = spark.createDataFrame(
        [("request", 1, "A", at, "Restock", 5), ("file", 9, "A", at, "Sale", -4), ("file", 10, "A", at, "Sale", -1),
         ("request", 2, "A", at - DAY, "Sale", -20), ("request", 3, "B", at, "Sale", -1), ("file", 9, "gone", at, "Sale", -1)],
        "source string, source_id long, msku string, posted_at timestamp_ntz, movement_type string, quantity_change long")
    stock = spark.createDataFrame([("A", 10), ("B", 0)], "msku string, current_stock long")
    got = {(r.source, r.source_id): (r.stock_before, r.stock_after) for r in ledger.post_on_stock(postings, stock, 2).collect()}
    assert got == {("request", 2): (10, -10), ("file", 9): (-10, -14), ("file", 10): (-14, -15), ("request", 1): (-15, -10),
                   ("request", 3): (0, -1)}


def test_runs_give_the_same_ledger_as_one_posting(spark, data_dir, scratch, monkeypatch):
    ws = Workspace(spark, f"{data_dir}/odd")
    last = stock_ledger.last_arrival(ws)
    assert stock_ledger.post_through(ws, f"{scratch}/one", last)
    whole = {name: rows(x) for name, x in stock_ledger.read_stock_ledger(spark, f"{scratch}/one").items() if name != "runs"}

    root = f"{scratch}/parts"
    assert stock_ledger.post_through(ws, root, last - 60 * DAY)
    before = rows(stock_ledger.read_stock_ledger(spark, root)[stock_ledger.MOVEMENTS])
    with monkeypatch.context() as patch:
        patch.setattr(store, "commit_versions", lambda *args: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            stock_ledger.post_through(ws, root, last)
    assert rows(stock_ledger.read_stock_ledger(spark, root)[stock_ledger.MOVEMENTS]) == before
    assert stock_ledger.post_through(ws, root, last - 3 * DAY)
    assert stock_ledger.post_through(ws, root, last)
    assert not stock_ledger.post_through(ws, root, last - DAY)
    tables = stock_ledger.read_stock_ledger(spark, root)
    assert {name: rows(x) for name, x in tables.items() if name != "runs"} == whole

    position = {r.msku: r.current_stock for r in planning.stock_position(spark, f"{data_dir}/odd").collect()}
    assert {r.msku: r.current_stock for r in tables["products"].collect()} == position
    movements = tables[stock_ledger.MOVEMENTS].orderBy("msku", "posted_at", "source", "source_id").collect()
    start = {r.msku: r.current_stock for r in ws.products.collect()}
    for row in movements:
        assert row.stock_before == start[row.msku] and row.stock_after == row.stock_before + row.quantity_change
        start[row.msku] = row.stock_after
    assert len(movements) > len(before) > 0
