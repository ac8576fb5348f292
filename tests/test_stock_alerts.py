"""Alerts of the request stream equal a plain run through all requests in sequence."""

import datetime as dt
import random

import pytest

from stockflow.sources import store
from stockflow.streaming import stock_alerts

PRODUCTS = [("A", "Pot", 10, 5), ("B", None, 2, 4), ("C", "Pan", 0, 0), ("idle", "Lid", 1, 0)]


def expected(requests):
    """(seq, stock after) of each request that takes its product below the buffer."""
    stock, buffer = ({p[0]: p[i] for p in PRODUCTS} for i in (2, 3))
    out = []
    for seq, msku, change in sorted(set(requests), key=lambda r: r[0]):
        if msku in stock:
            before = stock[msku]
            stock[msku] += change
            if before >= buffer[msku] > stock[msku]:
                out.append((seq, stock[msku]))
    return out


@pytest.fixture()
def stream(spark, scratch, monkeypatch):
    monkeypatch.setattr(stock_alerts, "RANGE", 20)
    products = spark.createDataFrame(PRODUCTS, "msku string, product_name string, current_stock long, buffer_stock long")

    def arrive(requests, drop):
        at = dt.datetime(2025, 1, 1)
        rows = [(seq, msku, "Sale", change, None, None, at) for seq, msku, change in requests]
        spark.createDataFrame(rows, stock_alerts.REQUEST_SCHEMA).coalesce(2).write.parquet(f"{scratch}/landing/{drop}")
        stock_alerts.start_stock_alerts(spark, f"{scratch}/landing/*", products, f"{scratch}/out", files_per_batch=1).awaitTermination()

    def alerts():
        return sorted((r.seq, r.stock_after) for r in stock_alerts.current_alerts(spark, f"{scratch}/out").collect())

    return arrive, alerts


def test_any_order_of_arrival_gives_the_alerts_of_the_sequence(stream):
    arrive, alerts = stream
    assert alerts() == []
    rng = random.Random(7)
    requests = [(seq, rng.choice(["A", "A", "A", "B", "C", "gone", None]), rng.randint(-6, 6)) for seq in range(90)]
    shuffled = requests[:]
    rng.shuffle(shuffled)
    drops = [shuffled[:40], shuffled[40:60] + shuffled[:10], shuffled[:5], shuffled[60:]]
    seen = []
    for number, drop in enumerate(drops):
        arrive(drop, f"drop{number}")
        seen += drop
        assert alerts() == expected(seen)
    assert len(alerts()) > 5


def test_a_stop_before_the_commit_neither_loses_nor_repeats_alerts(stream, monkeypatch):
    arrive, alerts = stream
    early, late = [(1, "A", -6), (4, "A", 9), (5, "A", -9)], [(2, "A", 20), (30, "A", -30)]
    arrive(early, "drop0")
    with monkeypatch.context() as patch:
        patch.setattr(store, "commit_table", lambda *args: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(Exception, match="InterruptedError"):
            arrive(late, "drop1")
    assert alerts() == expected(early)
    arrive([(3, "B", 2)], "drop2")
    assert alerts() == expected(early + late + [(3, "B", 2)])
