"""Report parameters: trailing windows, paging, search patterns and thresholds."""

import datetime as dt

from pyspark.sql import functions as F

from stockflow.functions.calc import trailing_days
from stockflow.operators import stock_reports


def test_trailing_window_bounds(spark):
    days = [dt.date(2025, 6, 27), dt.date(2025, 6, 28), dt.date(2025, 7, 5), dt.date(2025, 7, 9)]
    df = spark.createDataFrame([(d,) for d in days], "sale_date date")
    open_end = sorted(r.sale_date for r in trailing_days(df, "2025-07-05", 7).collect())
    closed = sorted(r.sale_date for r in trailing_days(df, "2025-07-05", 7, bounded=True).collect())
    assert open_end == days[1:]
    assert closed == days[1:3]
    assert trailing_days(df, "2025-07-05", None).count() == 4


def products(spark):
    rows = [("M1", "Blue Cover", 5, 8), ("M2", None, -3, 0), ("M3", "cable_1", 120, 10),
            ("m4", "Desk 100%", 10, 5), ("M5", "Alpha", 0, 2)]
    return spark.createDataFrame(
        rows, "msku string, product_name string, current_stock bigint, buffer_stock bigint"
    ).withColumns({"selling_price": F.lit(9.5), "category": F.lit("General")})


def test_search_wildcards_and_case(spark):
    p = products(spark)

    def found(term):
        return [r.msku for r in stock_reports.search_products(p, term).collect()]

    assert found("COVER") == ["M1"]
    assert found("cable_") == ["M3"]
    assert found("100%") == ["m4"]
    assert found("m_") == ["M1", "M2", "M3", "M5", "m4"]


def test_paging_and_thresholds(spark):
    p = products(spark)
    assert [r.msku for r in stock_reports.list_products(p, limit=2, offset=1).collect()] == [
        "M5", "M1"]
    assert [r.msku for r in stock_reports.list_products(p).collect()][0] == "M2"
    assert sorted(r.msku for r in stock_reports.low_stock(p, threshold=5).collect()) == [
        "M2", "M5"]
    assert [r.msku for r in stock_reports.top_stocked(p, limit=1).collect()] == ["M3"]


def test_inventory_page_past_the_end(spark):
    rows = spark.createDataFrame(
        [(i, f"M{i}", "n", 1.0, 1.0) for i in range(3, 8)],
        "row_no bigint, msku string, product_name string, opening_stock double, "
        "current_stock double")
    first = stock_reports.inventory_page(rows, page=1, page_size=2).collect()
    assert [(r.row_no, r.total_count) for r in first] == [(3, 5), (4, 5)]
    assert [r.row_no for r in stock_reports.inventory_page(rows, 3, 2).collect()] == [7]
    assert stock_reports.inventory_page(rows, 4, 2).count() == 0
