"""Planning jobs on small made-up tables with results worked out by hand."""

import datetime as dt

from stockflow.operators import forecast, planning
from stockflow.plans import orders
from stockflow.plans import planning as jobs

DAY = dt.date(2025, 7, 5)


def position(spark, *rows):
    return spark.createDataFrame(
        list(rows), "msku string, product_name string, opening_stock long, current_stock long, buffer_stock long")


def test_stock_counts_sales_and_each_request_once(spark):
    products = position(spark, ("A", "a", 10, 10, 5), ("B", "b", 3, 3, 5))
    sales = spark.createDataFrame([("A", 4), ("A", None), ("X", 9)], "msku string, quantity long")
    requests = spark.createDataFrame([(1, "A", -8), (1, "A", -8), (2, "a", 5), (3, None, 5)],
                                     "seq long, msku string, quantity_change long")
    got = {r.msku: (r.units_sold, r.requested_change, r.current_stock)
           for r in planning.stock_position(products, sales, requests).collect()}
    assert got == {"A": (4, -8, -2), "B": (0, 0, 3)}


def test_restock_by_recent_sales(spark):
    stock = position(spark, ("A", "a", 0, 20, 5), ("B", "b", 0, 4, 5), ("C", "c", 0, 90, 5), ("D", "d", 0, -1, 0)).drop(
        "opening_stock").selectExpr("*", "0L AS units_sold")
    sales = spark.createDataFrame(
        [("A", 30, DAY), ("A", 10, dt.date(2025, 6, 5)), ("A", 99, dt.date(2025, 6, 4)), ("A", 99, dt.date(2025, 7, 6)),
         ("C", 1, DAY), ("D", 2, DAY)], "msku string, quantity long, sale_date date")
    got = [(r.msku, r.units_sold, r.days_of_cover, r.order_quantity)
           for r in planning.restock_plan(stock, sales, DAY, 30).collect()]
    assert got == [("D", 2, 0.0, 3), ("A", 40, 15.0, 25), ("B", 0, None, 1)]


def test_sets_of_a_bundle(spark):
    bundles = spark.createDataFrame([("pack", ["A", "A", "B"]), ("tie", ["C", "B"]), ("lost", ["A", "gone"])],
                                    "combo_sku string, components array<string>")
    stock = position(spark, ("A", "a", 0, 5, 0), ("B", "b", 0, 3, 0), ("C", "c", 0, 3, 0))
    got = {tuple(r) for r in planning.bundle_availability(bundles, stock).collect()}
    assert got == {("pack", 2, "A"), ("tie", 3, "B"), ("lost", 0, "gone")}


def test_codes_without_master_code(spark):
    mapped = spark.createDataFrame(
        [(1, "ab ", "Unknown", "Mapping Not Found", 2), (2, "ab ", "Unknown", "Mapping Not Found", None),
         (1, "e", "Single", "", 7), (1, "f", "Single", "M", 7), (1, "g", "Combo_Component", None, 7)],
        "file_id long, sku string, product_type string, msku string, quantity long")
    known = planning.known_codes(
        spark.createDataFrame([("AB", "M"), ("Ab", None)], "sku string, msku string"),
        spark.createDataFrame([(" aB",)], "combo_sku string"), spark.createDataFrame([("AB",), (None,)], "msku string"))
    got = [tuple(r) for r in planning.unmapped_codes(mapped, known).collect()]
    assert got == [("e", "blank", 1, 7, 1, []), ("ab ", "unknown", 2, 2, 2, [" aB", "AB"])]


def test_returns_by_marketplace(spark):
    mapped = spark.createDataFrame(
        [("Amazon", "A", None, "Shipments", 4), ("Amazon", "A", None, "CustomerReturns", 5), ("Amazon", "A", None, "Receipts", 9),
         ("Amazon", "B", None, "CustomerReturns", 1), ("Meesho", "A", "RTO_Complete", None, 1), ("Meesho", "A", None, None, 3),
         ("Meesho", "A", "Cancelled", None, 9), ("Meesho", "", "Delivered", None, 9)],
        "platform string, msku string, order_state string, event_type string, quantity long").selectExpr(
            "*", "'Single' AS product_type")
    got = {tuple(r) for r in planning.return_rates(mapped).collect()}
    assert got == {("Amazon", "A", 4, 5, 125.0), ("Amazon", "B", 0, 1, None), ("Meesho", "A", 4, 1, 25.0)}


def test_missed_sales_reach_the_codes_they_stand_for(spark):
    mapped = spark.createDataFrame(
        [("ab ", "Unknown", "Mapping Not Found", 2), ("ab ", "Unknown", "Mapping Not Found", None), ("PACK", "Unknown", "x", 3),
         ("e", "Single", "", 7), ("many", "Unknown", "x", 7), ("f", "Single", "M", 9), ("stock", "Unknown", "x", 4)],
        "sku string, product_type string, msku string, quantity long")
    unmapped = spark.createDataFrame([("ab ", ["AB"]), ("PACK", ["pack"]), ("e", []), ("many", ["a", "b"]), ("stock", ["Stock"])],
                                     "sku string, suggestions array<string>")
    targets = spark.createDataFrame([("AB", None, "M"), ("pack", ["N", "N", "M", ""], "unused")],
                                    "sku string, components array<string>, single_msku string")
    booked = spark.createDataFrame([("M", 9)], "msku string, quantity_sold long")
    got = planning.missed_sales(mapped, planning.repaired_codes(unmapped), targets, booked).collect()
    assert {tuple(r) for r in got} == {("M", 9, 5), ("N", 0, 6), ("Stock", 0, 4)}


def test_profit_of_listings(spark):
    priced = spark.createDataFrame(
        [("Meesho", "pack", 2, " 10.5 "), ("Meesho", "pack", 1, "9"), ("Meesho", "pack", None, "9"), ("Meesho", "pack", 1, "NA"),
         ("Flipkart", "one", 1, "0"), ("Flipkart", "lost", 1, "5")], "platform string, sku string, quantity long, price string")
    targets = spark.createDataFrame([("pack", ["A", "A", "B"], None), ("one", None, "A")],
                                    "sku string, components array<string>, single_msku string")
    products = spark.createDataFrame([("A", 4.0), ("B", 3.0)], "msku string, unit_cost double")
    got = [tuple(r) for r in planning.listing_profit(priced, targets, products).collect()]
    assert got == [("Flipkart", "one", 1, 0.0, 4.0, -4.0, None), ("Meesho", "pack", 3, 30.0, 11.0, -3.0, -10.0),
                   ("Flipkart", "lost", 1, 5.0, None, None, None)]


def test_turnover_over_all_dates(spark):
    at = lambda day, hour=1: dt.datetime(2025, 7, day, hour)
    movements = spark.createDataFrame(
        [("A", at(1), "Sale", -2, 8, 1), ("A", at(3), " sale ", -8, 0, 2), ("A", at(3, 2), "Restock", 4, 4, 3), ("A", at(5), "Sale", -4, 0, 4),
         ("A", at(6), "Sale", -9, -9, 5), ("gone", at(3), "Sale", -1, 0, 6), ("B", at(1), "Sale", -9, -9, 7)],
        "msku string, posted_at timestamp_ntz, movement_type string, quantity_change long, stock_after long, source_id long").selectExpr(
            "*", "'file' AS source")
    products = spark.createDataFrame([("A", "a", 10), ("B", "b", 0), ("C", "c", 7)], "msku string, product_name string, opening_stock long")
    got = {tuple(r) for r in planning.turnover(movements, products, dt.date(2025, 7, 5), 4).collect()}
    # Product A holds 8, 4, 4 and 0 on the four dates.
    assert got == {("A", "a", 12, 4.0, 3.0, 1), ("B", "b", 0, 0.0, None, 4), ("C", "c", 0, 7.0, 0.0, 0)}


def test_forecast_uses_past_sales_only(spark):
    products = spark.createDataFrame([("A",), ("B",)], "msku string")
    sales = [("A", DAY - dt.timedelta(days), 10 + days // 7 % 2 * 10) for days in range(0, 35, 7)] + [("A", None, 99), ("X", DAY, 9)]
    frame = lambda rows: spark.createDataFrame(rows, "msku string, sale_date date, quantity long")
    units = forecast.period_units(products, frame(sales), DAY, 7)
    assert {r.msku: r.units for r in units.collect()} == {"A": [10, 20, 10, 20, 10], "B": [0] * 5}
    level = forecast.levels(units)
    assert level == [10, 20, 10, 20, 10]
    # One product follows the level, so the average changes nothing.
    assert {r.units_off for r in forecast.tried_mixes(units, level).collect()} == {10.0}
    two = spark.createDataFrame([("A", [10, 20, 10, 10, 10]), ("B", [10, 0, 10, 10, 10])], "msku string, units array<long>")
    tried = {r.mix: r.units_off for r in forecast.tried_mixes(two, forecast.levels(two)).collect()}
    assert tried[0.0] == 20 and tried[1.0] == 5 == min(tried.values())
    assert {tuple(r) for r in forecast.forecast(two, 1.0, forecast.levels(two)).collect()} == {("A", 10, 12.5), ("B", 10, 7.5)}
    later = frame(sales + [("A", DAY + dt.timedelta(1), 500)])
    assert forecast.period_units(products, later, DAY, 7).collect() == units.collect()


def test_the_first_upload_counts(spark):
    at = [dt.datetime(2025, 1, day) for day in range(1, 7)]
    files = spark.createDataFrame([(1, "h", at[1]), (2, "h", at[0]), (3, "other", at[2]), (4, "h", at[3]), (5, "h", at[4])],
                                  "file_id long, header string, uploaded_at timestamp")
    lines = spark.createDataFrame(
        [(1, 2, "x", None), (2, 2, "x", None), (2, 2, "x", None), (3, 2, "x", None), (4, 2, None, "x")],
        "file_id long, row_no long, sku string, msku string")
    assert {r.file_id for r in planning.first_uploads(files, lines).collect()} == {2, 3, 4, 5}


def test_without_reuploads_all_files_count(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    once, all_files = (dict(job(spark, folder).collect()) for job in (jobs.reupload_free_deltas, orders.merge_deltas))
    assert once.keys() == all_files.keys() and all(once[k] <= all_files[k] for k in once)
