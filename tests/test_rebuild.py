"""A database built from files alone. Orders and stock are made up for the test."""

import os

import pytest

from stockflow.plans import rebuild
from stockflow.sources import store
from stockflow.sources.order_folder import read_order_folder

MEESHO = '"Reason for Credit Entry","Sub Order No","Order Date","SKU","Quantity"'
FLIPKART = "Ordered On,Order Item ID,ORDER STATE,SKU,Quantity"
AMAZON = '"Date","FNSKU","MSKU","Event Type","Quantity","Disposition"'
FILES = {
    "a/week 1.csv": [MEESHO, '"DELIVERED","1","2025-01-02","one","2"', '"DELIVERED","2","2025-01-02","both","1"', "", '"X","3",,"nan","4"'],
    "b/c/week 1.csv": [FLIPKART, '"2-Jan-25",7,,one,3', '"2-Jan-25",8,"say ""hi"", twice",unknown,3'],
    "amazon+1.csv": [AMAZON, '"2025-01-02","one","m","Shipments","1","SELLABLE"', '"2025-01-02","one","m","Receipts","9","SELLABLE"'],
    "foreign.csv": ["name,amount", "one,5"],
    "header only.csv": [MEESHO],
    "Mapped_old.csv": [MEESHO, '"DELIVERED","1","2025-01-02","one","50"'],
    "notes.txt": [MEESHO, '"DELIVERED","1","2025-01-02","one","50"'],
}


def write(folder, files):
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")


@pytest.fixture()
def sheets(spark, monkeypatch):
    tables = {
        "inventory_sheet": spark.createDataFrame(
            [(3, "Red", "M1", "10", "1", "1", "2"), (4, "Blue", "M2", "3", "1", "1", "2"), (5, "Green", "M3", "7", "1", "1", "2")],
            "row_no long, product_name string, msku string, opening_stock string, buffer_stock string, unit_cost string, selling_price string"),
        "sku_sheet": spark.createDataFrame([(2, "one", "M1")], "row_no long, sku string, msku string"),
        "combo_sheet": spark.createDataFrame(
            [(2, "both", "M1", "M2", *[None] * 12)], "row_no long, combo string, " + ", ".join(f"sku{i} string" for i in range(1, 15)))}
    monkeypatch.setattr(rebuild, "read_workbook_sheets", lambda spark, folder: spark.range(1))
    monkeypatch.setattr(rebuild, "sheet_table", lambda rows, name: tables[name])


def test_lines_of_a_folder_by_their_own_headers(spark, scratch):
    write(scratch, FILES)
    store.output_root(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60b")  # several splits for each file
    try:
        files, lines = read_order_folder(spark, scratch)
        paths = {r.file_id: r.file_path for r in files.collect()}
        got = {(paths[r.file_id], r.row_no): (r.sku, r.fnsku, r.quantity, r.order_state) for r in lines.where("quantity IS NOT NULL").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(paths.values()) == ["a/week 1.csv", "amazon+1.csv", "b/c/week 1.csv", "foreign.csv", "header only.csv"]
    assert got == {
        ("a/week 1.csv", 2): ("one", None, "2", None), ("a/week 1.csv", 3): ("both", None, "1", None),
        ("a/week 1.csv", 5): (None, None, "4", None), ("b/c/week 1.csv", 2): ("one", None, "3", None),
        ("b/c/week 1.csv", 3): ("unknown", None, "3", 'say "hi", twice'),
        ("amazon+1.csv", 2): (None, "one", "1", None), ("amazon+1.csv", 3): (None, "one", "9", None)}


def test_lines_of_a_folder_get_their_number_without_a_shuffle(spark, scratch):
    write(scratch, FILES)
    store.output_root(spark)
    _, lines = read_order_folder(spark, scratch)
    assert "Exchange hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()


def test_rebuild_follows_new_changed_and_removed_files(spark, scratch, sheets):
    def run(out="out"):
        return {r.msku: (r.opening_stock, r.quantity_sold, r.current_stock)
                for r in rebuild.run_rebuild(spark, "", f"{scratch}/orders", f"{scratch}/{out}").collect()}

    write(f"{scratch}/orders", {name: FILES[name] for name in ("a/week 1.csv", "foreign.csv")})
    assert run() == {"M1": (10, 3, 7), "M2": (3, 1, 2), "M3": (7, 0, 7)}
    write(f"{scratch}/orders", FILES)
    assert run() == run() == run("anew") == {"M1": (10, 7, 3), "M2": (3, 1, 2), "M3": (7, 0, 7)}
    write(f"{scratch}/orders", {"a/week 1.csv": [MEESHO, '"DELIVERED","1","2025-01-02","one","20"']})
    assert run() == {"M1": (10, 24, -14), "M2": (3, 0, 3), "M3": (7, 0, 7)}
    os.rename(f"{scratch}/orders/a/week 1.csv", f"{scratch}/elsewhere.csv")
    assert run() == {"M1": (10, 4, 6), "M2": (3, 0, 3), "M3": (7, 0, 7)}
    rejected = store.read_current(spark, f"{scratch}/out", "rejected_files").collect()
    assert [tuple(r) for r in rejected] == [("foreign.csv", "No SKU column found for platform Unknown")]
