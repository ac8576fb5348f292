"""A hand-computed batch: mapping order, bundles, packs, blanks and stock deduction."""

import pytest

from stockflow.operators import mapping, stock

MESH_HEADER = '"Sub Order No","SKU","Quantity"'


@pytest.fixture()
def case(spark):
    sku_sheet = spark.createDataFrame(
        [(1, "a", "M1"), (2, "a", "M9"), (3, "b", "M2"), (4, "kit", "M9"), (5, "blank", None),
         (6, "ghost", "M7"), (7, "007", "M2")], "row_no bigint, sku string, msku string")
    combos = [(1, "kit", ["M9"]), (2, "kit", ["M1", None, "M2"]), (3, "kit", []),
              (4, "pack", ["M3", "M3", "M3"])]
    combo_sheet = spark.createDataFrame(
        [(r, c, *(comps + [None] * (14 - len(comps)))) for r, c, comps in combos],
        "row_no bigint, combo string, " + ", ".join(f"sku{i} string" for i in range(1, 15)))
    inventory = spark.createDataFrame(
        [(1, "M1", "10"), (2, "M2", "8"), (3, "M3", "5"), (4, "M4", "0")],
        "row_no bigint, msku string, opening_stock string")
    lines = [("a", "2"), ("kit", "1"), ("pack", "2"), ("007", "3"), ("A", "1"), ("b", "0"),
             (None, "1"), ("blank", "1"), ("ghost", "4"), ("b", "NA")]
    meesho = spark.createDataFrame(
        [(1, i + 2, f"o{i}", s, q) for i, (s, q) in enumerate(lines)],
        "file_id bigint, row_no bigint, sub_order_no string, sku string, quantity string")
    empty = spark.createDataFrame([], "file_id bigint, row_no bigint")
    files = spark.createDataFrame([(1, MESH_HEADER)], "file_id bigint, header string")
    raw = mapping.raw_order_lines(meesho, empty, empty)
    norm = mapping.normalize_order_lines(raw, mapping.detect_platform(files))
    shipments = mapping.filter_amazon_shipments(mapping.filter_valid_lines(norm))
    mapped = mapping.map_orders(shipments, mapping.build_combo_map(combo_sheet),
                                mapping.map_sku_to_msku(sku_sheet))
    return mapped, inventory


def test_mapped_rows(case):
    mapped, _ = case
    rows = sorted((r.sku, r.msku, r.product_type, r.quantity, r.component_pos)
                  for r in mapped.collect())
    assert len(rows) == 11
    assert ("a", "M1", "Single", 2, 0) in rows
    assert [r for r in rows if r[0] == "kit"] == [("kit", "M1", "Combo_Component", 1, 1),
                                                  ("kit", "M2", "Combo_Component", 1, 2)]
    assert [r for r in rows if r[0] == "pack"] == [("pack", "M3", "Combo_Component", 2, p)
                                                   for p in (1, 2, 3)]
    assert ("A", "Mapping Not Found", "Unknown", 1, 0) in rows
    assert ("blank", None, "Single", 1, 0) in rows
    assert ("b", "M2", "Single", None, 0) in rows


def test_deltas_stock_and_warnings(case):
    mapped, inventory = case
    merged = stock.merge_deltas(stock.inventory_deltas(mapped))
    assert dict(merged.collect()) == {"M1": 3, "M2": 4, "M3": 6, "M7": 4}
    applied = stock.apply_stock_deltas(inventory, merged)
    assert {r.msku: r.current_stock for r in applied.collect()} == {
        "M1": 7.0, "M2": 4.0, "M3": -1.0, "M4": 0.0}
    warnings = stock.stock_warnings(inventory, merged, applied)
    assert {r.msku: r.warning for r in warnings.collect()} == {
        "M2": "low", "M3": "negative", "M7": "not_found"}
    snapshot = stock.stock_snapshot(inventory, merged, applied, warnings)
    assert {r.msku: r.current_stock for r in snapshot.collect()} == {
        "M1": 7.0, "M2": 4.0, "M3": -1.0, "M4": 0.0, "M7": None}


def test_map_without_bundles(case, spark):
    mapped, _ = case
    assert mapped.where("product_type = 'Combo_Component'").count() == 5


def test_a_null_in_another_field_is_another_line(spark):
    lines = spark.createDataFrame([(1, "x", None), (2, None, "x"), (3, "x", None)],
                                  "file_id bigint, sku string, msku string")
    prints = {r.file_id: tuple(r)[1:] for r in stock.file_fingerprints(lines).collect()}
    assert prints[1] == prints[3] != prints[2]


def test_duplicate_uploads_brute_force(spark, data_dir):
    from stockflow.plans import orders as order_jobs
    from stockflow.plans.workspace import Workspace
    folder = f"{data_dir}/sf0.01"
    got = {(r.file_id, r.original_file_id) for r in order_jobs.duplicate_uploads(spark, folder).collect()}
    ws = Workspace(spark, folder)
    lines = {}
    for r in ws.raw_lines.drop("row_no").collect():
        d = r.asDict()
        lines.setdefault(d.pop("file_id"), []).append(repr(sorted(d.items())))
    upload = {r.file_id: (r.uploaded_at, r.file_id) for r in ws.export_files.collect()}
    groups = {}
    for fid, ls in lines.items():
        groups.setdefault(tuple(sorted(ls)), []).append(fid)
    want = set()
    for fids in groups.values():
        first = min(fids, key=lambda f: upload[f])
        want |= {(f, first) for f in fids if f != first}
    assert got == want and len(want) > 0
