"""Workbook reading: shared and inline strings, numbers, sparse cells, sheet selection."""

import os
import zipfile

from stockflow.plans.master import run_workbook_load
from stockflow.sources import store
from stockflow.sources.workbook import promote_header, read_workbook_sheets

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_book(path, sheets, shared):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" '
                             f'Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1))
                   + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">' + "".join(
            f"<si><t>{t}</t></si>" for t in shared) + "</sst>")
        for i, (_, xml_rows) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml",
                       f'<worksheet xmlns="{NS}"><sheetData>{xml_rows}</sheetData></worksheet>')


def test_cells_of_the_master_sheets(spark, scratch):
    # A small made-up workbook: shared strings, an inline string, a number, a gap, and a
    # sheet that is not read.
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>A 1 </t></is></c><c r="C3"><v>12.5</v></c></row>'
        '<row r="4"></row>'
    )
    write_book(os.path.join(scratch, "book.xlsx"),
               [("Msku With Skus", rows), ("Other", '<row r="1"><c r="A1"><v>1</v></c></row>')],
               ["sku", "msku"])
    got = sorted((r.file, r.sheet, r.row_no, r.cells)
                 for r in read_workbook_sheets(spark, scratch).collect())
    assert got == [("book.xlsx", "Msku With Skus", 1, ["sku", "msku"]),
                   ("book.xlsx", "Msku With Skus", 3, ["A 1 ", None, "12.5"])]


def test_header_row_names_the_columns(spark):
    rows = spark.createDataFrame(
        [(1, ["Title"]), (2, [" Name ", None, "msku", "name", "row_no"]), (3, ["a", "b", "c"]),
         (5, ["d", None, "e", "f", "g", "h"])], "row_no bigint, cells array<string>")
    table = promote_header(rows, 2)
    assert table.columns == ["row_no", "Name", "Unknown_Column", "msku", "name_2", "row_no_2", "Unknown_Column_2"]
    assert sorted(map(tuple, table.collect())) == [
        (3, "a", "b", "c", None, None, None), (5, "d", None, "e", "f", "g", "h")]
    assert promote_header(rows.limit(0), 2).columns == ["row_no"]


def test_workbook_becomes_the_master_tables(spark, scratch):
    # A small made-up workbook with one product, two listing codes and one bundle.
    def sheet(rows):
        return "".join(f'<row r="{r}">' + "".join(
            f'<c r="{chr(65 + i)}{r}" t="inlineStr"><is><t>{v}</t></is></c>' for i, v in enumerate(cells)) + "</row>"
            for r, cells in rows)

    write_book(os.path.join(scratch, "master.xlsx"), [
        ("Msku With Skus", sheet([(1, ["sku", "msku"]), (2, ["a1", "A"]), (3, ["b1", "B"])])),
        ("Combos skus", sheet([(1, ["Combo ", "SKU1", "SKU2"]), (2, ["AB", "a1", "b1"])])),
        ("Current Inventory ", sheet([(1, ["Current Inventory"]), (2, ["Product Name", "msku", "Opening Stock"]),
                                      (3, ["Cup", "A", "12"])]))], [])
    sizes = dict(run_workbook_load(spark, scratch, f"{scratch}/out").collect())
    assert sizes == {"products": 1, "sku_mappings": 2, "combo_products": 1, "combo_components": 2}
    product = store.read_current(spark, f"{scratch}/out", "products").first()
    assert (product.msku, product.product_name, product.current_stock) == ("A", "Cup", 12)
