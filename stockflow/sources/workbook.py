"""Master workbooks (.xlsx): the named sheets of a folder of workbooks as one row table.

Spark lists and reads the workbook files (binaryFile); each task opens its workbooks with
zipfile and reads cell values from the sheet XML (shared strings, inline strings, numbers,
sparse cell references). A workbook is a single zip archive, so one task reads one file;
the catalogue a workbook holds is bounded, while the number of workbooks is not.
"""

from __future__ import annotations

import functools
import io
import itertools
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.sources.tables import TABLE_SCHEMAS

# The three sheets of the master workbook, by exact name (two end with a space).
MASTER_SHEETS = ("Msku With Skus", "Combos skus", "Current Inventory ")

# The table that each sheet holds, with the row of its column names.
SHEET_TABLES = {
    "sku_sheet": ("Msku With Skus", 1),
    "combo_sheet": ("Combos skus", 1),
    "inventory_sheet": ("Current Inventory ", 2),
}
UNKNOWN_COLUMN = "Unknown_Column"

SHEET_ROW_SCHEMA = "file string, sheet string, row_no bigint, cells array<string>"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "is", "t"))
ROWS_PER_BATCH = 10_000
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


@functools.cache
def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(_TEXT))


def _sheet_paths(z: zipfile.ZipFile) -> dict[str, str]:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    out = {}
    for s in book.findall("m:sheets/m:sheet", _NS):
        t = target[s.get(_REL_ID)].lstrip("/")
        out[s.get("name")] = t if t.startswith("xl/") else f"xl/{t}"
    return out


def workbook_rows(name: str, content: bytes, sheets=MASTER_SHEETS):
    """(file, sheet, row_no, cells) for each non-empty row of the named sheets. A row's XML is let go
    once it is read, so a large sheet is never held as a whole tree."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", _NS)]
    paths = _sheet_paths(z)
    for sheet in sheets:
        if sheet not in paths:
            continue
        for _, row in ET.iterparse(z.open(paths[sheet])):
            if row.tag != _ROW:
                continue
            values: dict[int, str] = {}
            for c in row.iterfind(_CELL):
                kind = c.get("t")
                v = c.find(_VALUE)
                if kind == "inlineStr":
                    value = _text(c.find(_INLINE))
                elif v is None:
                    continue
                elif kind == "s":
                    value = shared[int(v.text)]
                else:
                    value = v.text or ""
                values[_column_index(c.get("r").rstrip("0123456789"))] = value
            if values:
                yield name, sheet, int(row.get("r")), [values.get(i) for i in range(max(values) + 1)]
            row.clear()


def _read_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = workbook_rows(path.rsplit("/", 1)[-1], content)
            while out := list(itertools.islice(rows, ROWS_PER_BATCH)):
                yield pd.DataFrame(out, columns=["file", "sheet", "row_no", "cells"])


def read_workbook_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty row of the master sheets of every .xlsx under folder."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content"))
    return files.mapInPandas(_read_batches, SHEET_ROW_SCHEMA)


def promote_header(rows: DataFrame, header_row: int) -> DataFrame:
    """Rows of one sheet as a table whose columns are named by the cells of `header_row`.

    Rows up to the header go; row_no stays. Names are stripped, blank ones become
    Unknown_Column, and names that repeat get a number. Only the header reaches the driver."""
    header = rows.where(F.col("row_no") == header_row).select("cells").first()
    below = rows.where(F.col("row_no") > header_row)
    width = below.agg(F.max(F.size("cells"))).first()[0] or 0
    named = header.cells if header else []
    columns, taken = [], {"row_no"}
    for i, cell in enumerate(named + [None] * (width - len(named))):
        plain = (cell or "").strip() or UNKNOWN_COLUMN
        name, copy = plain, 1
        while name.lower() in taken:
            copy += 1
            name = f"{plain}_{copy}"
        taken.add(name.lower())
        columns.append(F.get("cells", F.lit(i)).alias(name))
    return below.select("row_no", *columns)


def sheet_table(rows: DataFrame, name: str) -> DataFrame:
    """The table sku_sheet, combo_sheet or inventory_sheet from a master workbook's rows.

    Columns are found by their headers in any case, with spaces for underscores; those that
    the sheet lacks are null."""
    sheet, header_row = SHEET_TABLES[name]
    table = promote_header(rows.where(F.col("sheet") == sheet), header_row)
    places = {c.lower().replace(" ", "_"): i for i, c in reversed(list(enumerate(table.columns)))}
    wanted = [column.split(" ") for column in TABLE_SCHEMAS[name].split(", ")]
    table = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
    return table.select(*[(F.col(f"c{places[c]}") if c in places else F.lit(None)).cast(kind).alias(c)
                          for c, kind in wanted])
