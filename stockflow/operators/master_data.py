"""Master data: inventory cleaning, product upserts, listing-code mappings and bundles.

Upserts never update in place. Each returns a new snapshot: the sheet's version of every
key plus the existing rows it does not touch (an anti join), so applying one twice gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.labels import platform_from_sku, product_category
from stockflow.functions.text import parse_decimal, strip_whitespace, truncate_to_long
from stockflow.operators.joins import dimension
from stockflow.operators.mapping import COMPONENT_COLUMNS

NUMERIC_INVENTORY_COLUMNS = ("opening_stock", "buffer_stock", "unit_cost", "selling_price")

def _number_or_zero(name: str):
    return F.coalesce(parse_decimal(F.col(name)), F.lit(0.0))


def coerce_numeric(inventory_sheet: DataFrame) -> DataFrame:
    """Every inventory column but name and code as a double; bad or missing values are 0."""
    return inventory_sheet.select(
        "row_no", "product_name", "msku",
        *[_number_or_zero(c).alias(c) for c in NUMERIC_INVENTORY_COLUMNS],
    )


def resolve_inventory_roles(columns: list[str]) -> dict[str, str | None]:
    """Pick the key, stock and name columns by their names (lower-cased)."""
    lower = {c: c.lower() for c in columns}

    def first(pred):
        return next((c for c in columns if pred(lower[c])), None)

    key = first(lambda n: n == "msku") or first(lambda n: "msku" in n)
    stock = first(lambda n: n in ("opening stock", "opening_stock")) or first(
        lambda n: any(w in n for w in ("stock", "quantity", "qty")))
    name = first(lambda n: any(w in n for w in ("name", "product", "title")))
    return {"key": key, "stock": stock, "name": name}


def standardize_inventory(inventory: DataFrame) -> DataFrame:
    """The inventory with its key, stock and name columns under standard names."""
    roles = resolve_inventory_roles(inventory.columns)
    null = F.lit(None).cast("string")
    return inventory.select(
        "row_no",
        (F.col(roles["key"]) if roles["key"] else null).alias("msku"),
        (F.col(roles["name"]) if roles["name"] else null).alias("product_name"),
        (_number_or_zero(roles["stock"]) if roles["stock"] else F.lit(0.0)).alias("stock"),
    )


def conform_table(inventory_sheet: DataFrame) -> DataFrame:
    """Sheet rows cast to the product schema with defaults for missing or bad values."""
    def whole(name):
        return F.coalesce(truncate_to_long(parse_decimal(F.col(name))), F.lit(0).cast("long"))

    return inventory_sheet.where(F.col("msku").isNotNull()).select(
        "row_no", "msku", "product_name",
        whole("opening_stock").alias("opening_stock"),
        whole("opening_stock").alias("current_stock"),
        whole("buffer_stock").alias("buffer_stock"),
        parse_decimal(F.col("unit_cost")).alias("unit_cost"),
        parse_decimal(F.col("selling_price")).alias("selling_price"),
        F.lit("General").alias("category"),
    )


def clean_products(inventory_sheet: DataFrame) -> DataFrame:
    """Trimmed products with integer stock; rows with bad stock cells are skipped; the
    last row per trimmed code wins."""
    def stock_cell(name, default):
        cell = F.col(name)
        return F.when(cell.isNull(), F.lit(default).cast("long")).otherwise(
            truncate_to_long(parse_decimal(cell)))

    rows = inventory_sheet.select(
        "row_no",
        strip_whitespace(F.col("msku")).alias("msku"),
        strip_whitespace(F.col("product_name")).alias("product_name"),
        stock_cell("opening_stock", 0).alias("opening_stock"),
        stock_cell("buffer_stock", 5).alias("buffer_stock"),
    ).where(
        F.col("msku").isNotNull() & F.col("product_name").isNotNull()
        & (F.col("product_name") != "")
        & F.col("opening_stock").isNotNull() & F.col("buffer_stock").isNotNull()
    )
    last = F.max_by(F.struct("product_name", "opening_stock", "buffer_stock"), "row_no")
    return rows.groupBy("msku").agg(last.alias("_l"), F.max("row_no").alias("row_no")).select(
        "msku", "_l.product_name", "_l.opening_stock", "_l.buffer_stock",
        product_category(F.col("_l.product_name")).alias("category"), "row_no",
    )


def upsert_products(inventory_sheet: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Products by master code from the sheet (last row wins, current stock reset to
    opening); existing products absent from the sheet survive unchanged."""
    def whole(name):
        return F.coalesce(truncate_to_long(parse_decimal(F.col(name))), F.lit(0).cast("long"))

    rows = inventory_sheet.where(F.col("msku").isNotNull() & (F.col("msku") != ""))
    last = F.max_by(F.struct(
        "product_name",
        whole("opening_stock").alias("opening_stock"),
        whole("buffer_stock").alias("buffer_stock"),
        _number_or_zero("unit_cost").alias("unit_cost"),
        _number_or_zero("selling_price").alias("selling_price"),
    ), "row_no")
    sheet = rows.groupBy("msku").agg(last.alias("_l")).select(
        "msku", "_l.product_name", "_l.opening_stock",
        F.col("_l.opening_stock").alias("current_stock"), "_l.buffer_stock", "_l.unit_cost",
        "_l.selling_price", product_category(F.col("_l.product_name")).alias("category"),
    )
    if existing is None:
        return sheet
    kept = existing.join(sheet.select("msku"), "msku", "left_anti")
    return sheet.unionByName(kept.select(*sheet.columns))


def merge_sku_mappings(sku_sheet: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Unseen (sku, msku) pairs added with their first sheet row and a guessed marketplace."""
    rows = sku_sheet.where(
        F.col("sku").isNotNull() & (F.col("sku") != "")
        & F.col("msku").isNotNull() & (F.col("msku") != "")
    )
    pairs = rows.groupBy("sku", "msku").agg(F.min("row_no").alias("row_no")).select(
        "sku", "msku", "row_no", platform_from_sku(F.col("sku")).alias("platform"))
    if existing is None:
        return pairs
    new = pairs.join(existing.select("sku", "msku"), ["sku", "msku"], "left_anti")
    return existing.select(*pairs.columns).unionByName(new)


def merge_combos(combo_sheet: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Unseen bundle codes added as 'Combo - <code>', with or without components."""
    codes = (
        combo_sheet.where(F.col("combo").isNotNull() & (F.col("combo") != ""))
        .select(F.col("combo").alias("combo_sku")).distinct()
        .withColumn("combo_name", F.concat(F.lit("Combo - "), F.col("combo_sku")))
    )
    if existing is None:
        return codes
    new = codes.join(existing.select("combo_sku"), "combo_sku", "left_anti")
    return existing.select(*codes.columns).unionByName(new)


def resolve_combo_components(combo_sheet: DataFrame, mappings: DataFrame,
                             combos: DataFrame) -> DataFrame:
    """Bundle components looked up as listing codes (lowest-row pair wins), unmapped ones
    dropped, all rows of a bundle united, one row per distinct (bundle, master code)."""
    cells = (
        combo_sheet.join(dimension(combos.select(F.col("combo_sku").alias("combo"))),
                         "combo")
        .select(F.col("combo").alias("combo_sku"),
                F.explode(F.array(*[F.col(c) for c in COMPONENT_COLUMNS])).alias("sku"))
        .where(F.col("sku").isNotNull())
    )
    first = mappings.groupBy("sku").agg(F.min_by("msku", "row_no").alias("msku"))
    return (
        cells.join(first, "sku").select("combo_sku", "msku").distinct()
        .withColumn("quantity", F.lit(1).cast("long"))
    )


def combo_components(flags: DataFrame, resolved: DataFrame) -> DataFrame:
    """Resolved components of each bundle code seen on order lines."""
    combos = flags.where(F.col("is_combo")).select("sku")
    return combos.join(resolved.withColumnRenamed("combo_sku", "sku"), "sku").select(
        "sku", "msku", "quantity")
