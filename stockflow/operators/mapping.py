"""Order-line mapping: detect layouts, normalize lines, resolve listing codes, expand bundles.

The flow for one batch of exports is

    export files -> detect_platform
    raw lines + platforms -> normalize_order_lines -> filter_valid_lines -> filter_amazon_shipments
    sku sheet -> map_sku_to_msku;  combo sheet -> build_combo_map
    shipments + both maps -> map_orders (one row per line, or per bundle component)

Every step is a DataFrame transformation. The two maps come from the master workbook, whose
size is fixed by the catalogue, so they are joined as a checked broadcast: order lines never
shuffle by listing code, and a hot listing code cannot skew a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.labels import AMAZON, FLIPKART, MEESHO, UNKNOWN
from stockflow.functions.text import null_tokens_to_null, parse_decimal, truncate_to_long
from stockflow.operators.joins import dimension
from stockflow.sources.layouts import ORDER_TEXT_COLUMNS

COMBO_COMPONENT, SINGLE, UNKNOWN_TYPE = "Combo_Component", "Single", "Unknown"
NOT_FOUND = "Mapping Not Found"
COMPONENT_COLUMNS = [f"sku{i}" for i in range(1, 15)]

NORMALIZED_COLUMNS = [
    "file_id", "row_no", "platform", "sku", "quantity", "sale_date", "order_id", "order_state",
    "customer_state", "event_type", "disposition",
]
MAPPED_COLUMNS = NORMALIZED_COLUMNS + ["component_pos", "original_sku", "msku", "product_type"]


def detect_platform(export_files: DataFrame) -> DataFrame:
    """Marketplace of each file from its header, the field its listing codes come from
    (NULL rejects the file), and whether it has a Quantity field."""
    u = F.upper(F.col("header"))
    platform = (
        F.when(u.contains("FNSKU") | u.contains("FULFILLMENT CENTER"), AMAZON)
        .when(u.contains("ORDER ITEM ID") | u.contains("FSN"), FLIPKART)
        .when(u.contains("SUB ORDER NO"), MEESHO)
        .otherwise(UNKNOWN)
    )
    fields = F.transform(F.split(F.col("header"), ","),
                         lambda f: F.regexp_replace(f, r'^"+|"+$', ""))

    def has(name):
        return F.array_contains(F.col("_fields"), name)

    sku_column = (
        F.when((F.col("platform") == AMAZON) & has("FNSKU"), "FNSKU")
        .when((F.col("platform") == AMAZON) & has("MSKU"), "MSKU")
        .when(F.col("platform").isin(FLIPKART, MEESHO) & has("SKU"), "SKU")
    )
    return (
        export_files.select("file_id", platform.alias("platform"), fields.alias("_fields"))
        .select("file_id", "platform", sku_column.alias("sku_column"),
                F.coalesce(has("Quantity"), F.lit(False)).alias("has_quantity"))
    )


def raw_order_lines(meesho: DataFrame, flipkart: DataFrame, amazon: DataFrame) -> DataFrame:
    """The three line tables as one frame of text columns: file_id, row_no and every layout
    column, NULL where a layout lacks it. This is also the shape read_order_csv returns."""
    lines = (
        meesho.unionByName(flipkart, allowMissingColumns=True)
        .unionByName(amazon, allowMissingColumns=True)
    )
    text = [F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c)
            for c in ORDER_TEXT_COLUMNS]
    return lines.select("file_id", "row_no", *text)


def _by_platform(meesho: Column | None, flipkart: Column | None, amazon: Column | None) -> Column:
    p = F.col("platform")
    none = F.lit(None).cast("string")
    return (
        F.when(p == MEESHO, meesho if meesho is not None else none)
        .when(p == FLIPKART, flipkart if flipkart is not None else none)
        .when(p == AMAZON, amazon if amazon is not None else none)
    )


RAW_PREFIX = "raw_"


def normalize_order_lines(raw: DataFrame, platforms: DataFrame, *,
                          with_fulfillment_center: bool = False,
                          carry_raw: bool = False) -> DataFrame:
    """One shape for all layouts: platform, listing code, quantity, date, order and state.

    Lines of files without a listing-code column are dropped. Null tokens are NULL. A file
    without a Quantity column sells 1 per line; otherwise the field is read as a decimal
    and truncated toward zero (NULL when not a number). With carry_raw, every raw text
    column rides along unchanged as raw_<name>, for writing the line back out."""

    accepted = dimension(platforms.where(F.col("sku_column").isNotNull()))
    raw_cols = [F.col(c).alias(RAW_PREFIX + c) for c in ORDER_TEXT_COLUMNS] if carry_raw else []
    t = F.col
    sku = (
        F.when(F.col("sku_column") == "FNSKU", t("fnsku"))
        .when(F.col("sku_column") == "MSKU", t("msku"))
        .otherwise(t("sku"))
    )
    # No null token reads as a number or a date.
    quantity = F.when(~F.col("has_quantity"), F.lit(1).cast("long")).otherwise(
        truncate_to_long(parse_decimal(t("quantity")))
    )
    sale_date = _by_platform(
        F.try_to_date(t("order_date"), "yyyy-MM-dd"),
        F.try_to_date(t("ordered_on"), "d-MMM-yy"),
        F.try_to_date(F.substring(t("date"), 1, 10), "yyyy-MM-dd"),
    ).cast("date")
    text = {
        "sku": sku,
        "order_id": _by_platform(t("sub_order_no"), t("order_id"), t("reference_id")),
        "order_state": _by_platform(t("reason_for_credit_entry"), t("order_state"), None),
        "customer_state": _by_platform(t("customer_state"), t("state"), None),
        "event_type": _by_platform(None, None, t("event_type")),
        "disposition": _by_platform(None, None, t("disposition")),
    }
    if with_fulfillment_center:
        text["fulfillment_center"] = _by_platform(None, None, t("fulfillment_center"))
    # Null tokens are cleared in the fields that a line's platform has, not in those of every layout.
    picked = raw.join(accepted, "file_id").select(
        "file_id", "row_no", "platform", quantity.alias("quantity"), sale_date.alias("sale_date"),
        *[field.alias(name) for name, field in text.items()], *raw_cols)
    names = NORMALIZED_COLUMNS + ["fulfillment_center"] * with_fulfillment_center
    return picked.select(*[null_tokens_to_null(c).alias(c) if c in text else c for c in names],
                         *[RAW_PREFIX + c for c in ORDER_TEXT_COLUMNS if carry_raw])


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a listing code or with quantity <= 0; NULL quantity passes."""
    return lines.where(F.col("sku").isNotNull() & ~F.coalesce(F.col("quantity") <= 0, F.lit(False)))


def filter_amazon_shipments(lines: DataFrame) -> DataFrame:
    """Amazon lines pass only as exact 'Shipments' of 'SELLABLE' stock; others all pass."""
    shipment = (F.col("event_type") == "Shipments") & (F.col("disposition") == "SELLABLE")
    return lines.where((F.col("platform") != AMAZON) | F.coalesce(shipment, F.lit(False)))


def build_combo_map(combo_sheet: DataFrame) -> DataFrame:
    """One ordered component list per bundle code: the last sheet row that lists any
    component wins; NULL cells are skipped, repeats (packs) kept."""
    components = F.array_compact(F.array(*[F.col(c) for c in COMPONENT_COLUMNS]))
    listed = (
        combo_sheet.where(F.col("combo").isNotNull())
        .select(F.col("combo").alias("combo_sku"), "row_no", components.alias("components"))
        .where(F.size("components") > 0)
    )
    return (
        listed.groupBy("combo_sku")
        .agg(F.max_by("components", "row_no").alias("components"), F.max("row_no").alias("row_no"))
        .select("combo_sku", "components", F.size("components").alias("component_count"), "row_no")
    )


def map_sku_to_msku(sku_sheet: DataFrame) -> DataFrame:
    """Master code per listing code, exact match, first sheet row wins (NULL or blank kept)."""
    first = F.min(F.struct("row_no", "msku"))
    return (
        sku_sheet.where(F.col("sku").isNotNull())
        .groupBy("sku").agg(first.alias("_f"))
        .select("sku", F.col("_f.msku").alias("msku"), F.col("_f.row_no").alias("row_no"))
    )


def sku_targets(combo_map: DataFrame, sku_map: DataFrame) -> DataFrame:
    """One row per listing code known to either sheet: its bundle components and/or its
    plain master code. The dimension every order line is joined with once."""
    return combo_map.select(F.col("combo_sku").alias("sku"), "components").join(
        sku_map.select("sku", F.col("msku").alias("single_msku"), F.lit(True).alias("mapped")),
        "sku", "full",
    )


def sheet_targets(combo_sheet: DataFrame, sku_sheet: DataFrame) -> DataFrame:
    """sku_targets straight from the two sheets in one aggregate: bundle rows and mapping
    rows are unioned and grouped by code once, so the dimension costs one shuffle.
    Bundles keep their last row that lists a component; mappings their first row."""
    components = F.array_compact(F.array(*[F.col(c) for c in COMPONENT_COLUMNS]))
    bundles = (
        combo_sheet.where(F.col("combo").isNotNull())
        .select(F.col("combo").alias("sku"), "row_no", components.alias("components"))
        .where(F.size("components") > 0)
        .select("sku", "row_no", "components", F.lit(None).cast("string").alias("msku"),
                F.lit(True).alias("is_bundle"))
    )
    mappings = sku_sheet.where(F.col("sku").isNotNull()).select(
        "sku", "row_no", F.lit(None).cast("array<string>").alias("components"), "msku",
        F.lit(False).alias("is_bundle"))
    rows = bundles.unionByName(mappings)
    bundle_row = F.when(F.col("is_bundle"), F.struct("row_no", "components"))
    mapping_row = F.when(~F.col("is_bundle"), F.struct("row_no", "msku"))
    return rows.groupBy("sku").agg(
        F.max(bundle_row).alias("_b"), F.min(mapping_row).alias("_m")
    ).select(
        "sku", F.col("_b.components").alias("components"),
        F.col("_m.msku").alias("single_msku"),
        F.when(F.col("_m").isNotNull(), F.lit(True)).alias("mapped"),
    )


def _target_rows(handle_combos: bool) -> Column:
    def entry(pos, msku, original, kind):
        return F.struct(
            F.lit(pos).cast("int").alias("component_pos"),
            msku.cast("string").alias("msku"),
            original.cast("string").alias("original_sku"),
            F.lit(kind).alias("product_type"),
        )

    combo = F.transform(
        F.col("components"),
        lambda x, i: entry(i + 1, x, F.col("sku"), COMBO_COMPONENT),
    )
    single = F.array(entry(0, F.col("single_msku"), F.lit(None), SINGLE))
    unknown = F.array(entry(0, F.lit(NOT_FOUND), F.lit(None), UNKNOWN_TYPE))
    rows = F.when(F.col("mapped").isNotNull(), single).otherwise(unknown)
    if handle_combos:
        rows = F.when(F.col("components").isNotNull(), combo).otherwise(rows)
    return rows


def map_orders(shipments: DataFrame, combo_map: DataFrame | None = None,
               sku_map: DataFrame | None = None, handle_combos: bool = True,
               targets: DataFrame | None = None) -> DataFrame:
    """Map each line: a bundle code gives one row per component (component_pos 1..n, full
    line quantity each); else a plain mapping gives one Single row; else one Unknown row
    with msku 'Mapping Not Found'. Extra input columns are carried through. The dimension
    is `targets` (see sheet_targets) or is built from the two maps."""
    dim = dimension(targets if targets is not None else sku_targets(combo_map, sku_map))
    carried = [c for c in shipments.columns]
    joined = shipments.join(dim, "sku", "left")
    exploded = joined.select(*carried, F.inline(_target_rows(handle_combos)))
    extra = [c for c in carried if c not in NORMALIZED_COLUMNS]
    return exploded.select(*MAPPED_COLUMNS, *extra)


def expand_combos(shipments: DataFrame, combo_map: DataFrame) -> DataFrame:
    """Bundle lines only, one row per component, one level deep."""
    dim = dimension(combo_map.select(F.col("combo_sku").alias("sku"), "components"))
    return shipments.join(dim, "sku").select(
        "file_id", "row_no", "platform",
        F.posexplode("components").alias("_pos", "msku"), F.col("sku").alias("original_sku"),
        "quantity",
    ).select(
        "file_id", "row_no", "platform", (F.col("_pos") + 1).cast("int").alias("component_pos"),
        "original_sku", "msku", "quantity", F.lit(COMBO_COMPONENT).alias("product_type"),
    )


def flag_combos(lines: DataFrame, combo_sheet: DataFrame) -> DataFrame:
    """Each distinct listing code on the lines, flagged when it names a bundle on the sheet
    (with or without components)."""
    codes = lines.where(F.col("sku").isNotNull()).select("sku").distinct()
    combos = (
        combo_sheet.where(F.col("combo").isNotNull() & (F.col("combo") != ""))
        .select(F.col("combo").alias("sku")).distinct()
        .withColumn("is_combo", F.lit(True))
    )
    return codes.join(dimension(combos), "sku", "left").select(
        "sku", F.coalesce(F.col("is_combo"), F.lit(False)).alias("is_combo")
    )
