"""What to reorder, repair and look into: stock after all movements, cover, bundles, returns.

All frames here have one row per product, bundle or listing code, so they are bounded by the
catalogue. Order lines are summed per code before they meet any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.calc import as_date
from stockflow.functions.labels import AMAZON
from stockflow.functions.text import parse_decimal
from stockflow.operators.ledger import unique_requests
from stockflow.operators.mapping import SINGLE, UNKNOWN_TYPE
from stockflow.operators.stock import deductible, units


def stock_position(products: DataFrame, sales: DataFrame, movements: DataFrame) -> DataFrame:
    """Products with units_sold, requested_change, and current_stock after both. Sales and
    requests of codes that are no product change nothing; a repeated request counts once."""
    sold = sales.groupBy("msku").agg(units().alias("units_sold"))
    requested = unique_requests(movements).groupBy("msku").agg(
        units("quantity_change").alias("requested_change"))
    joined = products.drop("current_stock").join(sold, "msku", "left").join(requested, "msku", "left")
    return joined.fillna(0, ["units_sold", "requested_change"]).withColumn(
        "current_stock",
        (F.col("opening_stock") - F.col("units_sold") + F.col("requested_change")).cast("long"))


def restock_plan(position: DataFrame, sales: DataFrame, as_of, days: int) -> DataFrame:
    """Products whose stock doesn't last for as many sales as in the `days` before as_of with
    the buffer left over: the units to order and the days that the stock lasts."""
    last = as_date(as_of)
    recent = sales.where(F.col("sale_date").between(F.date_sub(last, days), last)).groupBy("msku").agg(
        units().alias("units_sold"))
    sold, stock = F.col("units_sold"), F.col("current_stock")
    cover = F.when(sold != 0, F.when(stock < 0, 0.0).otherwise(days * stock / sold))
    return (
        position.drop("units_sold").join(recent, "msku", "left").fillna(0, ["units_sold"])
        .select("msku", "product_name", "current_stock", F.col("buffer_stock").cast("long"), "units_sold",
                cover.alias("days_of_cover"),
                (sold + F.col("buffer_stock") - stock).cast("long").alias("order_quantity"))
        .where("order_quantity > 0").orderBy(F.asc_nulls_last("days_of_cover"), "msku")
    )


def bundle_availability(combo_map: DataFrame, position: DataFrame) -> DataFrame:
    """Complete sets of each bundle that the stock allows, and the component that runs out
    first. Each bundle is reckoned as if no other used the stock."""
    needed = combo_map.select("combo_sku", F.explode("components").alias("msku")).groupBy(
        "combo_sku", "msku").agg(F.count(F.lit(1)).alias("needed"))
    stock = F.greatest(F.coalesce("current_stock", F.lit(0)), F.lit(0))
    sets = F.floor(stock / F.col("needed")).cast("long")
    return (
        needed.join(position.select("msku", "current_stock"), "msku", "left")
        .groupBy("combo_sku").agg(F.min(F.struct(sets.alias("sets"), "msku")).alias("least"))
        .select("combo_sku", F.col("least.sets").alias("available_sets"),
                F.col("least.msku").alias("limiting_msku"))
    )


def loose_code(code: Column) -> Column:
    """A code without surrounding white space and letter case."""
    return F.lower(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))


def known_codes(sku_map: DataFrame, combo_map: DataFrame, inventory_sheet: DataFrame) -> DataFrame:
    """Codes that lead to a product, in one sorted list for each loose form."""
    codes = (
        sku_map.where("msku IS NOT NULL AND msku <> ''").select(F.col("sku").alias("code"))
        .union(combo_map.select("combo_sku"))
        .union(inventory_sheet.where("msku IS NOT NULL").select("msku"))
    )
    return codes.groupBy(loose_code(F.col("code")).alias("loose")).agg(
        F.array_sort(F.collect_set("code")).alias("suggestions"))


def unmapped_codes(mapped: DataFrame, known: DataFrame) -> DataFrame:
    """Listing codes that sold but lead to no master code, with their lines, units and files,
    and the known codes that differ from them in letter case and white space only."""
    kind = F.col("product_type")
    no_code = F.col("msku").isNull() | (F.col("msku") == "")
    reason = F.when(kind == UNKNOWN_TYPE, "unknown").when((kind == SINGLE) & no_code, "blank")
    # Counted by file first: one row per file then tells how many files there are.
    by_file = mapped.withColumn("reason", reason).where("reason IS NOT NULL").groupBy(
        "sku", "reason", "file_id").agg(F.count(F.lit(1)).alias("lines"), units().alias("file_units"))
    codes = by_file.groupBy("sku", "reason").agg(
        F.sum("lines").alias("line_count"), F.sum("file_units").alias("units"),
        F.count(F.lit(1)).alias("file_count"))
    return (
        codes.withColumn("loose", loose_code(F.col("sku"))).join(known, "loose", "left")
        .select("sku", "reason", "line_count", "units", "file_count",
                F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"))
        .orderBy(F.desc("units"), "sku")
    )


def _state() -> Column:
    return F.lower(F.coalesce("order_state", F.lit("")))


def is_cancelled() -> Column:
    """Whether an order line was called off before it was sold."""
    return _state() == "cancelled"


def is_returned() -> Column:
    """Whether an order line came back or is on its way back."""
    return _state().startswith("return") | _state().startswith("rto")


def return_rates(mapped: DataFrame) -> DataFrame:
    """Returned units as a percentage of sold ones, per marketplace and master code.

    On Amazon, sales and returns are lines of their own. Elsewhere a returned line was sold
    before, and a cancelled one counts as neither. `mapped` holds lines of all event types."""
    amazon = F.col("platform") == AMAZON
    event = F.coalesce("event_type", F.lit(""))
    sold = F.when(amazon, event == "Shipments").otherwise(~is_cancelled())
    returned = F.when(amazon, event == "CustomerReturns").otherwise(is_returned())
    sums = (
        deductible(mapped).withColumn("sold", sold).withColumn("returned", returned)
        .where("sold OR returned").groupBy("platform", "msku").agg(*[
            F.coalesce(F.sum(F.when(F.col(x), F.col("quantity"))), F.lit(0)).cast("long").alias(f"units_{x}")
            for x in ("sold", "returned")])
    )
    rate = F.when(F.col("units_sold") != 0, 100 * F.col("units_returned") / F.col("units_sold"))
    return sums.withColumn("return_rate", rate)


def first_uploads(export_files: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """The export files without those that were uploaded again: of files with equal headers and
    the same set of lines, the earliest stays. Repeats of a line within a file don't matter.

    A file's lines are told by the number and the sums of their distinct 128-bit hashes."""
    fields = [c for c in raw_lines.columns if c != "file_id"]
    # Spark's hashes skip nulls, so which fields are null goes in as a field of its own.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in fields])
    hashes = [F.xxhash64(F.lit(seed), nulls, *fields).alias(f"h{seed}") for seed in (1, 2)]
    prints = raw_lines.select("file_id", *hashes).distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("h1", "h2")])
    first = export_files.join(prints, "file_id", "left").groupBy("header", "lines", "h1", "h2").agg(
        F.min(F.struct("uploaded_at", "file_id")).alias("first"))
    return export_files.join(first.select("first.file_id"), "file_id", "left_semi")


def repaired_codes(unmapped: DataFrame) -> DataFrame:
    """Listing codes without master code and the one known code that each must stand for."""
    return unmapped.where(F.size("suggestions") == 1).select("sku", F.col("suggestions")[0].alias("stands_for")).distinct()


def missed_sales(mapped: DataFrame, repaired: DataFrame, targets: DataFrame, booked: DataFrame) -> DataFrame:
    """Units per master code that never reached stock, beside those that did.

    `mapped` are mapped order rows, `repaired` is as from repaired_codes, `targets` says what a code
    leads to, and `booked` has the units per master code so far. A code that leads to no master code
    is one itself."""
    kind = F.col("product_type")
    lost = (kind == UNKNOWN_TYPE) | ((kind == SINGLE) & (F.coalesce("msku", F.lit("")) == ""))
    # Summed by code first, so what a code leads to is looked up once for each code.
    units_lost = mapped.where(lost).groupBy("sku").agg(units().alias("units"))
    single = F.when(F.coalesce("single_msku", F.lit("")) != "", F.col("single_msku")).otherwise(F.col("stands_for"))
    leads_to = F.coalesce("components", F.array(single))
    missed = (
        units_lost.join(repaired, "sku").join(targets.withColumnRenamed("sku", "stands_for"), "stands_for", "left")
        .select(F.explode(leads_to).alias("msku"), "units").where("msku <> ''")
        .groupBy("msku").agg(F.sum("units").alias("missed_units")).where("missed_units > 0")
    )
    return missed.join(booked, "msku", "left").select(
        "msku", F.coalesce("quantity_sold", F.lit(0)).cast("long").alias("booked_units"), "missed_units")


def listing_profit(priced: DataFrame, targets: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit of each marketplace listing, the greatest loss first.

    `priced` holds sold lines with platform, sku, quantity and the price of one unit as text."""
    price = parse_decimal(F.col("price"))
    sums = priced.withColumn("price", price).where("quantity IS NOT NULL AND price IS NOT NULL").groupBy(
        "platform", "sku").agg(F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("revenue"))
    parts = sums.select("sku").distinct().join(targets, "sku", "left").select(
        "sku", F.explode(F.coalesce("components", F.array("single_msku"))).alias("msku"))
    costs = parts.join(products.select("msku", "unit_cost"), "msku", "left").groupBy("sku").agg(
        F.when(F.count("unit_cost") == F.count(F.lit(1)), F.sum("unit_cost")).alias("unit_cost"))
    profit = F.col("revenue") - F.col("units") * F.col("unit_cost")
    return sums.join(costs, "sku", "left").select(
        "platform", "sku", "units", "revenue", "unit_cost", profit.alias("profit"),
        F.when(F.col("revenue") != 0, profit / F.col("revenue") * 100).alias("margin")).orderBy(
        F.asc_nulls_last("profit"), "platform", "sku")


def turnover(movements: DataFrame, products: DataFrame, as_of, days: int) -> DataFrame:
    """Units sold against average stock over the `days` dates up to as_of, and dates without stock.

    `movements` have msku, posted_at, movement_type, quantity_change and stock_after, and columns
    source and source_id that order movements of one time. A stock lasts from the date of the last
    movement of a date to the next date with one, so only dates with movements need a row."""
    last = as_date(as_of)
    first = F.date_sub(last, days - 1)
    known = movements.withColumn("day", F.to_date("posted_at")).where(F.col("day") <= last)
    is_sale = (F.lower(F.regexp_replace("movement_type", r"(?U)^\s+|\s+$", "")) == "sale") & (F.col("day") >= first)
    by_day = known.groupBy("msku", F.greatest("day", F.date_sub(first, 1)).alias("day")).agg(
        F.max(F.struct("posted_at", "source", "source_id", "stock_after"))["stock_after"].alias("stock"),
        F.coalesce(-F.sum(F.when(is_sale, F.col("quantity_change"))), F.lit(0)).alias("sold"))
    opening = products.select("msku", F.date_sub(first, 2).alias("day"), F.col("opening_stock").alias("stock"), F.lit(0).alias("sold"))
    steps = by_day.join(products.select("msku"), "msku").unionByName(opening)
    until = F.coalesce(F.lead("day").over(Window.partitionBy("msku").orderBy("day")), F.date_add(last, 1))
    lasts = F.greatest(F.date_diff(until, F.greatest("day", first)), F.lit(0))
    sums = steps.withColumn("lasts", lasts).groupBy("msku").agg(
        F.sum("sold").cast("long").alias("units_sold"),
        (F.sum(F.greatest("stock", F.lit(0)) * F.col("lasts")) / days).alias("average_stock"),
        F.coalesce(F.sum(F.when(F.col("stock") <= 0, F.col("lasts"))), F.lit(0)).cast("long").alias("days_out_of_stock"))
    return products.select("msku", "product_name").join(sums, "msku").select(
        "msku", "product_name", "units_sold", "average_stock",
        F.when(F.col("average_stock") != 0, F.col("units_sold") / F.col("average_stock")).alias("turnover"),
        "days_out_of_stock")
