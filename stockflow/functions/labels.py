"""Label columns: marketplace guesses, product categories and stock labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import file_name_of

AMAZON, FLIPKART, MEESHO, UNKNOWN = "Amazon", "Flipkart", "Meesho", "Unknown"

# Category keywords, tested in this order on the lower-cased product name; first hit wins.
CATEGORY_KEYWORDS = (
    ("Electronics", ("electronic", "phone", "cable", "charger")),
    ("Accessories", ("case", "cover", "bag")),
    ("Office", ("office", "desk", "pen")),
)
DEFAULT_CATEGORY = "General"


def _contains_any(c: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


def platform_from_sku(sku: Column) -> Column:
    """Marketplace guessed from a listing code's form: FNSKU or 10 characters is Amazon,
    FSN is Flipkart, MEESHO is Meesho, else Unknown (case-insensitive, untrimmed)."""
    u = F.upper(sku)
    return (
        F.when(u.contains("FNSKU") | (F.length(sku) == 10), AMAZON)
        .when(u.contains("FSN"), FLIPKART)
        .when(u.contains("MEESHO"), MEESHO)
        .otherwise(UNKNOWN)
    )


def platform_from_filename(path: Column) -> Column:
    """Display hint from an uploaded file's name; never overrides header detection."""
    n = F.lower(file_name_of(path))
    return (
        F.when(_contains_any(n, ("amazon", "fnsku")), AMAZON)
        .when(_contains_any(n, ("flipkart", "fk")), FLIPKART)
        .when(n.contains("meesho"), MEESHO)
        .otherwise(UNKNOWN)
    )


def product_category(name: Column) -> Column:
    """Category from substrings of the lower-cased name; NULL names are General."""
    n = F.lower(name)
    expr = None
    for category, words in CATEGORY_KEYWORDS:
        cond = _contains_any(n, words)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(DEFAULT_CATEGORY)


def stock_status(current: Column, buffer: Column) -> Column:
    """Critical below the buffer, Low below twice the buffer, else Normal."""
    return (
        F.when(current < buffer, "Critical")
        .when(current < buffer * 2, "Low")
        .otherwise("Normal")
    )


def stock_tier(stock: Column) -> Column:
    """Low below 50, Medium below 100, else High."""
    return F.when(stock < 50, "Low").when(stock < 100, "Medium").otherwise("High")


def stock_badge(stock: Column) -> Column:
    """Inventory badge: negative, out of stock (exactly 0), low (< 10) or in stock."""
    return (
        F.when(stock < 0, "Negative Stock")
        .when(stock == 0, "Out of Stock")
        .when(stock < 10, "Low Stock")
        .otherwise("In Stock")
    )
