"""Column functions at their thresholds and edge cases."""

import pytest
from pyspark.sql import functions as F

from stockflow.functions import (
    like_to_regex, null_tokens_to_null, parse_decimal, platform_from_filename,
    platform_from_sku, product_category, profit_margin, stock_badge, stock_change_pct,
    stock_status, stock_tier,
)

STOCKS = [-1, 0, 1, 4, 5, 9, 10, 49, 50, 99, 100]


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def evaluate(spark, values, typ, fn):
    df = one_col(spark, values, typ)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_stock_tier_and_badge(spark):
    assert evaluate(spark, STOCKS, "bigint", stock_tier) == [
        "Low"] * 8 + ["Medium", "Medium", "High"]
    assert evaluate(spark, STOCKS, "bigint", stock_badge) == [
        "Negative Stock", "Out of Stock", "Low Stock", "Low Stock", "Low Stock", "Low Stock",
        "In Stock", "In Stock", "In Stock", "In Stock", "In Stock"]
    assert evaluate(spark, [0.5], "double", stock_badge) == ["Low Stock"]


def test_stock_status_against_buffer(spark):
    df = spark.createDataFrame([(4, 5), (5, 5), (9, 5), (10, 5), (-1, 0), (0, 0)], "c bigint, b bigint")
    got = [r[0] for r in df.select(stock_status(F.col("c"), F.col("b"))).collect()]
    assert got == ["Critical", "Low", "Low", "Normal", "Critical", "Normal"]


def test_platform_guesses(spark):
    codes = ["X001FNSKU9", "abcdefghij", "fsn-123", "my-meesho-1", "plain", "ABCDEFGHI "]
    assert evaluate(spark, codes, "string", platform_from_sku) == [
        "Amazon", "Amazon", "Flipkart", "Meesho", "Unknown", "Amazon"]
    names = ["a/b/Amazon_orders.csv", "x/FK week.csv", "MEESHO.csv", "orders.csv", "fnsku.csv"]
    assert evaluate(spark, names, "string", platform_from_filename) == [
        "Amazon", "Flipkart", "Meesho", "Unknown", "Amazon"]


def test_product_category_substrings(spark):
    names = ["Earphone Case", "Leather Bag", "open notebook", "USB Cable", None, "Lamp"]
    assert evaluate(spark, names, "string", product_category) == [
        "Electronics", "Accessories", "Office", "Electronics", "General", "General"]


def test_parse_decimal_and_tokens(spark):
    cells = [" 12 ", "12.5", "1e2", "1,200", "NA", "abc", "₹49", "", None, "-3", "\t7\t", "NaN"]
    assert evaluate(spark, cells, "string", parse_decimal) == [
        12.0, 12.5, 100.0, None, None, None, None, None, None, -3.0, 7.0, None]
    assert evaluate(spark, ["NA", "#N/A", "x", "", " "], "string", null_tokens_to_null) == [
        None, None, "x", None, " "]


def test_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (5.0, 0.0)], "cost double, price double")
    got = [r[0] for r in df.select(profit_margin(F.col("cost"), F.col("price"))).collect()]
    assert got == [100.0, 66.67, None]
    df = spark.createDataFrame([(1015, 100000), (5, 0)], "cur bigint, op bigint")
    got = [r[0] for r in df.select(stock_change_pct(F.col("cur") + F.col("op"), F.col("op"))).collect()]
    assert got == [1.01, None]


@pytest.mark.parametrize("term,text,hit", [
    ("cover", "Phone COVER", True), ("c_ver", "cover", True), ("c%r", "cover", True),
    ("É", "é", False), ("x", "cover", False), ("", "anything", True),
])
def test_like_pattern(term, text, hit):
    import re
    rx = like_to_regex(term)
    assert bool(re.match(rx.replace("(?s)", ""), text, re.S)) == hit
