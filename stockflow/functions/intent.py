"""Tag dashboard questions with the report they ask for, by ordered keyword rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNRESOLVED = "unresolved"

# Keyword rules, tested in order on the lower-cased question; the first match wins.
# (intent, chart type, title, any-of keywords)
INTENT_RULES = (
    ("below_buffer", "table", "Low Stock Products", ("low stock", "stock level", "inventory")),
    ("platform_sales", "pie", "Sales by Platform (Last 30 Days)",
     ("platform", "amazon", "flipkart", "meesho")),
    ("negative_stock", "table", "Products with Negative Stock", ("negative", "shortage")),
    ("movement_summary", "stacked_bar", "Inventory Movements (Last 7 Days)", ("movement", "flow")),
)
# Rule one needs a ranking word and a sales word; a ranking word alone is unresolved.
RANKING_WORDS = ("top", "best", "highest", "most")
SALES_WORDS = ("selling", "sold", "sales")
TOP_SELLING = ("top_selling", "bar", "Top Selling Products (Last 30 Days)")
FALLBACK = ("table_stats", "metric", "Total Products")


def _any(c: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


def _tag(intent, chart, title) -> Column:
    return F.struct(
        F.lit(intent).alias("intent"),
        F.lit(chart).cast("string").alias("chart_type"),
        F.lit(title).cast("string").alias("title"),
    )


def question_intent(question: Column) -> Column:
    """struct<intent, chart_type, title> for a question; NULL questions are unresolved."""
    q = F.lower(question)
    expr = F.when(question.isNull(), _tag(UNRESOLVED, None, None)).when(
        _any(q, RANKING_WORDS),
        F.when(_any(q, SALES_WORDS), _tag(*TOP_SELLING)).otherwise(_tag(UNRESOLVED, None, None)),
    )
    for intent, chart, title, words in INTENT_RULES:
        expr = expr.when(_any(q, words), _tag(intent, chart, title))
    return expr.otherwise(_tag(*FALLBACK))


# The simple rules: one keyword is enough, the first match wins, and every question gets a report.
SIMPLE_RULES = (
    ("top_selling", "bar", "Top Selling Products", ("top", "selling", "best")),
    ("inventory_status", "table", "Inventory Status", ("stock", "inventory")),
    ("platform_sales", "pie", "Sales by Platform", ("platform", "amazon", "flipkart")),
    ("category_performance", "bar", "Performance by Category", ("performance", "category")),
)
SIMPLE_FALLBACK = ("top_stocked", "table", "Product Overview")


def simple_question_intent(question: Column) -> Column:
    """struct<intent, chart_type, title> for a question by the simple rules; NULL for NULL."""
    tag = _tag(*SIMPLE_FALLBACK)
    for intent, chart, title, words in reversed(SIMPLE_RULES):
        tag = F.when(_any(F.lower(question), words), _tag(intent, chart, title)).otherwise(tag)
    return F.when(question.isNotNull(), tag)
