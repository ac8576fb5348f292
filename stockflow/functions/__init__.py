"""Column -> Column functions: text cells, labels, derived fields and question intents."""

from stockflow.functions.calc import (
    add_calculated_fields, profit_margin, revenue, round2, stock_change, stock_change_pct,
    trailing_days,
)
from stockflow.functions.intent import question_intent
from stockflow.functions.labels import (
    platform_from_filename, platform_from_sku, product_category, stock_badge, stock_status,
    stock_tier,
)
from stockflow.functions.text import (
    NULL_TOKENS, file_name_of, like_to_regex, null_tokens_to_null, parse_decimal,
    strip_whitespace, truncate_to_long,
)

__all__ = [
    "NULL_TOKENS", "add_calculated_fields", "file_name_of", "like_to_regex",
    "null_tokens_to_null", "parse_decimal", "platform_from_filename", "platform_from_sku",
    "product_category", "profit_margin", "question_intent", "revenue", "round2",
    "stock_badge", "stock_change", "stock_change_pct", "stock_status", "stock_tier",
    "strip_whitespace", "truncate_to_long",
]
