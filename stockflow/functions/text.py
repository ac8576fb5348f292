"""Column helpers for raw text cells: null tokens, numbers, names and patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that order exports use for "no value"; they read as NULL.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space as text tools strip it: ASCII controls and separators plus Unicode spaces.
WHITESPACE_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


_TOKEN_LIST = ", ".join("'" + t.replace("'", "\\'") + "'" for t in NULL_TOKENS)


def null_tokens_to_null(c: Column | str) -> Column:
    """NULL where the cell is one of the null tokens, else the cell unchanged. Given a
    column name, the test is one parsed expression (one call instead of one per token)."""
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({_TOKEN_LIST}) THEN NULL ELSE {name} END")
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_whitespace(c: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def parse_decimal(c: Column) -> Column:
    """The cell read as a decimal number (surrounding white space allowed), else NULL."""
    t = strip_whitespace(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def truncate_to_long(c: Column) -> Column:
    """A double truncated toward zero to bigint; NULL when out of range."""
    return c.try_cast("long")


def file_name_of(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(path, "/", -1)


def like_to_regex(term: str) -> str:
    """A regex for SQL LIKE '%term%' where '%' is any run, '_' any one character,
    and only ASCII letters compare without case."""
    out = []
    for ch in term:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isascii() and ch.isalpha():
            out.append(f"[{ch.lower()}{ch.upper()}]")
        else:
            out.append(re.escape(ch))
    return "(?s)^.*" + "".join(out) + ".*$"
