"""Find secrets in texts: keywords first, then patterns at the keywords, then checksums.

An Aho-Corasick automaton passes once over a text, whatever the number of keywords. Patterns are
tried only where a keyword begins, so text without keywords costs no pattern. Long hexadecimal runs
have no keyword of their own; the first HEX_START digits of any run serve as one.

Kinds:
- assign: a value given to a password, secret, token or API key, like `token: abc...`
- access: access key ids that begin with AKIA
- hex: long runs of lower-case hexadecimal digits
- checked: tokens that carry a checksum of themselves, which holds

Each kind's matches are the leftmost that don't overlap; too short ones are dropped after that.
Spans of different kinds may overlap. Places are code points from the start, ends exclusive. Null
and empty texts have no spans.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "checked")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of tokens that end in the checksum of their middle part.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
HEX_START = 4
#: What a kind's match looks like from its keyword on, the group that must be long, and how long.
PATTERNS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
    "checked": (re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), 1, 36),
}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<kind: string, start: int, end: int>>"


def checksum(text: str) -> str:
    """CRC-32 of a token's middle part as six digits of base 62."""
    value, out = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit] + out
    return out


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Kind and length of each keyword in lower case."""
    automaton = ahocorasick.Automaton()
    keywords = [("assign", x) for x in ASSIGN_WORDS] + [("access", "akia")] + [("checked", x) for x in CHECKED_PREFIXES]
    keywords += [("hex", "".join(x)) for x in product("0123456789abcdef", repeat=HEX_START)]
    for kind, word in keywords:
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start and then in the order of KINDS."""
    if not text:
        return []
    data = text.encode()
    # One character for each byte: fast to scan, and A-Z are the only letters that change case.
    plain, lower = data.decode("latin-1"), data.lower().decode("latin-1")
    free = dict.fromkeys(KINDS, 0)
    found = []
    for last, (kind, length) in _automaton().iter(lower):
        start = last + 1 - length
        if start < free[kind]:
            continue
        pattern, group, least = PATTERNS[kind]
        if match := pattern.match(plain, start):
            free[kind] = match.end()
            value = match[group]
            if len(value) >= least and (kind != "checked" or checksum(value[:-6]) == value[-6:]):
                found.append((start, KINDS.index(kind), match.end()))
    found.sort()
    if len(data) == len(text):
        return [(KINDS[kind], start, end) for start, kind, end in found]
    places, at, points = {}, 0, 0
    for place in sorted({x for start, _, end in found for x in (start, end)}):
        points += len(data[at:place].decode())
        places[place], at = points, place
    return [(KINDS[kind], places[start], places[end]) for start, kind, end in found]


def secret_spans(text: Column) -> Column:
    """The secrets of each text as an array of (kind, start, end)."""
    @F.pandas_udf(f"found {SPANS}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"found": [spans(x) for x in texts]})

    return scan(text)["found"]


def listed(found: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of these kinds as text: kind:start:end, joined by commas."""
    chosen = F.filter(found, lambda x: x["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_of(found: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")
