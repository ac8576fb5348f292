"""Secret scans against patterns run over whole texts. All secrets here are made up."""

import random
import re

from pyspark.sql import functions as F

from stockflow.llm import secret_scan

#: A made-up token whose last six digits are the checksum of those before.
BODY = "madeUpForTheTest00000000000000"
CHECKED = f"ghp_{BODY}{secret_scan.checksum(BODY)}"
PLAIN = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
               r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}


def expected(text):
    found = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, group, least)) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_against_plain_patterns():
    r = random.Random(7)
    parts = ["password", "Passwd", "SECRET", "toKen", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "akia", "ABCD1234",
             "0123456789abcdef", "deadbeef", "DEADBEEF", "é", "ſecret", "toKen", "\n", "x", "long-value_1", "日本", "a" * 40]
    texts = [None, "", "token", "token=" + "x" * 7, "token=" + "x" * 8, "f" * 31, "f" * 100_000, "token:" * 20_000]
    texts += ["".join(r.choice(parts) for _ in range(r.randint(1, 25))) for _ in range(5000)]
    assert all(secret_scan.spans(x) == expected(x) for x in texts)
    assert sum(map(len, map(expected, texts))) > 1000


def test_only_tokens_with_a_right_checksum_count(spark):
    wrong = CHECKED[:-1] + ("0" if CHECKED[-1] != "0" else "1")
    texts = [f"é {CHECKED} {wrong}", f"token={CHECKED}", CHECKED + "x", None]
    found = secret_scan.secret_spans(F.col("text"))
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "id int, text string").select(
        "id", secret_scan.listed(found).alias("all"), secret_scan.listed(found, ("assign",)).alias("base")).collect()
    assert {r.id: (r.all, r.base) for r in rows} == {
        0: ("checked:2:42", ""), 1: ("assign:0:46,checked:6:46", "assign:0:46"), 2: ("", ""), 3: ("", "")}
