"""Differences between sources against plain sums over all terms. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from stockflow.llm import source_divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def expected(rows, least, top):
    groups, documents = {}, {}
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // total for t in kept}

        own = {source: shares(counts) for source, counts in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(whole[t] - p[t], t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)
                        if part == "pair" or rank <= top]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_divergence_against_plain_sums(spark, monkeypatch, seed):
    monkeypatch.setattr(source_divergence, "LEAST_DOCUMENTS", 3)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 40)
    monkeypatch.setattr(source_divergence, "HELD_CORRECTIONS", 30)
    r = random.Random(seed)
    words = ["The", "the", "été", "Ünder", "a1b", "x-y", "ß", "日本", "Zed"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(r.choice(["en", "de", None]), r.choice(["s1", "s2", "s3", "s4", None, "é"]),
             " ".join(r.choice(words[:r.randint(1, 29)]) for _ in range(r.randint(0, 12)))) for _ in range(150)]
    rows += [("en", "silent", None), ("en", "silent", ""), ("fr", "alone", "rare words"), ("fr", "other", None)] + rows[:5]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "lang string, source string, text string, rank int").repartition(3)
    assert sorted(map(tuple, source_divergence.divergence(docs, top_terms=4).collect())) == expected(rows, 3, 4)
    assert source_divergence.divergence(docs.where("lang = 'none'")).count() == 0
