"""Text operators against the tokenizer libraries, brute force and their own laws.

All texts here are made up for the tests; some are broken or odd on purpose.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm import (
    decontamination, feistel_shards, host_reputation, order_minhash, parity_join, piece_encoding, quality_rules,
    quote_threads, repeated_spans, token_counts,
)
from stockflow.llm.components import components

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " ", "\n", "one", "ONE", "it's  fine", "don't'll\t\n x", "é中🎉\x00", "a▁b ▁▁c", "<|endoftext|>a<s>",
       "x" * 3000, "ab " * 800, "tail  ", "²ⅷ 12a!?"]


def texts(spark, values, *more):
    return spark.createDataFrame([(i, v, *more) for i, v in enumerate(values)],
                                 "doc_id long, text string" + ", size string" * len(more)).repartition(3)


def made_up(seed, documents=60):
    """Documents with shared passages, near copies and repeats."""
    r = random.Random(seed)
    passages = [[f"w{r.randint(0, 300)}" for _ in range(60)] for _ in range(6)]
    out = []
    for _ in range(documents):
        words = list(r.choice(passages)) if r.random() < 0.7 else []
        for _ in range(r.randint(0, 4)):
            words[r.randint(0, len(words)):0] = [f"v{r.randint(0, 9999)}"] * r.randint(1, 3)
        out.append(r.choice([" ", "\n", "  "]).join(words))
    return out


def test_token_counts_equal_the_library(spark):
    path = token_counts.default_tokenizer()
    library = Tokenizer.from_file(path)
    got = texts(spark, ODD).select("text", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    for row in got:
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_long_unbroken_text_outlasts_the_table(monkeypatch):
    for name, value in (("BATCH_BYTES", 3000), ("SLOTS", 1 << 13), ("MAX_TRANSITIONS", 4000)):
        monkeypatch.setattr(token_counts, name, value)
    r, path = random.Random(3), token_counts.default_tokenizer()
    values = ["".join(r.choice("abcdeE1") for _ in range(40_000)), "", "x" * 20_000, "plain words " * 900]
    library = Tokenizer.from_file(path)
    assert token_counts.TokenCounter(path)(values).tolist() == [
        len(library.encode(x, add_special_tokens=False).ids) for x in values]


def test_piece_ids_and_round_trip_equal_the_library(spark):
    path = piece_encoding.default_model()
    library = SentencePieceProcessor(model_file=path)
    docs = texts(spark, ODD, "clashing name").withColumn("ids", F.lit("clashing name"))
    rows = piece_encoding.encoded(docs, path, decode=True).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(ODD)))
    for row in rows:
        want = library.encode(ODD[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert (row.decoded, row.size) == (library.decode(want), "clashing name")
    assert piece_encoding.encoded(docs.limit(0), path).count() == 0


def test_item_windows_against_brute_force():
    r = random.Random(3)
    for _ in range(500):
        window, kinds = r.choice([2, 3, 4]), r.choice([2, 3, 5])
        draw = lambda n: [b"%d" % r.randint(0, kinds) for _ in range(r.randint(0, n))]
        items = [(str(i), draw(8)) for i in range(r.randint(1, 6))]
        words, hit, names = draw(25), set(), set()
        for name, item in items:
            size = min(window, len(item))
            for a in range(len(item) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == item[a:a + size]:
                        hit |= set(range(at, at + size))
                        names.add(name)
        runs, found = decontamination.ItemAutomaton(items, window).matches(words)
        assert ({i for a, b in runs for i in range(a, b)}, found) == (hit, names)


def test_contaminated_documents_go(spark):
    item = " ".join(f"q{i}" for i in range(60))
    items = spark.createDataFrame([(1, item), (None, None), (1, item)], "item_id long, text string")
    filler = " ".join(f"z{i}" for i in range(3000))
    left = decontamination.decontaminated(texts(spark, [item, f"a {filler} {item} end", "clean", None]), items)
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"a {filler} end", 2: "clean", 3: None}


def shingles(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_against_all_pairs(spark, seed):
    values = made_up(seed) + ODD
    sets = [shingles(x) for x in values]
    parts = list(range(len(values)))
    for b in range(len(values)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((parts[a], parts[b]))
                parts = [low if p == high else p for p in parts]
    got = parity_join.near_duplicates(texts(spark, values, "clashing name")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), parts[i]) for i in range(len(values))}


def test_repeated_and_null_keys_keep_their_links(spark):
    near = [" ".join(f"w{i}" for i in range(60)) + end for end in ("", " more")]
    rows = [(1, near[0]), (2, "another text of its own words"), (2, near[1]), (None, near[0]), (None, "alone with no key at all"), (2, near[1])]
    got = parity_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 56, 1), (2, 2, 2), (2, 57, 1), (2, 57, 1), (None, 56, 1), (None, 2, None)], key=str)


def test_texts_of_one_template_do_not_meet_in_pairs(spark, monkeypatch):
    met, linked = [], parity_join._linked
    monkeypatch.setattr(parity_join, "_distance", lambda: F.lit(0))
    monkeypatch.setattr(parity_join, "_linked", lambda pairs, sets: met.append(pairs.count()) or linked(pairs, sets))
    template = " ".join(f"t{i}" for i in range(200))
    values = [f"{template} " + " ".join(f"v{i}-{k}" for k in range(40)) + end for i in range(60) for end in ("", " more")]
    got = parity_join.near_duplicates(texts(spark, values)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i in range(len(values))}
    assert met[-1] < len(values)


@pytest.mark.parametrize("seed", range(3))
def test_components_against_merged_sets(spark, seed):
    r = random.Random(seed)
    links = [(r.randint(0, 60), r.randint(0, 60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(20)] + [(5, 5), (None, 7)]
    parts = {}
    for a, b in links:
        if a is not None and a != b:
            both = parts.setdefault(a, {a}) | parts.setdefault(b, {b})
            parts.update(dict.fromkeys(both, both))
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((node, min(part)) for node, part in parts.items())


def test_repeated_windows_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "GROUP_BYTES", 4000)
    values = made_up(5) + ODD
    first = {}
    words = [re.findall(WORD, x or "") for x in values]
    for i, w in enumerate(words):
        for a in range(len(w) - 12):
            first.setdefault(tuple(w[a:a + 13]), i)
    for row in repeated_spans.without_repeats(texts(spark, values, "clashing name")).collect():
        w = words[row.doc_id]
        gone = {a + k for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < row.doc_id for k in range(13)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert re.findall(WORD, row.text) == [x for i, x in enumerate(w) if i not in gone]


@pytest.mark.parametrize("count", [0, 1, 2, 17, 1000])
def test_shards_are_even_and_slots_gapless(spark, count):
    rows = spark.range(count).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("id"))
    got = feistel_shards.shuffled(rows, ["id"], 16).collect()
    slots = {}
    for row in got:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(got) == count and all(sorted(x) == list(range(len(x))) for x in slots.values())
    sizes = [len(slots.get(i, [])) for i in range(16)]
    assert max(sizes) - min(sizes) <= 1


def test_fingerprints_follow_order_and_repeats(spark):
    words = [f"w{i}" for i in range(300)]
    values = {"same": " ".join(words), "edited": " ".join(words[:250] + ["x"] * 50), "turned": " ".join(words[150:] + words[:150]),
              "other": " ".join(f"o{i}" for i in range(300)), "empty": "", "null": None}
    rows = spark.createDataFrame(list(values.items()), "name string, text string").crossJoin(
        spark.createDataFrame([(values["same"],)], "base string"))
    near = order_minhash.likeness(*[order_minhash.fingerprint(F.col(c)) for c in ("text", "base")])
    got = {r.name: r.near for r in rows.select("name", near.alias("near")).collect()}
    assert got["same"] == 1 and got["edited"] > 0.4 > got["other"] == got["empty"] == got["null"] == 0
    assert got["turned"] < 1


def test_quality_rules_on_held_out_texts(spark):
    r = random.Random(1)
    good = lambda: " ".join(r.choice(["plain", "words", "of", "prose", "here"]) + str(r.randint(0, 99)) for _ in range(40))
    values = [good() if i % 2 else re.sub(" ", "$$$ ", good()) for i in range(200)] + [None, ""]
    docs = texts(spark, values)
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    scores = {x.doc_id: x.score for x in quality_rules.scored(docs, labels).collect()}
    assert len(scores) == len(values) and all(0 <= x <= 1 for x in scores.values())
    assert all((scores[i] >= 0.3) == bool(i % 2) for i in range(120, 200))
    assert {x.score for x in quality_rules.scored(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_sample_leaves_texts_where_they_are(spark):
    docs = texts(spark, ["one two", "three", None, "four"])
    labels = spark.createDataFrame([(0, 1), (0, 0), (1, 1), (9, 1)], "doc_id long, label int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = quality_rules.measured_sample(docs, labels)
        assert sorted(row.label for row in sample.collect()) == [0, 1]
        assert "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_urls_by_rule_and_reputation(spark):
    pages = spark.createDataFrame([("http://A.bad.org/x?q#f",), ("https://new.good.org",), ("ftp://x.net/es/1",), ("nothing",), (None,)],
                                  "url string")
    outcomes = spark.createDataFrame([("a.bad.org", 0.0, 50), ("b.good.org", 1.0, 50), ("b.good.org", None, 9)],
                                     "host string, good double, pages long")
    rules = [host_reputation.Rule("block", "net", "/es/"), host_reputation.Rule("allow", "x.net", "/es/1")]
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judged(pages, outcomes, rules).collect()}
    assert got == {
        "http://A.bad.org/x?q#f": ("a.bad.org", "/x", None, "block"), "https://new.good.org": ("new.good.org", "", None, "allow"),
        "ftp://x.net/es/1": ("x.net", "/es/1", "x.net/es/1", "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}


@pytest.mark.parametrize("outcomes, verdict", [([("a.org", 1.0), ("b.net", 1.0)], "allow"), ([("a.org", 0.0), ("b.net", 0.0)], "block"),
                                               ([], "allow")])
def test_uniform_outcomes(spark, outcomes, verdict):
    outcomes = spark.createDataFrame([(*x, 40) for x in outcomes], "host string, good double, pages long")
    pages = spark.createDataFrame([("http://a.org",), ("http://c.org",), ("http://d.com",)], "url string")
    assert {r.verdict for r in host_reputation.judged(pages, outcomes, []).collect()} == {verdict}


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("com", "example.com"), "shop.example.co.uk": ("co.uk", "example.co.uk"), "x.de": ("de", "x.de"),
             "co.uk": ("co.uk", "co.uk"), "a.com.net": ("net", "com.net"), "": ("", ""), "local": ("local", "local")}
    rows = spark.createDataFrame([(x,) for x in hosts], "host string").select(
        "host", host_reputation.suffix_of(F.col("host")), host_reputation.domain_of(F.col("host"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == hosts


def test_posterior_rates_against_plain_arithmetic(spark):
    r = random.Random(2)
    counts = {f"h{i}.d{i % 7}.{'org' if i % 2 else 'net'}": (r.randint(1, 40), r.random()) for i in range(40)}
    outcomes = spark.createDataFrame([(h, g, n) for h, (n, g) in counts.items()], "host string, good double, pages long")

    def shrink(groups):  # name: (pages, good, prior)
        chance = {x: p * (1 - p) for x, (_, _, p) in groups.items()}
        apart = sum(n * (g / n - p) ** 2 for n, g, p in groups.values()) - sum(chance.values())
        alike = sum((n - 1) * chance[x] for x, (n, _, _) in groups.items()) / apart - 1
        worth = min(max(alike, 1.0), 1000.0) if alike > 0 else 1000.0
        return {x: (g + worth * p) / (n + worth) for x, (n, g, p) in groups.items()}

    def total(length):
        sums = {}
        for host, (n, g) in counts.items():
            name = ".".join(host.split(".")[-length:])
            sums[name] = (sums.get(name, (0, 0))[0] + n, sums.get(name, (0, 0))[1] + n * g)
        return sums

    overall = (sum(n * g for n, g in counts.values()) + 1) / (sum(n for n, _ in counts.values()) + 1)
    rates = {"": overall}
    for length in (1, 2, 3):
        rates = shrink({x: (n, g, rates[".".join(x.split(".")[1:])]) for x, (n, g) in total(length).items()})
    got = {x.host: x.rate for x in host_reputation.host_rates(outcomes)[3].collect()}
    assert got == pytest.approx(rates)


def test_quotes_lead_back_to_conversations(spark):
    # Made-up mails.
    mails = spark.createDataFrame([
        ("a", 1, "Shall we meet?\nOn Monday."), ("b", 2, "> shall we   meet\nYes."),
        ("c", 3, "> > Shall we meet?\n> Yes.\nGood."), ("d", 4, "> never written\nHello"), ("e", 5, None)],
        "id string, sent int, text string")
    got = {r.id: (r.parent, r.conversation, r.depth, r.reply) for r in quote_threads.conversations(mails).collect()}
    assert got == {"a": (None, "a", 0, "Shall we meet?\nOn Monday."), "b": ("a", "a", 1, "Yes."), "c": ("b", "a", 2, "Good."),
                   "d": (None, "d", 0, "Hello"), "e": (None, "e", 0, None)}


def test_common_answers_and_wrapped_quotes_find_their_conversation(spark):
    # Made-up mails.
    mails = spark.createDataFrame([
        ("a1", 1, "The report is done."), ("a2", 2, "> The report is done.\nThanks"),
        ("b1", 3, "The door is mended."), ("b2", 4, "> The door is mended.\nThanks"),
        ("b3", 5, "> > The door is mended.\n> Thanks\nWelcome"),
        ("c2", 6, "> The door is mended.\nThanks\nKim"), ("c3", 7, "> > The report\n> > is done.\n> Thanks\nSure"),
        ("b4", 8, "> > > The door is mended.\n> > Thanks\n> Welcome\nBye"),
        ("d1", 9, "One long line that a mail program\nbreaks elsewhere"),
        ("d2", 10, "> One long line that\n> a mail program breaks\n> elsewhere\nSo it does"),
        ("e1", 11, "Thanks"), ("e2", 12, "> Thanks\nWhat for?"),
        ("f3", 13, "> > The door is mended.\n> Kim\nHello Kim")], "id string, sent int, text string")
    got = {r.id: r.parent for r in quote_threads.replies(mails).collect()}
    assert got == {"a2": "a1", "b2": "b1", "b3": "b2", "c2": "b1", "c3": "a2", "b4": "b3", "d2": "d1", "e2": "e1", "f3": "c2"}


def test_long_conversations_keep_their_depth(spark):
    # Made-up mails.
    mails = spark.createDataFrame([(i, i, f"> line {i - 1}\nline {i}" if i else "line 0") for i in range(21)],
                                  "id long, sent int, text string")
    got = {r.id: (r.conversation, r.depth, r.position) for r in quote_threads.conversations(mails).collect()}
    assert got == {i: (0, i, i + 1) for i in range(21)}


def test_replies_are_numbered_after_what_they_answer(spark):
    # Made-up threads with branches, as (parent, conversation, depth) by id.
    r, threads = random.Random(3), {}
    for i in range(200):
        parent = r.choice([None, *threads, *threads]) if threads else None
        threads[i] = (parent, *((i, 0) if parent is None else (threads[parent][1], threads[parent][2] + 1)))
    mails = [(i, i // 3, threads[i][1], threads[i][2]) for i in threads]
    got = quote_threads.in_reply_order(spark.createDataFrame(mails, "id long, sent long, conversation long, depth int")).collect()
    want = {}
    for i, sent, conversation, depth in mails:
        want[i] = 1 + sum(c == conversation and (d, s, j) < (depth, sent, i) for j, s, c, d in mails)
    assert {x.id: x.position for x in got} == want


def test_messages_may_have_columns_named_like_results(spark):
    # Made-up mails; one has no id.
    mails = spark.createDataFrame([("a", 1, "Hello", 9, "x", "y"), ("b", 2, "> Hello\nHi", 9, "x", "y"), (None, 3, None, 9, "x", "y")],
                                  "id string, sent int, text string, depth int, parent string, top string")
    got = quote_threads.conversations(mails)
    assert sorted(got.columns) == sorted(["id", "sent", "text", "top", *quote_threads.RESULTS])
    assert {x.id: (x.parent, x.depth, x.position, x.top) for x in got.collect()} == {
        "a": (None, 0, 1, "y"), "b": ("a", 1, 2, "y"), None: (None, 0, 1, "y")}


def test_models_are_found_by_environment():
    assert os.path.exists(piece_encoding.default_model()) and os.path.exists(token_counts.default_tokenizer())
