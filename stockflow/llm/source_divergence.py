"""How far the sources of a language differ in their use of words.

Each source gives every kept term of its language a smoothed share in billionths. Two sources differ
by the sum of the differences of their shares over all kept terms. Most sources lack most terms, and
all terms that a source lacks have one share there (`none`). So the sum starts as if both sources
lacked all terms, and is then put right:

- once for the terms of either source, as if the other lacked them; terms with equal shares count
  together;
- once for the terms that both have. For this, each term's row lists its sources with their shares,
  frequent sources first, and rows form a frequent-pattern tree: rows that begin alike share a path.
  A correction for a node and one of its ancestors is made once for all rows that pass both.

Rows are dealt to tasks in sorted order. So a task holds only the tree's current path and corrects a
node when the path leaves it; parts of a tree in different tasks add up. All sums are whole numbers.

Null texts, languages and sources count as empty ones. A source without terms is still compared.
Repeated rows count each time. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.sources.store import output_root

#: Documents of a language that a term must occur in, and what is added to each count.
LEAST_DOCUMENTS, SMOOTHING = 30, 5
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Every ASCII byte but letters parts terms; A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Terms that a task counts, and corrections that it holds, before it hands them on.
HELD_TERMS, HELD_CORRECTIONS = 200_000, 500_000
TALLY = "lang string, source string, term string, uses long, documents long"
CORRECTIONS = "lang string, rank int, other int, value long"


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term by language and source; each source has a row without term."""
    uses, documents = defaultdict(Counter), defaultdict(Counter)

    def rows() -> pa.RecordBatch:
        found = [(*group, term and term.decode(), n, documents[group][term])
                 for group, terms in uses.items() for term, n in terms.items()]
        uses.clear()
        documents.clear()
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            zip(*found), (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
            ["lang", "source", "term", "uses", "documents"])

    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            group = (lang.as_py() or "", source.as_py() or "")
            terms = (text.as_py() or "").encode().translate(TERM_BYTES).split()
            uses[group].update(terms)
            uses[group][None] = 0
            documents[group].update(set(terms))
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield rows()
    if uses:
        yield rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """Uses and documents of each term by lang and source; the term is null in one row for each source."""
    return docs.select("lang", "source", "text").mapInArrow(_tallies, TALLY).groupBy("lang", "source", "term").agg(
        F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def share(uses: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1."""
    whole = (uses + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    parts = (total + SMOOTHING * terms).cast("decimal(19,0)")
    return 1 + F.call_function("div", whole, parts)


def correct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that two sources share change in the sums, from sorted rows of one tree.

    A row has a language, its path (rank of the source, share, share of terms it lacks) and the
    number of terms with this path.
    """
    path = np.zeros((0, 3), np.int64)
    passed = np.zeros(0, np.int64)
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    lang, size = None, 0

    def leave(depth: int) -> None:
        """Correct the nodes below `depth` against all of their ancestors and take them off the path."""
        nonlocal size
        passed[depth:] = np.cumsum(passed[depth:][::-1])[::-1]
        if depth:
            passed[depth - 1] += passed[depth] if depth < len(passed) else 0
        rank, at, none = (path[depth:, i, None] for i in range(3))
        ranks, ats, nones = path.T
        change = np.abs(ats - at) - np.abs(ats - none) - np.abs(nones - at) + np.abs(nones - none)
        node, ancestor = np.nonzero(np.arange(len(path)) < np.arange(depth, len(path))[:, None])
        held.append((rank[node, 0], ranks[ancestor], change[node, ancestor] * passed[depth:][node]))
        size += len(node)

    def summed() -> pa.RecordBatch:
        nonlocal size
        rank, other, value = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((other, rank))
        rank, other = rank[order], other[order]
        first = np.flatnonzero(np.append(True, (rank[1:] != rank[:-1]) | (other[1:] != other[:-1]))[:len(rank)])
        value = np.add.reduceat(value[order], first) if len(first) else value
        held.clear()
        size = 0
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(first), pa.string()), pa.array(rank[first].astype(np.int32)),
             pa.array(other[first].astype(np.int32)), pa.array(value)], ["lang", "rank", "other", "value"])

    for batch in batches:
        langs, paths, terms = batch.columns
        nodes = paths.flatten()
        nodes = np.stack([nodes.field(i).to_numpy().astype(np.int64) for i in range(3)], axis=1)
        ends = np.cumsum(paths.value_lengths().to_numpy())
        for name, end, start, count in zip(langs.to_pylist(), ends, np.append(0, ends), terms.to_pylist()):
            row = nodes[start:end]
            common = min(len(row), len(path)) if name == lang else 0
            differ = np.flatnonzero((row[:common] != path[:common]).any(axis=1))
            depth = int(differ[0]) if len(differ) else common
            if depth < len(path):
                leave(depth)
            if held and (name != lang or size > HELD_CORRECTIONS):
                yield summed()
            lang = name
            path = np.concatenate([path[:depth], row[depth:]])
            passed = np.concatenate([passed[:depth], np.zeros(len(row) - depth, np.int64)])
            passed[-1] += count
    if len(path):
        leave(0)
    if held:
        yield summed()


def _against_all(sources: DataFrame, cells: DataFrame) -> DataFrame:
    """For each source and every other one of its language: value if they share no term.

    A source's terms are counted by share first. How far these are from another source's `none` then
    follows from sums over the sorted shares, without a row for each share and source.
    """
    shares = cells.groupBy("lang", "rank", "share").agg(F.count("*").alias("terms")).groupBy("lang", "rank").agg(
        F.sort_array(F.collect_list(F.struct("share", "terms"))).alias("shares"))
    nones = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "none"))).alias("others"))
    joined = sources.join(nones, "lang").join(shares, ["lang", "rank"], "left").select(
        "lang", "rank", "none", "kept", "shares", "others")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, terms = np.array([(x["share"], x["terms"]) for x in row["shares"] or []], np.int64).reshape(-1, 2).T
                other, none = np.array([(x["rank"], x["none"]) for x in row["others"]], np.int64).T
                below = np.searchsorted(at, none)
                count, total = (np.append(0, np.cumsum(x)) for x in (terms, terms * at))
                apart = none * count[below] - total[below] + (total[-1] - total[below]) - none * (count[-1] - count[below])
                alone = np.abs(none - row["none"])
                own = apart - count[-1] * alone
                for value, pair in ((own + row["kept"] * alone, (np.full(len(other), row["rank"]), other)),
                                    (own, (other, np.full(len(other), row["rank"])))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["lang"]] * len(other), pa.string()), *[pa.array(x.astype(np.int32)) for x in pair],
                         pa.array(value)], ["lang", "rank", "other", "value"])

    return joined.mapInArrow(compare, CORRECTIONS).where("rank <> other")


def divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) in two parts.

    Part "pair" compares a source with each other one of its language, the most different first.
    Part "term" lists the terms that a source uses more than its language does, up to `top_terms`.
    """
    output_root(docs.sparkSession)
    counts = term_counts(docs).checkpoint()
    kept = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("uses").alias("all_uses")).where(
        F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term", "all_uses")
    used = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "uses", "all_uses").checkpoint()
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    langs = used.select("lang", "term", "all_uses").distinct().groupBy("lang").agg(
        F.count("*").alias("kept"), F.sum("all_uses").alias("lang_total"))
    sources = (counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
               .join(langs, "lang", "left").fillna(0, ["total", "kept", "lang_total"])
               .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("total"), "source")))
               .withColumn("none", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0))
               .checkpoint())
    cells = used.join(sources, ["lang", "source"]).withColumn(
        "share", share(F.col("uses"), F.col("total"), F.col("kept")))
    rows = cells.groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("rank", "share", "none"))).alias("path")).groupBy("lang", "path").agg(
        F.count("*").alias("terms"))
    shared = rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(
        correct_paths, CORRECTIONS)
    both = shared.union(shared.select("lang", "other", "rank", "value")).union(_against_all(sources, cells))
    names = [sources.select("lang", F.col("rank").alias(x), F.col("source").alias(y))
             for x, y in (("rank", "source"), ("other", "item"))]
    pairs = both.groupBy("lang", "rank", "other").agg(F.sum("value").alias("value")).join(
        names[0], ["lang", "rank"]).join(names[1], ["lang", "other"])
    more = (F.col("share") - share(F.col("all_uses"), F.col("lang_total"), F.col("kept"))).alias("value")
    terms = cells.select("lang", "source", F.col("term").alias("item"), more).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("part", F.lit(part)).withColumn("rank", F.row_number().over(order)).select(
        "lang", "source", "part", "item", "value", "rank") for part, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))
