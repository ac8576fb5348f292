"""Near-duplicate join on word shingles with parity sketches.

A text's set holds its distinct runs of SHINGLE words. Each member of a set flips one bit of a
sketch, so the Hamming distance of two sketches is at most the number of members that only one set
has. Sets with a similarity of 0.8 differ in at most a ninth of their summed sizes. So sketches are
cut into more lanes than similar sets of a size band can differ in, and two similar sets must agree
in a whole lane (pigeonhole). Lanes are long and sparse; a hash stands for the bits of each.

1. Equal sets become one node, so exact copies cost nothing further.
2. Nodes whose lanes are found elsewhere are kept. One with more lanes of its own than it may
   differ in has no partner and goes, however common its remaining lanes are.
3. In each lane, all nodes are verified against the one with the fewest lanes of its own, usually
   the original of a family of copies. Links give components.
4. What this leaves apart is compared across components only: each node of the smaller component
   looks up as many of its rarest lanes as a partner must share one of. Short sketches sort out
   most pairs before sets are compared. So no link between components is lost, and no group of
   copies is expanded into its pairs.
5. Texts of one template share their lanes without being similar. What no other component has counts
   against a node: over a fifth of its members rule out any partner there, and two nodes don't meet
   if both together have more to themselves than similar sets may differ in.

Null, empty and blank texts have an empty set and link to nothing. A text of fewer words is one
shingle. Repeated rows are copies like others. Rows may share a key without sharing a text; each is
placed by its own text. A null key never names a component that has other keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.components import components
from stockflow.llm.words import WHITE_SPACE, byte_table, mixed, slices, span_hashes, windows, WORD_BASE
from stockflow.sources.store import output_root

SHINGLE = 5
#: Sets below this size get a lane for each member.
SMALL = 32
BAND_BITS = 5
SKETCH_BITS = 512
#: Lane keys that one task compares.
BUCKET_KEYS = 1_000_000
#: Nodes whose lanes a task remembers to have sent.
SENT_NODES = 200_000
LANES = "bucket int, keys array<long>, nodes array<long>"


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By slices of texts: first row, set sizes, and all members in row order."""
    for row, offsets, hashes, _ in slices(texts, byte_table(WHITE_SPACE, lower=True)):
        count = np.diff(offsets)
        owner = np.repeat(np.arange(len(count)), count)
        runs = windows(hashes, SHINGLE)
        whole = owner[:len(runs)] == owner[len(hashes) - len(runs):]
        short = np.flatnonzero((count > 0) & (count < SHINGLE))
        owners = np.concatenate([owner[:len(runs)][whole], short])
        members = np.concatenate([runs[whole], span_hashes(hashes, offsets[short], offsets[short + 1], WORD_BASE)])
        order = np.lexsort((members, owners))
        owners, members = owners[order], members[order]
        new = np.ones(len(owners), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (members[1:] != members[:-1])
        yield row, np.bincount(owners[new], minlength=len(count)), members[new]


def _by_set(ufunc: np.ufunc, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A reduction over each non-empty set."""
    filled = sizes[sizes > 0]
    return ufunc.reduceat(values, np.cumsum(filled) - filled) if len(filled) else values[:0]


def _nodes(sizes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """An id for each non-empty set that only its members decide."""
    return mixed(_by_set(np.add, mixed(members), sizes)).view(np.int64)


def _places(sizes: np.ndarray, members: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lane of each member behind the row of its set in one number, the member, and bands by row.

    Bands end at powers of two. With `lower`, sets that may resemble some of the band below get
    lanes as if they belonged to it.
    """
    band = np.frexp(np.maximum(sizes, 1))[1] - lower
    chosen = (sizes > 0) & ((sizes <= 1.25 * 2.0 ** band) if lower else True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    taken = chosen[owner]
    owner, members = owner[taken], members[taken]
    limit = 2 ** band[owner]
    differ = (limit - 1) // 4 + 1
    lanes = np.where(limit <= SMALL, members >> np.uint64(32), members % (differ * 3 // 2).astype(np.uint64))
    return (owner.astype(np.uint64) << np.uint64(32)) | lanes, members, band


def _lane_count(sizes: np.ndarray, members: np.ndarray, lower: bool) -> np.ndarray:
    """Number of used lanes of each set."""
    used = np.unique(_places(sizes, members, lower)[0]) >> np.uint64(32)
    return np.bincount(used.astype(np.int64), minlength=len(sizes))


def _lanes(sizes: np.ndarray, members: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all used lanes with the rows of their sets; a key's last bits name the size band."""
    place, members, band = _places(sizes, members, lower)
    order = np.argsort(place, kind="stable")
    place, members = place[order], mixed(members[order])
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else order
    bits = np.bitwise_xor.reduceat(members, first) if len(first) else members
    lane, owner = place[first] & np.uint64(2**32 - 1), (place[first] >> np.uint64(32)).astype(np.int64)
    keys = mixed(bits ^ mixed(lane + np.uint64(1))) >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS)
    return (keys | band[owner].astype(np.uint64)).view(np.int64), owner


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and hash of each text, set size, node (null for an empty set), and used lanes in the own
    band and the one below."""
    for batch in batches:
        for row, sizes, members in _sets(_column(batch, "text")):
            nodes = np.zeros(len(sizes), np.int64)
            nodes[sizes > 0] = _nodes(sizes, members)
            used = [_lane_count(sizes, members, lower) for lower in (False, True)]
            yield pa.RecordBatch.from_arrays(
                [*[_column(batch, x).slice(row, len(sizes)) for x in ("key", "hash")], pa.array(sizes),
                 pa.array(nodes, mask=sizes == 0), *map(pa.array, used)], ["key", "hash", "size", "node", "own", "below"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each set, and a short parity sketch in which each of them flips one bit."""
    for batch in batches:
        for row, sizes, members in _sets(_column(batch, "text")):
            bits = np.repeat(np.arange(len(sizes)), sizes) * SKETCH_BITS + (members % SKETCH_BITS).astype(np.int64)
            flips = np.bincount(bits, minlength=len(sizes) * SKETCH_BITS).astype(np.uint8) & 1
            columns = [_list_column(np.cumsum(sizes), members.view(np.int64)),
                       _list_column(np.arange(1, len(sizes) + 1) * (SKETCH_BITS // 64), np.packbits(flips).view(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [_column(batch, "node").slice(row, len(sizes)), *columns], ["node", "members", "sketch"])


def _list_column(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _listed(buckets: int, keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with its lane keys and their nodes."""
    bucket = ((keys.view(np.uint64) >> np.uint64(BAND_BITS)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    present, counts = np.unique(bucket, return_counts=True)
    lists = [_list_column(np.cumsum(counts), x[order]) for x in (keys, nodes)]
    return pa.RecordBatch.from_arrays([pa.array(present), *lists], ["bucket", "keys", "nodes"])


def _lane_lists(buckets: int):
    """Lanes by bucket. A task sends those of equal sets once, so copies hardly add to a lane."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for _, sizes, members in _sets(_column(batch, "text")):
                named = np.zeros(len(sizes), np.int64)
                named[sizes > 0] = _nodes(sizes, members)
                fresh = np.zeros(len(sizes), bool)
                fresh[np.unique(named, return_index=True)[1]] = True
                fresh &= (sizes > 0) & [x not in sent for x in named.tolist()]
                if len(sent) > SENT_NODES:
                    sent.clear()
                sent.update(named[fresh].tolist())
                members, named, sizes = members[np.repeat(fresh, sizes)], named[fresh], sizes[fresh]
                found = [_lanes(sizes, members, lower) for lower in (False, True)]
                yield _listed(buckets, np.concatenate([keys for keys, _ in found]),
                              np.concatenate([named[rows] for _, rows in found]))

    return listed


def _shared(table: pa.Table) -> pa.Table:
    """Lanes that several nodes have, with each of these nodes."""
    keys, nodes = (table[x].combine_chunks().flatten().to_numpy() for x in ("keys", "nodes"))
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])[:len(keys)]
    keys, nodes = keys[new], nodes[new]
    same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    shared = same[1:] | same[:-1] if len(keys) else np.zeros(0, bool)
    return pa.table({"key": keys[shared], "node": nodes[shared]})


def _distance() -> Column:
    """Bits in which sketch_a and sketch_b differ."""
    return F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, x: total + x)


def _side(rows: DataFrame, side: str, columns: list[str]) -> DataFrame:
    """The rows as one side of pairs: node becomes a or b, other columns get its name at the end."""
    return rows.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that their short sketches let through."""
    sides = [_side(sets, x, ["size", "sketch"]) for x in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(
        9 * _distance() <= F.col("size_a") + F.col("size_b")).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a similarity of 0.8 or more."""
    sides = [_side(sets, x, ["members"]) for x in ("a", "b")]
    common = F.size(F.array_intersect("members_a", "members_b"))
    union = F.size("members_a") + F.size("members_b") - common
    return pairs.join(sides[0], "a").join(sides[1], "b").where(100 * common >= 80 * union).select("a", "b")


def _room(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes (node, component) that may have a partner in another component, and their room.

    Members that no node of another component has are sure to differ. They may be a fifth of a set at
    most, and with a partner's a ninth of both sizes: the rooms of both must not add up below zero.
    """
    held = nodes.join(sets.select("node", "members"), "node").select(
        "node", "component", F.explode("members").alias("member"))
    inside = held.groupBy("member").agg(F.min("component").alias("least"), F.max("component").alias("top")).where(
        "least = top").select("member")
    alone = held.join(inside, "member").groupBy("node").agg(F.count("*").alias("alone"))
    return (nodes.join(alone, "node", "left").fillna(0, ["alone"]).join(sets.select("node", "size"), "node")
            .where("5 * alone <= size").select("node", (F.col("size") - 9 * F.col("alone")).alias("room")))


def _bridges(lanes: DataFrame) -> DataFrame:
    """Lanes (key, band, node, rank) that lead from one component to another, and how many use them."""
    tops = lanes.groupBy("key").agg(F.max("rank").alias("top"), F.min("rank").alias("least"), F.count("*").alias("uses"))
    return lanes.join(tops.where("least < top"), "key").select(
        "key", "band", "node", "rank", "uses", (F.col("rank") < F.col("top")).alias("upwards"))


def _across(lanes: DataFrame, kept: DataFrame, parts: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of nodes in different components that may be similar.

    `lanes` has key, band and node. `kept` says by node and band how many of these lanes a node has,
    and in how many it may still differ from a partner. Nodes ask only upwards, for partners in
    components of a higher rank. All lanes that lead to none are sure to differ from such a partner;
    of the rest, any that exceed what may still differ must include one of the partner's.
    """
    sizes = parts.groupBy("component").agg(F.count("*").alias("nodes"))
    ranks = parts.join(sizes, "component").select("node", F.struct("nodes", "component").alias("rank"))
    alone = F.struct(F.lit(1).cast("long").alias("nodes"), F.col("node").alias("component"))
    known = lanes.select("key", "band", "node").join(ranks, "node", "left").withColumn("rank", F.coalesce("rank", alone))
    bridges = _bridges(known).checkpoint()
    able = _room(bridges.select("node", "rank.component").distinct(), sets).checkpoint()
    # Few lanes are left once nodes without possible partners are gone.
    bridges = _bridges(bridges.select("key", "band", "node", "rank").join(able.select("node"), "node")).checkpoint()
    own = Window.partitionBy("node", "band")
    asking = (bridges.where("upwards").join(kept, ["node", "band"])
              .withColumn("level", F.col("shared") - F.count("*").over(own))
              .withColumn("nth", F.row_number().over(own.orderBy("uses", "key")))
              .where("level + nth <= spare + 1"))
    details = able.join(sets.select("node", "size", "sketch"), "node")
    sides = [_side(rows.select("node", "key", "rank").join(details, "node"), x, ["key", "size", "rank", "sketch", "room"])
             for x, rows in (("a", asking), ("b", bridges))]
    may_match = ((F.col("key_a") == F.col("key_b")) & (F.col("rank_a") < F.col("rank_b"))
                 & (F.col("room_a") + F.col("room_b") >= 0) & (9 * _distance() <= F.col("size_a") + F.col("size_b")))
    return sides[0].join(sides[1], may_match).select("a", "b").distinct()


def _between_parts(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes as pairs of their components; a node without one stands for itself."""
    for side in ("a", "b"):
        own = parts.select(F.col("node").alias(side), "component")
        pairs = pairs.join(own, side, "left").withColumn(side, F.coalesce("component", side)).drop("component")
    return pairs.select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component): the size of each text's set, and the least key linked to it."""
    output_root(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(F.col(text)).alias("hash"), F.col(text).alias("text"))
    described = texts.mapInArrow(_describe, "key long, hash long, size long, node long, own long, below long").checkpoint()
    nodes = described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("key").alias("first"), F.min(F.struct("key", "hash")).alias("row"),
        *[F.max(x).alias(x) for x in ("size", "own", "below")])
    lane_count = described.agg(F.sum(F.col("own") + F.col("below"))).first()[0] or 0
    lanes = (texts.select("text").mapInArrow(_lane_lists(1 + lane_count // BUCKET_KEYS), LANES)
             .groupBy("bucket").applyInArrow(_shared, "key long, node long")
             .withColumn("band", F.col("key").bitwiseAND(F.lit(2 ** BAND_BITS - 1))).checkpoint())
    own_band = F.length(F.bin("size"))
    alone = F.when(F.col("band") == own_band, F.col("own")).otherwise(F.col("below")) - F.col("shared")
    kept = (lanes.groupBy("node", "band").agg(F.count("*").alias("shared")).join(nodes, "node")
            .withColumn("alone", alone).withColumn("spare", F.floor(F.col("size") / 4) - F.col("alone"))
            .where("spare >= 0").select("node", "band", "alone", "shared", "spare", "row").checkpoint())
    live = lanes.join(kept.select("node", "band", "alone"), ["node", "band"]).checkpoint()
    # One row for each node; its text is found by key and hash, as keys may be null or repeated.
    rows = kept.select("row.*", "node").distinct().toDF("its_key", "its_hash", "node")
    sets = (texts.join(rows, (F.col("hash") == F.col("its_hash")) & F.col("key").eqNullSafe(F.col("its_key")))
            .dropDuplicates(["node"]).select("node", "text").mapInArrow(
                _members, "node long, members array<long>, sketch array<long>")
            .withColumn("size", F.size("members")).checkpoint())
    heads = live.groupBy("key").agg(F.min(F.struct("alone", "node"))["node"].alias("b"))
    stars = live.join(heads, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    links = _linked(_close(stars, sets), sets).checkpoint()
    parts = components(links)
    more = _linked(_across(live, kept.select("node", "band", "shared", "spare"), parts, sets), sets).checkpoint()
    named = nodes.select("node", "first").join(parts, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("part"))
    if not more.isEmpty():
        joined = components(_between_parts(more, parts)).toDF("part", "whole")
        named = named.join(joined, "part", "left").select("node", "first", F.coalesce("whole", "part").alias("part"))
    least = named.groupBy("part").agg(F.min("first").alias("component_key"))
    placed = named.join(least, "part").select("node", "component_key")
    return described.join(placed, "node", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.coalesce("component_key", "key").alias("component_id"))
