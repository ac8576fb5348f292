"""Remove passages that an earlier document already has, found by windows of doubling length.

Every window of `length` consecutive words that also starts in a document with a smaller key is
removed. Comparing all windows of all texts would move several times the input, so shorter windows
go first: of each window, one seed of about half its length is chosen by the least hash. Equal
windows choose equal seeds. Only windows around seeds that another document has are candidates at
the full length; for most texts none survive.

Texts are dealt to groups. A group asks about all its keys at once: keys travel in lists, once for
each group, so a passage that a third of all documents share costs one key a group. The answer
lists those keys that others have (seeds) or that a document with a smaller key has (windows).

Null and empty texts have no words and are empty in the result. Rows with equal keys don't remove each other's words; rows with
a null key come last. All other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.llm.words import WHITE_SPACE, byte_table, slices, windows

LENGTH = 13
#: Bytes of text in one group, and of keys in the lists that one task compares.
GROUP_BYTES = 5_000_000
GROUP = "_group"
ASKED = "bucket int, _group int, keys array<long>, owners array<long>"
ANSWER = "_group int, keys array<long>"


@dataclass
class Texts:
    """Words of a group of texts: hash, owner's key and row, place of the first byte."""

    hashes: np.ndarray
    owners: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, key: str, text: str) -> Texts:
        keys = table[key].combine_chunks().cast(pa.int64()).fill_null(2**63 - 1).to_numpy()
        column = whole(table, text)
        hashes, rows, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, offsets, found, places in slices(column, byte_table(WHITE_SPACE)):
            hashes.append(found)
            rows.append(first + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)))
            starts.append(places)
        rows = np.concatenate(rows)
        return cls(np.concatenate(hashes), keys[rows], rows, np.concatenate(starts))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all windows inside one text."""
        found = windows(self.hashes, length)
        inside = self.rows[:len(found)] == self.rows[len(self.rows) - len(found):]
        places = np.flatnonzero(inside)
        return places, found[places]

    def seeds(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all windows of `length`, and for each the hash of its seed."""
        size = (length + 1) // 2
        short = windows(self.hashes, size)
        places, _ = self.windows(length)
        least = short[places]
        for step in range(1, length - size + 1):
            least = np.minimum(least, short[places + step])
        return places, least


def whole(table: pa.Table, text: str) -> pa.Array:
    """A text column in one piece, nulls as empty texts."""
    column = table[text].cast(pa.large_string()).combine_chunks().fill_null("")
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


def first_owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their least and greatest owner."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    if not len(first):
        return keys, owners, owners
    return keys[first], np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each key is in a sorted array."""
    at = np.searchsorted(known, keys)
    return known[np.minimum(at, len(known) - 1)] == keys if len(known) else np.zeros(len(keys), bool)


def question(group: int, buckets: int, keys: np.ndarray, owners: np.ndarray) -> pa.Table:
    """A group's keys with their owners, one row for each bucket of keys."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    present, counts = np.unique(bucket, return_counts=True)
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order].view(np.int64))) for x in (keys, owners)]
    return pa.table([pa.array(present), pa.array(np.full(len(present), group, np.int32)), *lists],
                    names=["bucket", GROUP, "keys", "owners"])


def answered(earlier: bool) -> Callable[[pa.Table], pa.Table]:
    """Of each group's keys, those that another group has; with `earlier`, under a smaller owner."""
    def answer(asked: pa.Table) -> pa.Table:
        lists = asked["keys"].combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(counts)), counts)
        keys = lists.flatten().to_numpy()
        owners = asked["owners"].combine_chunks().flatten().to_numpy() if earlier else row
        distinct, least, greatest = first_owners(keys, owners)
        at = np.searchsorted(distinct, keys)
        told = least[at] < owners if earlier else least[at] < greatest[at]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row[told], minlength=len(counts)))])
        found = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[told]))
        return pa.table([asked[GROUP].combine_chunks(), found], names=[GROUP, "keys"])

    return answer


def told(answers: pa.Table) -> np.ndarray:
    """All keys of a group's answers, sorted."""
    lists = answers["keys"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    return np.sort(lists.flatten().to_numpy().view(np.uint64))


def kept_texts(column: pa.Array, texts: Texts, removed: np.ndarray) -> pa.Array:
    """Texts without the removed words and the white space behind each of them."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    ends = np.minimum(np.concatenate([texts.starts[1:], [len(data)]])[:len(texts.starts)], offsets[texts.rows + 1])
    change = np.zeros(len(data) + 1, np.int8)
    change[texts.starts[removed]] += 1
    change[ends[removed]] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    sizes = np.concatenate([[0], np.cumsum(keep)])
    return pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(sizes[offsets].astype(np.int64)), pa.py_buffer(data[keep].tobytes()))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Documents with their text less repeated windows, and columns n_words and n_removed.

    Columns that already have one of these names are replaced."""
    docs = docs.drop("n_words", "n_removed", GROUP)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    dealt = docs.withColumn(GROUP, F.pmod(F.xxhash64(key, text), F.lit(groups)).cast("int"))

    def ask_seeds(table: pa.Table) -> pa.Table:
        texts = Texts.of(table, key, text)
        _, seeds = texts.seeds(length)
        seeds = np.unique(seeds)
        return question(table[GROUP][0].as_py(), groups, seeds, np.zeros(len(seeds), np.int64))

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return question(0, groups, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        texts = Texts.of(table, key, text)
        places, seeds = texts.seeds(length)
        candidates = places[among(seeds, told(answers))]
        keys, least, _ = first_owners(windows(texts.hashes, length)[candidates], texts.owners[candidates])
        return question(table[GROUP][0].as_py(), groups, keys, least)

    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    names = docs.columns

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = Texts.of(table, key, text)
        places, keys = texts.windows(length)
        owners = texts.owners[places]
        distinct, least, _ = first_owners(keys, owners)
        repeated = places[among(keys, told(answers)) | (least[np.searchsorted(distinct, keys)] < owners)]
        change = np.zeros(len(texts.hashes) + 1, np.int64)
        change[repeated] += 1
        np.subtract.at(change, repeated + length, 1)
        removed = np.cumsum(change[:-1]) > 0
        column = kept_texts(whole(table, text), texts, removed)
        left = table.select(names).set_column(names.index(text), text, column.cast(pa.string()))
        counts = [np.bincount(rows, minlength=len(table)) for rows in (texts.rows, texts.rows[removed])]
        return left.append_column("n_words", pa.array(counts[0])).append_column("n_removed", pa.array(counts[1]))

    by_group = dealt.groupBy(GROUP)
    seeds = by_group.applyInArrow(ask_seeds, ASKED).groupBy("bucket").applyInArrow(answered(False), ANSWER)
    found = (by_group.cogroup(seeds.groupBy(GROUP)).applyInArrow(ask_windows, ASKED)
             .groupBy("bucket").applyInArrow(answered(True), ANSWER))
    return by_group.cogroup(found.groupBy(GROUP)).applyInArrow(remove, schema)
