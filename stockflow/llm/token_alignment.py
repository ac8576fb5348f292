"""Align the tokens of two tokenizers over the same bytes.

Both tokenizers cut a text into tokens that tile its bytes. In each group of texts, pandas
merge_asof, keyed by document, finds for every token start the other side's token that covers it.
Two tokens overlap exactly if one of them starts inside the other, so both directions together give
all links. Where tokens of both sides end at the same byte, a group ends.

How strong a link is shows in how many documents hold its pair of ids. Documents are written with
their distinct pairs, in chunks of bounded size. Each chunk asks for its own distinct pairs only and
gets their corpus-wide counts back, so neither a table of all pairs nor a row for every link travels.

The first side is a byte-level BPE that reads the text behind one space; the second is a
SentencePiece model that puts this space itself. Special strings in a text are plain text. Null and
empty texts have no tokens, nor have texts whose tokens on either side don't spell the space and the
text. Repeated rows are documents of their own. Columns that have the name of a result go.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm.token_counts import byte_letters
from stockflow.sources.store import new_run_dir

#: How a byte-level BPE of this kind parts a text before it merges bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the fast encoder's pattern can't take in one run.
LONG_SPACE = re.compile(r"\s{5000}")
#: Bytes of text that are aligned at a time, and that share one chunk.
SLICE_BYTES = 500_000
CHUNK_BYTES = 16_000_000
RESULTS = StructType([
    StructField("n_a", LongType()), StructField("n_b", LongType()), StructField("n_groups", LongType()),
    StructField("groups", StringType()), StructField("pairs", ArrayType(LongType())),
    StructField("times", ArrayType(IntegerType())), StructField("chunk", LongType())])
STRENGTH = StructType([StructField(name, LongType()) for name in ("n_links", "n_best", "count_sum")])
#: The ids of a pair in one number: the first side's id times this, plus the other's.
SECOND_IDS = 1 << 32


def lengths(bytes_of: dict[int, bytes]) -> np.ndarray:
    """Number of bytes by id."""
    out = np.zeros(max(bytes_of) + 1, np.int64)
    out[list(bytes_of)] = [len(x) for x in bytes_of.values()]
    return out


class BytePairs:
    """A byte-level BPE from a tokenizers file, with the bytes of each id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        byte = {letter: bytes([i]) for i, letter in enumerate(byte_letters())}
        self.bytes = {i: b"".join(map(byte.__getitem__, token)) for token, i in model["vocab"].items()
                      if all(letter in byte for letter in token)}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} has ids out of the order of its merges")
        ranks = {self.bytes[i]: i for i in {*merged, *(model["vocab"][letter] for letter in byte)}}
        self.lengths = lengths(self.bytes)
        self.fast = tiktoken.Encoding("pairs", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class Pieces:
    """A SentencePiece model with the bytes of each id."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = {i: self._bytes(i) for i in range(self.model.get_piece_size())}
        self.lengths = lengths(self.bytes)

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=2)
def _sides(pairs_file: str, pieces_file: str) -> tuple[BytePairs, Pieces]:
    return BytePairs(pairs_file), Pieces(pieces_file)


def tokens(ids: list[list[int]], lengths: np.ndarray) -> pd.DataFrame:
    """All tokens of a group of texts: document, id, first byte and end in the joined texts."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    sizes = lengths[flat]
    ends = np.cumsum(sizes)
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "id": flat,
                         "start": ends - sizes, "end": ends})


def links(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Document and both ids (id, id_b) of all pairs of tokens that overlap."""
    onto_b = pd.merge_asof(a, b, on="start", by="doc", suffixes=("", "_b"))
    onto_a = pd.merge_asof(b, a.assign(begin=a["start"]), on="start", by="doc", suffixes=("_b", ""))
    # Tokens that start together are found from both sides.
    onto_a = onto_a[onto_a["begin"] < onto_a["start"]]
    return pd.concat([x[["doc", "id", "id_b"]] for x in (onto_b, onto_a)])


def grouped(a: pd.DataFrame, b: pd.DataFrame, count: int) -> tuple[np.ndarray, list[str]]:
    """Number of groups of each document, and their ids as text: "a1,a2|b1;a3|b2"."""
    cuts = a["end"].to_numpy()[np.isin(a["end"], b["end"], assume_unique=True)]
    group = [np.searchsorted(cuts, x["end"]) for x in (a, b)]
    owner = np.zeros(len(cuts), np.int64)
    owner[group[0]] = a["doc"]
    n_groups = np.bincount(owner, minlength=count)
    # Behind each id stands a comma, or what ends its side of the group.
    parts = [np.array([f"{i}{mark}" for i in x["id"].unique() for mark in (",", end)], object)
             [2 * pd.factorize(x["id"])[0] + np.append(g[1:] != g[:-1], True)[:len(g)]]
             for x, g, end in ((a, group[0], "|"), (b, group[1], ";"))]
    in_order = np.empty(len(a) + len(b), object)
    before_b = np.cumsum(np.bincount(group[0], minlength=len(cuts)))
    before_a = np.cumsum(np.bincount(group[1], minlength=len(cuts))) - np.bincount(group[1], minlength=len(cuts))
    in_order[np.arange(len(a)) + before_a[group[0]]] = parts[0]
    in_order[np.arange(len(b)) + before_b[group[1]]] = parts[1]
    sizes = np.bincount(a["doc"], minlength=count) + np.bincount(b["doc"], minlength=count)
    ends = np.cumsum(sizes)
    return n_groups, ["".join(in_order[end - size:end])[:-1] for size, end in zip(sizes, ends)]


def align(texts: list[str | None], a_side: BytePairs, b_side: Pieces) -> list[pa.Array]:
    """The columns of RESULTS but the chunk, for a group of whole texts."""
    spaced = [f" {text}" if text else "" for text in texts]
    a_ids = [a_side.encode(text) if text else [] for text in spaced]
    b_ids = b_side.model.encode([text or "" for text in texts], num_threads=1)
    for row, text in enumerate(spaced):
        data = text.encode()
        if any(b"".join(map(side.bytes.__getitem__, ids[row])) != data for side, ids in ((a_side, a_ids), (b_side, b_ids))):
            a_ids[row], b_ids[row] = [], []
    a, b = tokens(a_ids, a_side.lengths), tokens(b_ids, b_side.lengths)
    n_groups, groups = grouped(a, b, len(texts))
    found = links(a, b)
    pair = (found["id"] * SECOND_IDS + found["id_b"]).to_numpy(np.int64)
    order = np.lexsort((pair, found["doc"]))
    doc, pair = found["doc"].to_numpy()[order], pair[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1]))[:len(doc)])
    ends = pa.array(np.append(0, np.cumsum(np.bincount(doc[first], minlength=len(texts)))).astype(np.int32))
    times = np.diff(np.append(first, len(doc))).astype(np.int32)
    return [pa.array([len(x) for x in a_ids], pa.int64()), pa.array([len(x) for x in b_ids], pa.int64()),
            pa.array(n_groups, pa.int64()), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(ends, pa.array(pair[first])), pa.ListArray.from_arrays(ends, pa.array(times))]


def default_tokenizers() -> tuple[str, str]:
    """The files of both tokenizers in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _slices(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """First row, number of rows and bytes of groups of whole texts with about SLICE_BYTES."""
    sizes = [len(x.as_buffer()) if x.is_valid else 0 for x in texts.cast(pa.large_binary())]
    group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = np.unique(group, return_index=True)[1]
    return zip(starts.tolist(), np.diff(np.append(starts, len(texts))).tolist(), np.add.reduceat(sizes, starts).tolist())


def aligned(docs: DataFrame, pairs_file: str, pieces_file: str, text: str = "text") -> DataFrame:
    """The rows with the alignment of their text in its place.

    n_a and n_b count the tokens of either side. `groups` lists the ids of both sides by group.
    `pairs` has each distinct pair of linked ids, in one number, and `times` how many links it has.
    `chunk` numbers documents that are read together.
    """
    others = docs.drop(text, *RESULTS.names)
    schema = StructType([*others.schema, *RESULTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(pairs_file, pieces_file)
        size, part = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, count, read in _slices(batch.column(0)) if len(batch) else ():
                texts, *rest = batch.slice(start, count).columns
                chunk = np.full(count, part + size // CHUNK_BYTES)
                size += read
                yield pa.RecordBatch.from_arrays(
                    rest + align(texts.to_pylist(), *sides) + [pa.array(chunk)], schema.names)

    return docs.select(text, *others.columns).mapInArrow(run, schema)


def with_strength(found: DataFrame) -> DataFrame:
    """Results of `aligned` (groups may be left out) with the strength of each document's links.

    n_links counts links. A pair's count is the number of documents that hold it; count_sum adds it
    up over all links, and n_best counts links whose pair has the highest count of all pairs with
    the same first id. The alignment is written to the shared folder once and read twice.
    """
    spark = found.sparkSession
    path = new_run_dir(spark, "token_alignment")
    found.drop(*STRENGTH.names).write.parquet(path)
    written = spark.read.parquet(path)
    asked = written.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(
        F.count("*").alias("documents"))
    counts = asked.groupBy("pair").agg(F.sum("documents").alias("count"))
    first_id = F.shiftright("pair", 32)
    best = counts.groupBy(first_id.alias("first_id")).agg(F.max("count").alias("best"))
    known = counts.withColumn("first_id", first_id).join(best, "first_id").select(
        "pair", "count", (F.col("count") == F.col("best")).alias("is_best"))
    answers = asked.select("chunk", "pair").join(known, "pair")
    kept = [name for name in written.columns if name not in ("pairs", "times", "chunk")]

    def strength(documents: pa.Table, told: pa.Table) -> pa.Table:
        told = told.sort_by("pair")
        pair, count, is_best = (told[x].to_numpy() for x in ("pair", "count", "is_best"))
        pairs, times = (documents[x].combine_chunks() for x in ("pairs", "times"))
        sizes = np.diff(pairs.offsets.to_numpy())
        row = np.repeat(np.arange(len(sizes)), sizes)
        at, times = np.searchsorted(pair, pairs.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
        out = documents.select(kept)
        for name, values in zip(STRENGTH.names, (times, times * is_best[at], times * count[at])):
            total = np.zeros(len(sizes), np.int64)
            np.add.at(total, row, values)
            out = out.append_column(name, pa.array(total))
        return out

    schema = StructType([*written.select(*kept).schema, *STRENGTH])
    return spark.read.parquet(path).groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(strength, schema)
