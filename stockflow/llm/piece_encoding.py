"""SentencePiece encoding and decoding that segments each distinct marked word once.

SentencePiece replaces spaces by a marker. When no piece of a model holds a marker after another
character, no piece can cross the start of a marked word, so a text's ids are the ids of its
marked words, one after the other. Texts repeat their words, so a table from marked word to ids
saves most of the work. The table lives in the Python worker and starts anew when it is full:
its size never depends on the data, and a lost executor only loses a cache.

Null and empty texts have no pieces; with begin and end ids they get just those two.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
#: A marked word: its spaces or markers, then all up to the next ones. A new line also begins one.
MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}\n]*|\n[^ {MARKER}\n]*")
#: Distinct words that a worker remembers, and bytes of text that it splits at a time.
TABLE_WORDS = 100_000
GROUP_SIZE = 250_000
MODEL_FILE = "piece_bpe_32k.model"


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class _Pieces:
    """A model with its table from marked word to ids."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARKER in piece.lstrip(MARKER) or "\n" in piece for piece in pieces):
            raise ValueError(f"{path} has pieces that cross the start of a marked word or line")
        self.edges = [self.model.bos_id(), self.model.eos_id()]
        # The model treats the start of a text in its own way, so words are put behind another one.
        self.before = len(self.model.encode("a"))
        self.table: dict[str, bytes] = {}

    def add(self, words: set[str]) -> None:
        """Segment words that the table lacks. A full table starts anew."""
        missing = list(words.difference(self.table))
        if len(self.table) + len(missing) > TABLE_WORDS:
            self.table.clear()
            missing = list(words)
        found = self.model.encode(["a" + word for word in missing], num_threads=1)
        self.table.update(zip(missing, (packed(ids[self.before:]) for ids in found)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's words looked up in the table and joined by position."""
        begin, end = (packed([i]) for i in self.edges)
        words = [MARKED_WORD.findall(f" {text}") if text else [] for text in texts]
        self.add(set().union(*words))
        return [begin + b"".join(map(self.table.__getitem__, x)) + end for x in words]

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def _pieces(path: str) -> _Pieces:
    return _Pieces(path)


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of groups of whole texts with about GROUP_SIZE bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // GROUP_SIZE
    starts = np.unique(group, return_index=True)[1]
    return zip(starts.tolist(), np.diff(np.append(starts, len(texts))).tolist())


def encoded(docs: DataFrame, model_file: str, text: str = "text", decode: bool = False) -> DataFrame:
    """The rows with `ids` in place of their text: little-endian unsigned 32-bit numbers with begin
    and end id. With `decode`, `decoded` holds the text that the ids stand for.

    All other columns stay, but for those that already have one of these names. Small groups of
    texts are handed back as they are done, so a worker never holds the results of a whole batch.
    """
    added = {"ids": pa.binary()} | ({"decoded": pa.string()} if decode else {})
    others = docs.drop(text, *added)
    schema = StructType([*others.schema, StructField("ids", BinaryType()),
                         *([StructField("decoded", StringType())] if decode else [])])
    names = schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for batch in batches:
            for start, count in _groups(batch.column(0)):
                texts, *rest = batch.slice(start, count).columns
                ids = pieces.encode(texts.to_pylist())
                results = [ids, [pieces.decode(x) for x in ids]] if decode else [ids]
                yield pa.RecordBatch.from_arrays(
                    rest + [pa.array(x, kind) for x, kind in zip(results, added.values())], names)

    return docs.select(text, *others.columns).mapInArrow(encode, schema)
