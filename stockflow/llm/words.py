"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy per batch.

A text never becomes one Python object per word: word and window hashes come from running
sums over the UTF-8 bytes, so a batch costs a few vector operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed in one go; bounds the working memory of a task.
SLICE_BYTES = 250_000
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """A random non-zero number per byte value, 0 for separators; A-Z count as a-z if `lower`."""
    table = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64."""
    return _powers(base, 1 << max(18, (size - 1).bit_length()))[:size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each span, the same wherever the span stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 2**64)
    return mixed((sums[ends] - sums[starts]) * powers(inverse, len(values) + 1)[starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive words; the last size - 1 places have no window."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, starts, starts + size, WORD_BASE)


def slices(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of whole texts: first row, word offsets by row, word hashes, and their first bytes.

    Bytes are counted from the start of the column. Null has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        edges = offsets[row:end + 1] - offsets[row]
        values = table[data[offsets[row]:offsets[end]]]
        inside = np.zeros(len(values) + 2, bool)
        inside[1:-1] = values != 0
        cut = np.zeros(len(values) + 1, bool)
        cut[edges] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        yield row, np.searchsorted(starts, edges), span_hashes(values, starts, ends, BYTE_BASE), (
            starts + offsets[row] - offsets[0])
        row = end
