"""Token counts by a finite-state transducer compiled from a byte-level BPE tokenizer.

Reading a pre-token byte by byte, the BPE encoding of each prefix ends in one certain token, which
follows from the tokens that end a few bytes earlier. What matters of the past is finite: a state.
Each transition carries the change in the number of tokens, so a count is a sum of transitions.
States are compiled when a text first reaches them.

A batch's bytes are cut into chunks of equal length that advance together. Every pre-token begins
in the start state, so the part of a chunk behind its first pre-token boundary does not depend on
what came before. The parts in front of it, and chunks without a boundary, take the state that the
chunks before them end in: chunk results are composed in text order.

Text of any length is counted in bounded memory. Where it never breaks into pre-tokens, as in
encoded data, nearly each byte needs a transition of its own, which takes about a tenth of a
millisecond.

Null and empty texts have no tokens. Special strings in a text count as one token, as the
tokenizers library does by default.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK = 64
#: Bytes of text that advance together; bounds a task's working memory.
BATCH_BYTES = 1_000_000
#: Places for compiled transitions, and how many a worker compiles before it starts over. Bytes
#: that advance together add one each at most, so places are never short.
SLOTS = 1 << 21
MAX_TRANSITIONS = 700_000
#: No UTF-8 text holds this byte: it leaves a state as it is.
IDLE = 255
OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Transducer:
    """Counts tokens of byte strings whose pre-token starts are known."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        self.tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        self.beginnings = {token[:i] for token in self.tokens for i in range(len(token))}
        self.letters = byte_letters()
        self.adjacent = lru_cache(maxsize=200_000)(self._adjacent)
        self.restart()

    def restart(self) -> None:
        """Forget all states but the start: nothing read, no token before."""
        self.states = [(("", "", 0),)]
        self.numbers = {self.states[0]: 0}
        self.keys = np.full(SLOTS, -1, np.int64)
        self.targets = np.zeros(SLOTS, np.int32)
        self.change = np.zeros(SLOTS, np.int8)
        self.transitions = 0

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether the encoding of both tokens' text is these two tokens."""
        return [t.value for t in self.model.tokenize(left + right)] == [x for x in (left, right) if x]

    def compile(self, state: int, byte: int) -> None:
        """Add the transition from a state by a byte.

        A state lists the places where a token may yet begin: the text read since, the token that
        ends there, and the token count there less the count here.
        """
        if byte == IDLE:
            return self.add(state, byte, state, 0)
        places = [(text + self.letters[byte], left, count) for text, left, count in self.states[state]]
        token, count = next((text, count + 1) for text, left, count in places
                            if text in self.tokens and self.adjacent(left, text))
        after = tuple((text, left, c - count) for text, left, c in places
                      if text in self.beginnings) + (("", token, 0),)
        self.add(state, byte, self.number(after), count)

    def number(self, places: tuple) -> int:
        """The number of a state, new or known."""
        number = self.numbers.setdefault(places, len(self.states))
        if number == len(self.states):
            self.states.append(places)
        return number

    def add(self, state: int, byte: int, target: int, change: int) -> None:
        key = np.array([state * 256 + byte])
        slot = self.slots(key)[0]
        self.keys[slot], self.targets[slot], self.change[slot] = key[0], target, change
        self.transitions += 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The place of each transition in the table, or the free place where it belongs."""
        slots = ((keys * 0x9E3779B1) >> 12) % SLOTS
        wrong = np.arange(len(keys))
        while len(wrong):
            there = self.keys[slots[wrong]]
            wrong = wrong[(there != keys[wrong]) & (there >= 0)]
            slots[wrong] = (slots[wrong] + 1) % SLOTS
        return slots

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of each chunk and the change of its count."""
        keys = states * 256 + symbols
        slots = self.slots(keys)
        if len(missing := np.flatnonzero(self.keys[slots] != keys)):
            for key in np.unique(keys[missing]).tolist():
                self.compile(*divmod(key, 256))
            slots = self.slots(keys)
        return self.targets[slots].astype(np.int64), self.change[slots]

    def changes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The change of the token count at each byte; `starts` marks where pre-tokens begin.

        Long texts go in segments. Each hands its last state to the next, even if the table of
        transitions starts over in between, so the table never outgrows its places."""
        out, state = [np.zeros(0, np.int8)], self.states[0]
        for at in range(0, len(data), BATCH_BYTES):
            if self.transitions > MAX_TRANSITIONS:
                self.restart()
            found, last = self.segment(data[at:at + BATCH_BYTES], starts[at:at + BATCH_BYTES], self.number(state))
            out.append(found)
            state = self.states[last]
        return np.concatenate(out)

    def segment(self, data: np.ndarray, starts: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """The change of the count at each byte behind `state`, and the state at the end."""
        chunks = -(-len(data) // CHUNK)
        symbols = np.full(chunks * CHUNK, IDLE, np.uint8)
        symbols[:len(data)] = data
        begins = np.zeros(chunks * CHUNK, bool)
        begins[:len(data)] = starts
        symbols, begins = (np.ascontiguousarray(x.reshape(chunks, CHUNK).T) for x in (symbols, begins))
        out = np.zeros((CHUNK, chunks), np.int8)
        head = np.where(begins.any(axis=0), begins.argmax(axis=0), CHUNK)
        ends = np.zeros(chunks, np.int64)
        for k in range(CHUNK):  # behind the first boundary of each chunk
            live = np.flatnonzero(head <= k)
            ends[live], out[k, live] = self.step(np.where(begins[k, live], 0, ends[live]), symbols[k, live])
        # The state before each chunk, once it is known; the first chunk's is given.
        before = np.append(state, ends)
        known = np.append(True, head < CHUNK)
        todo = np.flatnonzero(head > 0)
        while len(todo):  # in front of it, as soon as the chunk before has its end state
            ready = known[todo]
            now, todo = todo[ready], todo[~ready]
            states = before[now]
            for k in range(int(head[now].max())):
                live = np.flatnonzero(head[now] > k)
                states[live], out[k, now[live]] = self.step(states[live], symbols[k, now[live]])
            through = head[now] == CHUNK
            before[now[through] + 1] = states[through]
            known[now + 1] = True
        return out.T.reshape(-1)[:len(data)], int(before[-1])


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library would give them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.transducer = Transducer(self.tokenizer)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)

    def kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, space or other, as the tokenizer's own pre-tokenizer groups characters."""
        kinds = self.kinds[points]
        for point in np.unique(points[kinds == UNKNOWN]).tolist():
            around = [len(self.tokenizer.pre_tokenizer.pre_tokenize_str(x.format(chr(point))))
                      for x in ("a{}", "1{}", "!{}")]
            # Joined to a letter, a number or a sign, a character of the same kind adds no pre-token.
            self.kinds[point] = (LETTER, NUMBER, OTHER)[around.index(1)] if 1 in around else SPACE
        return self.kinds[points]

    def starts(self, points: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where pre-tokens begin; `edges` holds the places where texts begin."""
        kinds = self.kinds_of(points)
        first = np.zeros(len(points) + 1, bool)
        first[edges] = first[-1] = True
        space = kinds == SPACE
        before = np.concatenate([[OTHER], kinds[:-1]])
        after_blank = np.concatenate([[False], points[:-1] == 32])
        # Of a run of white space before a word, the last character stands alone or joins the word.
        last = space & np.concatenate([~space[1:], [False]]) & ~first[1:]
        starts = np.where(space, (before != SPACE) | last,
                          np.where(before == SPACE, ~after_blank, kinds != before)) | first[:-1]
        texts = np.cumsum(first)
        for quote in np.flatnonzero((points == 39) & starts).tolist():
            rest = points[quote + 1:quote + 3][texts[quote + 1:quote + 3][:len(points) - quote - 1] == texts[quote]]
            rest = "".join(map(chr, rest.tolist()))
            if ending := next((x for x in CONTRACTIONS if rest.startswith(x)), None):
                if not (quote and starts[quote] and before[quote] == OTHER and not first[quote]):
                    starts[quote + 1:quote + 1 + len(ending)] = False
                    if quote + 1 + len(ending) < len(points):
                        starts[quote + 1 + len(ending)] = True
        return starts

    def count(self, texts: list[str]) -> np.ndarray:
        """Token counts of non-empty texts without special strings."""
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(x) for x in texts])
        edges = np.cumsum(lengths) - lengths
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        places = np.cumsum(width) - width
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        starts = np.zeros(len(data), bool)
        starts[places[self.starts(points, edges)]] = True
        return np.add.reduceat(self.transducer.changes(data, starts).astype(np.int64), places[edges])

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """Token counts of any texts, in groups of about BATCH_BYTES."""
        totals = np.zeros(len(texts), np.int64)
        parts: list[str] = []
        owners: list[int] = []
        size = 0
        for row, text in enumerate(texts):
            pieces = self.special.split(text) if text else []
            totals[row] += max(0, len(pieces) - 1)
            for piece in filter(None, pieces):
                parts.append(piece)
                owners.append(row)
                size += len(piece)
            if parts and (size >= BATCH_BYTES or row == len(texts) - 1):
                np.add.at(totals, owners, self.count(parts))
                parts, owners, size = [], [], 0
        if parts:
            np.add.at(totals, owners, self.count(parts))
        return totals


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text, without begin, end or other added tokens."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(tokenizer_file)(texts.tolist()))

    return count(text)
