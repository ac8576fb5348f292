"""Find and remove passages of test items in documents with a suffix automaton.

A generalised suffix automaton of the items' normalised words holds every run of words that any
item has. A document's words are streamed through it; at each word the automaton tells the longest
run ending there that some item has, so overlaps are found in one pass whatever their length.

A window is `window` consecutive words of an item; a shorter item is one window as a whole. All
words inside an occurrence of a window count as hit. A document is contaminated when hits are at
least `max_share` of its words. Null, empty and wordless texts have no words and no hits; repeated
item ids count once, and items without an id mark words but are not listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Hit words over all words from which a document is contaminated: one in this many.
MAX_SHARE_ONE_IN = 20
#: Verbatim runs of test items over this length go from any document.
MAX_RUN = 50
#: Words of items in one automaton; more items take further passes over the documents.
AUTOMATON_WORDS = 500_000

#: Every ASCII byte but letters and digits parts words; A-Z become a-z.
NORMAL_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                     for b in range(256))
MATCHES = "n_words long, runs array<struct<start: int, end: int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.encode().translate(NORMAL_BYTES).split() if text else []


class ItemAutomaton:
    """Suffix automaton of all items; each state stands for runs that end at the same places."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.window = window
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by state and length of the window that ends there.
        self.ending: dict[int, dict[int, set[str]]] = {}
        for item, words in items:
            size = min(window, len(words))
            for _, state, length in self._longest(words):
                if length >= size > 0:
                    at = self._shortened(state, size)
                    self.ending.setdefault(at, {}).setdefault(size, set()).update({item} - {None})
        self.shortest = min((size for sizes in self.ending.values() for size in sizes), default=window)

    def _new(self, length: int, copied: int | None = None) -> int:
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.link.append(0 if copied is None else self.link[copied])
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of a run that is one word longer than that of state `last`."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._new(self.length[last] + 1)
        state = last
        while new is not None and state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        target = self.next[state][word]
        if self.length[target] != self.length[state] + 1:
            target, old = self._new(self.length[state] + 1, target), target
            self.link[old] = target
            while state >= 0 and self.next[state].get(word) == old:
                self.next[state][word] = target
                state = self.link[state]
        if new is None:
            return target
        self.link[new] = target
        return new

    def _longest(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """At each word that items have: place, state and length of the longest run ending there."""
        state = length = 0
        follow, link, lengths = self.next, self.link, self.length
        first = follow[0]
        for place, word in enumerate(words):
            if not state:
                if word in first:
                    state, length = first[word], 1
                    yield place, state, length
                continue
            while state and word not in follow[state]:
                state = link[state]
                length = lengths[state]
            if word in follow[state]:
                state = follow[state][word]
                length += 1
                yield place, state, length

    def _shortened(self, state: int, size: int) -> int:
        """The state of the last `size` words of a run."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words inside windows as (start, end), and the items whose windows occur."""
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        for place, state, length in self._longest(words):
            if length < self.shortest:
                continue
            longest = 0
            while state > 0:
                for size, found in self.ending.get(state, {}).items():
                    if size <= length:
                        longest = max(longest, size)
                        items |= found
                state = self.link[state]
            if longest:
                start = place + 1 - longest
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, place + 1))
        return runs, items


def automata(items: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata of all items, each of AUTOMATON_WORDS words at most or of a single item."""
    block, size = [], 0
    for item, text in items.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        words = words_of(text)
        if block and size + len(words) > AUTOMATON_WORDS:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield ItemAutomaton(block, window)


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def _shared(items: DataFrame, id_column: str, text_column: str, window: int) -> Callable:
    """A function from text to number of words, hit runs and ids of matching items.

    Items are a fixed set; they pass the driver block by block and reach each worker once."""
    context = items.sparkSession.sparkContext
    blocks = [context.broadcast(x) for x in automata(items, id_column, text_column, window)]

    def match(text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        words = words_of(text)
        found = [x.value.matches(words) for x in blocks]
        return (len(words), _merged([run for runs, _ in found for run in runs]),
                sorted(set().union(*(names for _, names in found))))

    return match


def item_matches(text: Column, items: DataFrame, id_column: str = "item_id",
                 text_column: str = "text", window: int = WINDOW) -> Column:
    """A struct of n_words, runs (hit words from start to before end) and ids of matching items."""
    match = _shared(items, id_column, text_column, window)

    @F.pandas_udf(MATCHES)
    def matches(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([match(x) for x in texts], columns=["n_words", "runs", "items"])

    return matches(text)


def n_hit(matches: Column) -> Column:
    """Number of words inside windows of items."""
    return F.aggregate(matches["runs"], F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def is_contaminated(matches: Column) -> Column:
    """Whether hits reach the allowed share of a document's words."""
    hit = n_hit(matches)
    return (hit > 0) & (hit * MAX_SHARE_ONE_IN >= matches["n_words"])


def _cut(text: str | None, runs: list[tuple[int, int]]) -> str | None:
    """A text without the given runs of words; what parts words goes with the word before."""
    if not runs:
        return text
    data = text.encode()
    normal = data.translate(NORMAL_BYTES)
    starts = [i for i in range(len(normal)) if normal[i] != 32 and (not i or normal[i - 1] == 32)]
    starts.append(len(data))
    kept, at = [], 0
    for start, end in runs:
        kept.append(data[at:starts[start]])
        at = starts[end]
    return b"".join([*kept, data[at:]]).decode()


def decontaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Documents without test items: contaminated ones go, others lose runs over MAX_RUN words."""
    match = _shared(items, "item_id", "text", WINDOW)

    @F.pandas_udf("text string, contaminated boolean")
    def clean(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            n_words, runs, _ = match(value)
            hit = sum(end - start for start, end in runs)
            rows.append((_cut(value, [x for x in runs if x[1] - x[0] > MAX_RUN]), hit > 0 and hit * MAX_SHARE_ONE_IN >= n_words))
        return pd.DataFrame(rows, columns=["text", "contaminated"])

    # As a fixed function it would run twice: for the filter and for the text.
    found = docs.withColumn("_clean", clean.asNondeterministic()(F.col(text)))
    return found.where("NOT _clean.contaminated").withColumn(text, F.col("_clean.text")).drop("_clean")
