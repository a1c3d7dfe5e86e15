"""Passages of benchmark items inside training documents.

A suffix automaton of the items' words accepts every passage of every item. A
document is read through it word by word; the automaton's state and the length
of the longest passage that ends at the current word are all that is carried.
Once that length reaches :data:`WINDOW` words, the last ones are a window of some
item. States are numbered so that the items that hold a state's passage stand
side by side, and none has to be copied from state to state.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Benchmark text (bytes) that one automaton holds; larger benchmarks are searched for in several passes.
BLOCK_BYTES = 4_000_000
FOUND = "n_words long, spans array<struct<start:int,end:int,char_start:int,char_end:int>>, items array<string>"
SPAN = pa.struct([(name, pa.int32()) for name in ("start", "end", "char_start", "char_end")])
_WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
# ASCII letters become lower-case; all other ASCII characters but digits part words.
_FOLD = bytes(c if c >= 0x80 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased words in UTF-8: runs of ASCII letters, digits and any other characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


class PassageAutomaton:
    """Generalised suffix automaton over the words of ``items``, pairs of an id and a text."""

    def __init__(self, items: Sequence[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        owners: dict[int, set[str]] = {}  # items by the state of each of their beginnings
        self.whole: dict[int, set[str]] = {}  # items shorter than a window, by the state of their whole text
        for item, text in items:
            state, own = 0, words(text)
            for word in own:
                state = self._extend(state, word)
                owners.setdefault(state, set()).add(item)
            if 0 < len(own) < window:
                self.whole.setdefault(state, set()).add(item)
        self._number(owners)

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the passage at ``last`` followed by ``word``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _add(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter passages of state ``known`` a state of their own."""
        short = self._add(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _number(self, owners: dict[int, set[str]]) -> None:
        """List item ids so that those of a state and of all longer passages ending in it are neighbours."""
        longer: list[list[int]] = [[] for _ in self.next]
        for state in range(1, len(self.next)):
            longer[self.link[state]].append(state)
        self.owners: list[str] = []
        self.first, self.last = [0] * len(self.next), [0] * len(self.next)
        self.window_state = [0] * len(self.next)  # the state of a passage's last ``window`` words
        self.short_state = [0] * len(self.next)  # the longest whole short item that ends a passage
        waiting = [(0, False)]
        while waiting:
            state, done = waiting.pop()
            if done:
                self.last[state] = len(self.owners)
                continue
            link = self.link[state]
            if state:
                self.window_state[state] = state if self.length[link] < self.window else self.window_state[link]
                self.short_state[state] = state if state in self.whole else self.short_state[link]
            self.first[state] = len(self.owners)
            self.owners.extend(owners.get(state, ()))
            waiting.append((state, True))
            waiting.extend((child, False) for child in longer[state])

    def find(self, own: Sequence[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words that lie in windows, apart and in order, and the ids of the items whose windows occur."""
        following, link, length, window = self.next, self.link, self.length, self.window
        short_state, has_short = self.short_state, bool(self.whole)
        spans: list[tuple[int, int]] = []
        windows, wholes = set(), set()
        state = longest = 0
        for at, word in enumerate(own, 1):
            then = following[state].get(word)
            while then is None and state:
                state = link[state]
                longest = length[state]
                then = following[state].get(word)
            if then is None:
                continue
            state = then
            longest += 1
            size = 0
            if longest >= window:
                windows.add(self.window_state[state])
                size = window
            if has_short:
                short = short_state[state]
                if short == state and longest < length[state]:
                    short = short_state[link[state]]
                if short:
                    wholes.add(short)
                    size = max(size, length[short])
            if size:
                start = at - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        found = {item for state in windows for item in self.owners[self.first[state] : self.last[state]]}
        for state in wholes:
            while state:
                found |= self.whole[state]
                state = short_state[link[state]]
        return spans, found


def _union(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in spans that lie apart, in order."""
    apart: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if apart and start <= apart[-1][1]:
            start, end = apart[-1][0], max(end, apart.pop()[1])
        apart.append((start, end))
    return apart


@lru_cache(maxsize=1)
def _automaton(items: Broadcast, window: int) -> PassageAutomaton:
    """The automaton of the block used last stays in a Python worker between its tasks."""
    return PassageAutomaton(items.value, window)


def _find(texts: Sequence[str | None], blocks: Sequence[Broadcast], window: int) -> pa.StructArray:
    read = [words(text) for text in texts]
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    for block in blocks:
        automaton = _automaton(block, window)
        for row, own in enumerate(read):
            found, of = automaton.find(own)
            spans[row] += found
            items[row] |= of
    placed = []
    for text, found in zip(texts, spans):
        apart = _union(found)
        at = [m.span() for m in _WORD.finditer(text)] if apart else []
        placed.append([{"start": s, "end": e, "char_start": at[s][0], "char_end": at[e - 1][1]} for s, e in apart])
    return pa.StructArray.from_arrays(
        [pa.array(map(len, read), pa.int64()), pa.array(placed, pa.list_(SPAN)), pa.array(map(sorted, items), pa.list_(pa.string()))],
        names=["n_words", "spans", "items"],
    )


def find_passages(text: Column, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Column:
    """Passages of ``benchmark`` (``item_id, text``) in each whole text, as a struct of :data:`FOUND`.

    A window is ``window`` words in a row of an item, or all words of a shorter
    item. ``spans`` covers the words that lie in an occurrence of a window: by
    word from ``start`` to before ``end``, by character from ``char_start`` to
    before ``char_end``. ``items`` holds the sorted ids of the items with such
    windows, as strings; a null id is an empty one and rows with the same id are
    one item. Null and empty texts have no words, and items without words occur
    nowhere. The benchmark is read at once, and broadcast in blocks of about ``block_bytes``.
    """
    spark = benchmark.sparkSession
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // block_bytes
    dealt = [rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block) for block in range(count)]
    blocks = [spark.sparkContext.broadcast([tuple(row) for row in block.collect()]) for block in dealt]

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return _find(texts.to_pylist(), blocks, window)

    return found(text)


def hit_words(found: Column) -> Column:
    """Number of words that lie in passages."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def remove_passages(text: Column, found: Column, longest: int = WINDOW - 1, coverage: float = 0.5) -> Column:
    """The text without passages of more than ``longest`` words, each replaced by a space.

    Null where the text is null or passages cover more than the share ``coverage``
    of its words: such a document is a copy of the benchmark and not worth keeping.
    """
    cut = F.filter(found["spans"], lambda span: span["end"] - span["start"] > longest)
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda span: span["char_end"]))
    ends = F.concat(F.transform(cut, lambda span: span["char_start"]), F.array(F.length(text)))
    kept = F.array_join(F.zip_with(starts, ends, lambda start, end: text.substr(start + 1, end - start)), " ")
    return F.when(text.isNotNull() & (hit_words(found) <= coverage * found["n_words"]), kept)
