"""Benchmark decontamination: find test items in training texts with a suffix automaton.

The words of all test items (lower-cased runs of letters and digits) form one generalised
suffix automaton. Document words stream through it; wherever the longest match covers a
window of an item (``window`` consecutive words, or all words of a shorter item), those
document words are marked. Word pairs that no item has are found with array lookups first,
so only the stretches between them enter the automaton.

Items are dealt into blocks of bounded size, each with an automaton that is sent to the
tasks; every document passes all blocks, so a larger benchmark costs more passes over a
batch, not more memory. Null or empty texts have no words and match nothing, as do items
without words; repeated items count once by id, and an item without an id marks words but
is not listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm import textblocks as tb
from scoreline.llm.shared import with_others_apart

WINDOW = 10
MAX_COVERAGE = 0.5
BLOCK_CHARS = 1_000_000
_ADDED = ("hit_start", "hit_stop", "hit_items")


def item_words(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Normalised words of a block: hash, start, end, row."""
    start, end, row = tb.runs(block, tb.LETTER_OR_DIGIT[block.data])
    return tb.byte_hashes(tb.LOWER[block.data], start, end), start, end, row


class ItemAutomaton:
    """All word sequences of the items, with the windows that end in each state."""

    def __init__(self, items: Iterable[tuple[str | None, list[int]]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for name, words in items:
            state, size = 0, min(window, len(words))
            for k, word in enumerate(words):
                state = self.next[state][word]
                if k + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.windows[at][size].add(name)
        self.windows = {at: dict(sizes) for at, sizes in self.windows.items()}
        self.nearest = [0] * len(self.next)  # the state itself or the next suffix that ends a window
        for at in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[at] = at if at in self.windows else self.nearest[self.link[at]]
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)
        self.words = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.pairs = np.unique(np.array([p for _, words in items for p in _pairs(np.array(words, np.uint64))], np.uint64))

    def _extend(self, last: int, word: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        if word in nxt[last]:
            to = nxt[last][word]
            return to if length[to] == length[last] + 1 else self._split(last, word, to)
        new = len(nxt)
        nxt.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in nxt[at]:
            nxt[at][word] = new
            at = link[at]
        if at >= 0:
            to = nxt[at][word]
            link[new] = to if length[to] == length[at] + 1 else self._split(at, word, to)
        return new

    def _split(self, at: int, word: int, to: int) -> int:
        """Give the sequences of ``to`` that end the path over ``at`` a state of their own."""
        copy = len(self.next)
        self.next.append(dict(self.next[to]))
        self.link.append(self.link[to])
        self.length.append(self.length[at] + 1)
        self.link[to] = copy
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """Windows in a word sequence as start, stop and the items that have them."""
        state = matched = 0
        for k, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            at = self.nearest[state]
            while at:
                for size, names in self.windows[at].items():
                    if size <= matched:
                        yield k + 1 - size, k + 1, names
                at = self.nearest[self.link[at]]


def _pairs(word: np.ndarray) -> np.ndarray:
    return tb.grams(word, np.zeros(len(word), np.int64), 2)[0]


def _known(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(key), bool)
    return table[np.minimum(np.searchsorted(table, key), len(table) - 1)] == key


def _stretches(index: ItemAutomaton, word: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of words of one row in which every word and every neighbouring pair occurs in an item."""
    known = _known(index.words, word)
    joined = np.zeros(len(word), bool)
    pair, at = tb.grams(word, row, 2)
    joined[at + 1] = _known(index.pairs, pair)
    start = np.flatnonzero(known & ~(joined & np.append(False, known[:-1])))
    stop = np.searchsorted(np.flatnonzero(known), start)  # known words before each start
    size = np.diff(np.append(stop, known.sum()))
    for s, n in zip(start[size >= index.shortest], size[size >= index.shortest], strict=True):
        yield int(s), int(s + n)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _search(shared, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = shared.value
    for block in tb.blocks(batches):
        word, _, _, row = item_words(block)
        first = np.searchsorted(row, np.arange(len(block.starts)))
        spans, items = defaultdict(list), defaultdict(set)
        for start, stop in _stretches(index, word, row):
            r = int(row[start])
            for s, e, names in index.matches(word[start:stop].tolist()):
                spans[r].append((int(start + s - first[r]), int(start + e - first[r])))
                items[r] |= names
        rows = block.rows
        if spans:
            old = {name: rows.column(name).to_pylist() for name in _ADDED}
            for r, found in spans.items():
                merged = _merged([*zip(old["hit_start"][r], old["hit_stop"][r], strict=True), *found])
                old["hit_start"][r], old["hit_stop"][r] = [s for s, _ in merged], [e for _, e in merged]
                old["hit_items"][r] = sorted({*old["hit_items"][r], *items[r]} - {None})
            for name in _ADDED:
                rows = tb.replaced(rows, name, old[name])
        yield tb.replaced(rows, "hit_of", block.count(row))


def automata(items: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> Iterator[ItemAutomaton]:
    """An automaton for each block of items; a block holds about ``block_chars`` characters."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + int(2 * chars // block_chars)
    dealt = items.select(F.col("item_id").cast("string").alias("item_id"), "text",
                         F.pmod(F.xxhash64("item_id", "text"), F.lit(n)).alias("block"))
    for k in range(n):
        rows = dealt.where(F.col("block") == k).drop("block").toArrow()
        found = []
        for block in tb.blocks(rows.to_batches()):
            word, _, _, row = item_words(block)
            cut = np.searchsorted(row, np.arange(len(block.starts)))
            names = block.rows.column("item_id").to_pylist()
            found += [(names[i], word[cut[i]:cut[i + 1]].tolist()) for i in range(len(names))]
        yield ItemAutomaton(sorted(found, key=lambda x: (x[0] or "", x[1])), window)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with their number of words (``hit_of``), the word ranges that occur in
    test items (``hit_start``, ``hit_stop``) and the ids of those items (``hit_items``)."""
    out = docs.withColumns({"hit_of": F.lit(0).cast("long"), "hit_start": F.array().cast("array<bigint>"),
                            "hit_stop": F.array().cast("array<bigint>"), "hit_items": F.array().cast("array<string>")})
    for index in automata(items, window):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        out = out.mapInArrow(lambda batches, shared=shared: _search(shared, batches), out.schema)
    return out


def n_hit() -> Column:
    """Number of document words inside test items."""
    return F.aggregate(F.zip_with("hit_start", "hit_stop", lambda a, b: b - a), F.lit(0).cast("long"), lambda a, b: a + b)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        texts, hits = block.rows.column("text").to_pylist(), block.rows.column("hit_start")
        stops = block.rows.column("hit_stop")
        _, start, end, row = item_words(block)
        first = np.searchsorted(row, np.arange(len(block.starts)))
        for i in np.flatnonzero(np.diff(hits.offsets.to_numpy())):
            at, kept = block.starts[i], []
            for a, b in zip(hits[int(i)].as_py(), stops[int(i)].as_py(), strict=True):
                kept.append(block.data[at:start[first[i] + a]])
                at = end[first[i] + b - 1]
            texts[i] = b"".join(x.tobytes() for x in [*kept, block.data[at:block.starts[i + 1]]]).decode()
        yield tb.replaced(block.rows, "text", texts).drop_columns(["hit_of", *_ADDED])


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without the words found in test items.

    Those of which more than ``max_coverage`` of the words are found go altogether.
    """
    def cut(docs: DataFrame) -> DataFrame:
        found = find_items(docs, items, window)
        return found.where(n_hit() <= max_coverage * F.col("hit_of")).mapInArrow(_cut, docs.schema)

    return with_others_apart(docs, ("text",), cut)
