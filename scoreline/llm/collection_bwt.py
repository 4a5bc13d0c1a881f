"""Burrows-Wheeler transform and common prefixes of many short strings, one column at a time.

Round j adds the suffix of length j of every string to the sorted list of all shorter ones.
A suffix that grows by the symbol before it lands where a stable sort of the list by those
symbols puts it, so no two suffixes are ever compared. The list is held as two byte
sequences that each round reads and writes once from front to back: the symbol before each
suffix (the transform) and the length of the prefix it shares with the suffix above it.
"""

from __future__ import annotations

import numpy as np

NONE_BEFORE = 255  # marks whole strings; UTF-8 text never has this byte


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest value in each range, both ends included."""
    width = high - low + 1
    level = np.frexp(width)[1] - 1
    table = np.empty((int(level.max(initial=0)) + 1, len(values)), np.uint8)
    table[0] = values
    for k in range(1, len(table)):
        half, n = 1 << (k - 1), len(values) - (1 << k) + 1
        np.minimum(table[k - 1, :n], table[k - 1, half:half + n], out=table[k, :n])
    return np.minimum(table[level, low], table[level, high + 1 - (1 << level)])


def build(data: np.ndarray, start: np.ndarray, end: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The transform of the strings ``data[start:end]`` and the common prefixes, counted up to ``most``.

    The first ``len(start)`` entries are the empty suffixes, in the order of the strings.
    """
    strings = len(start)
    before, common = data[end - 1], np.zeros(strings, np.uint8)
    string, fresh = np.arange(strings), np.ones(strings, bool)
    for size in range(1, int((end - start).max(initial=0)) + 1):
        order = np.argsort(before, kind="stable")[:np.count_nonzero(before != NONE_BEFORE)]
        added = fresh[order]
        changed = added.copy()
        changed[1:] |= added[:-1]  # the entry below a new one has a new neighbour, too
        at = np.flatnonzero(changed)
        at = at[at > 0]
        above, here = order[at - 1], order[at]
        alike = before[above] == before[here]
        prefix = np.zeros(len(at), np.uint8)
        prefix[alike] = np.minimum(_range_minima(common, above[alike] + 1, here[alike]), most - 1) + 1

        # The strings behind the new entries, in the order of the list.
        rank = np.empty(len(before), np.int64)
        rank[np.flatnonzero(fresh)] = string
        string = rank[order[added]]
        old = np.concatenate([np.ones(strings, bool), ~added])
        grown, shared = np.empty(len(old), np.uint8), np.zeros(len(old), np.uint8)
        grown[old], shared[old] = before, common
        left = end[string] - size - 1
        grown[~old] = np.where(left >= start[string], data[left], NONE_BEFORE)
        shared[strings + at] = prefix
        before, common, fresh = grown, shared, ~old
    return before, common


def places(before: np.ndarray, strings: int, longest: int) -> np.ndarray:
    """Where the suffix of each length (column) of each string (row) stands in the list; -1 if there is none."""
    order = np.argsort(before, kind="stable")[:np.count_nonzero(before != NONE_BEFORE)]
    grows = np.full(len(before) + 1, -1, np.int32)  # the last entry keeps -1 at -1
    grows[order] = np.arange(strings, strings + len(order))
    place = np.empty((longest + 1, strings), np.int32)
    place[0] = np.arange(strings)
    for size in range(1, longest + 1):
        place[size] = grows[place[size - 1]]
    return place.T
