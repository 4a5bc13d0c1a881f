"""Whole texts as arrays of bytes, words and lines, one bounded block of rows at a time.

Tasks receive documents as Arrow batches. The text column of a batch is one run of UTF-8
bytes with an offset per row, so words, lines and their hashes are found for many
documents at once with array operations. A block holds whole documents of about
``BLOCK_BYTES`` together; only a document longer than that makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_STEPS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one, so equal only for equal input."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_table(members: bytes | Iterable[int]) -> np.ndarray:
    """True for the byte values given."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


BLANK = byte_table([0x20, *range(0x09, 0x0E)])
LETTER_OR_DIGIT = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Block:
    """Rows of a batch with their text: row i has bytes ``starts[i]:starts[i + 1]`` of ``data``."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each row."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def count(self, row: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """How many entries (or what total weight) belong to each row."""
        return np.bincount(row, weights, len(self.starts) - 1).astype(np.int64)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of whole rows; a null text has no bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield Block(batch.slice(at, to - at), data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
            at = to


def runs(block: Block, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of marked bytes that stay within a row: start, end, row."""
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    filled = np.flatnonzero(np.diff(block.starts))
    edge = block.starts[filled]
    first[edge] = member[edge]
    edge = block.starts[filled + 1] - 1
    last[edge] = member[edge]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(block.starts, start, "right") - 1


def lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines split at line feeds, as many as a split gives: start, end, row."""
    breaks = np.flatnonzero(block.data == 10)
    inside = np.searchsorted(block.starts, breaks, "right") - 1
    rows = np.arange(len(block.starts) - 1)
    row = np.concatenate([rows, inside])
    start = np.concatenate([block.starts[:-1], breaks + 1])
    end = np.concatenate([block.starts[1:], breaks])
    return start[np.lexsort((start, row))], end[np.lexsort((end, row))], np.sort(row)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_STEPS["up"]) < n:
        for name, step in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, step & _MASK, np.uint64)
            steps[0] = 1
            _STEPS[name] = np.cumprod(steps)
    return _STEPS["up"][:n], _STEPS["down"][:n]


def sequence_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices ``start:end`` of a sequence of 64-bit values.

    Prefix sums of a polynomial, so any number of slices, also overlapping ones, costs one
    pass over the values. Equal slices have equal hashes wherever they stand.
    """
    up, down = _powers(len(values) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte slices."""
    return sequence_hashes(_BYTE_VALUE[data], start, end)


def grams(word: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each ``n`` consecutive words of one row, with the place of its first word."""
    if len(word) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(row[n - 1:] == row[:len(row) - n + 1])
    total = np.full(len(at), n, np.uint64)
    for k in range(n):
        total = mix(total * np.uint64(_BASE) + word[at + k])
    return total, at


def repeated(key: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of keys within rows: which occur more than once in their row, and which occurred before."""
    both = mix(key + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    again, more = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:][same]] = True
    more[order[1:][same]] = True
    more[order[:-1][same]] = True
    return more, again


def as_lists(values: np.ndarray, row: np.ndarray, rows: int, kind: pa.DataType) -> pa.ListArray:
    """One list per row from values ordered by row."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def replaced(rows: pa.RecordBatch, name: str, values: list | np.ndarray) -> pa.RecordBatch:
    """The rows with other values in one column, of the same type as before."""
    at = rows.schema.get_field_index(name)
    return rows.set_column(at, rows.schema.field(at), pa.array(values, rows.schema.field(at).type))
