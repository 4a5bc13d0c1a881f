"""Byte-pair encoding of whole documents with the vocabulary of a published tokenizer, and back.

A text is split into pieces (words with the blank before them, numbers, punctuation, white
space), and the bytes of each piece are merged by the vocabulary's ranked pairs. A segment
tree holds the rank of every pair of neighbours: its root is the lowest rank, the leftmost of
equal ones, so it names the next merge, and a merge changes three leaves and the nodes above
them. A piece of n bytes costs n log n steps, however long it is. The trees of short pieces are
rows of one array and are worked on together. Pieces met before are looked up; how many are
remembered is bounded and doesn't change the result.

Special tokens of the vocabulary that stand in a text are encoded as such. A null or empty text
has no tokens and decodes to an empty text. Every row is encoded by itself, so repeated rows and
ids don't matter. Letters and digits are told apart by the ``regex`` library's Unicode version;
characters that are newer than the tokenizer can be split at other places than it would.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scoreline.llm import textblocks as tb

# White space in Unicode's sense.
_SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|"
                       rf"[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
REMEMBERED = 500_000  # pieces a task keeps the tokens of
SIDE_BY_SIDE = 64  # bytes; shorter pieces are merged many at a time, longer ones alone and not remembered
_AT_ONCE = 20_000  # pieces whose trees are in memory together
_NO_PAIR = 1 << 62


@dataclass(frozen=True)
class Vocabulary:
    """``pairs`` maps two neighbouring tokens to their rank, ``merged`` a rank to the token they become."""

    bytes_of: dict[int, bytes]
    single: list[int]
    pairs: dict[tuple[int, int], int]
    merged: list[int]
    special: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: itself if it is printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file (JSON), which has a few ten thousand entries.

    Files that ask for something else, such as lower case or a blank before the text, are refused.
    """
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    model, split = data["model"], data["pre_tokenizer"] or {}
    plain = (data["normalizer"] is None and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
             and split.get("use_regex", True) and model["type"] == "BPE" and not model.get("ignore_merges")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in data["added_tokens"]))
    if not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    letters, ids = byte_letters(), model["vocab"]
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return Vocabulary(
        bytes_of={i: bytes(letters[c] for c in text) for text, i in ids.items() if text not in special}
        | {i: text.encode() for text, i in special.items()},
        single=[ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])],
        pairs={(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)},
        merged=[ids[a + b] for a, b in merges], special=special)


def merge_pairs(tokens: list[int], pairs: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge the leftmost pair of lowest rank until no neighbours are a pair.

    Leaf k of the tree belongs to the pair that begins at token k; it holds the pair's rank and k.
    """
    n = len(tokens)
    if n < 2:
        return tokens
    rank_of = pairs.get
    leaves = [_NO_PAIR if (rank := rank_of(pair)) is None else rank << 32 | k for k, pair in enumerate(zip(tokens, tokens[1:]))]
    if min(leaves) == _NO_PAIR:
        return tokens
    size = 1 << (n - 2).bit_length()
    tree = [_NO_PAIR] * size + leaves + [_NO_PAIR] * (size - n + 1)
    for k in range(size - 1, 0, -1):
        left, right = tree[2 * k], tree[2 * k + 1]
        tree[k] = left if left < right else right
    tokens, after, before = tokens.copy(), list(range(1, n + 1)), list(range(-1, n))
    while (best := tree[1]) < _NO_PAIR:
        k = best & 0xFFFFFFFF
        gone = after[k]
        follower = after[k] = after[gone]
        token = tokens[k] = merged[best >> 32]
        tokens[gone] = -1
        changed = [(k, None)]
        if follower < n:
            before[follower] = k
            changed = [(gone, None), (k, rank_of((token, tokens[follower])))]
        if (former := before[k]) >= 0:
            changed.append((former, rank_of((tokens[former], token))))
        for leaf, rank in changed:
            value = _NO_PAIR if rank is None else rank << 32 | leaf
            leaf += size
            tree[leaf] = value
            while leaf > 1:
                other = tree[leaf ^ 1]
                if other < value:
                    value = other
                leaf >>= 1
                if tree[leaf] == value:
                    break
                tree[leaf] = value
    return [t for t in tokens if t >= 0]


class PairTable:
    """The vocabulary's pairs as sorted numbers, to look up many at once."""

    def __init__(self, pairs: dict[tuple[int, int], int], merged: list[int]):
        left, right = np.array([*pairs, (-1, -1)], np.int64).T
        ranks = np.array([*pairs.values(), -1], np.int64)
        order = np.argsort(left << 32 | right)
        self.key, self.rank, self.merged = (left << 32 | right)[order], ranks[order], np.array([*merged, -1], np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the tree holds for pairs that begin ``at`` these places; -1 stands for no token."""
        key = left << 32 | right
        found = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        known = (self.key[found] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank[found] << 32 | at, _NO_PAIR)


def merge_side_by_side(pieces: list[list[int]], table: PairTable, size: int) -> list[bytes]:
    """As :func:`merge_pairs` for many pieces of at most ``size - 1`` tokens, each with a tree of its own.

    Every row of the arrays is a piece; its tokens begin at place 1, so that both ends have a
    neighbour that is no token. Each round merges one pair in every piece that has one.
    """
    lengths = np.array([len(p) for p in pieces])
    tokens, places = np.full((len(pieces), size + 1), -1), np.arange(size + 1)
    tokens[(places > 0) & (places <= lengths[:, None])] = np.concatenate(pieces)
    after, before = np.tile(places + 1, (len(pieces), 1)), np.tile(places - 1, (len(pieces), 1))
    tree = np.full((len(pieces), 2 * size), _NO_PAIR)
    tree[:, size:] = table.leaves(tokens[:, :-1], tokens[:, 1:], places[:-1])
    level = size // 2
    while level:
        tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        level //= 2
    row = np.arange(len(pieces))
    while len(row := row[tree[row, 1] < _NO_PAIR]):
        best = tree[row, 1]
        at = best & 0xFFFFFFFF
        gone, former = after[row, at], before[row, at]
        follower = after[row, gone]
        token = tokens[row, at] = table.merged[best >> 32]
        tokens[row, gone] = -1
        after[row, at], before[row, follower] = follower, at
        for leaf, value in ((gone, _NO_PAIR), (at, table.leaves(token, tokens[row, follower], at)),
                            (former, table.leaves(tokens[row, former], token, former))):
            node = leaf + size
            tree[row, node] = value
            for _ in range(size.bit_length() - 1):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
    left = tokens >= 0
    packed, ends = tokens[left].astype("<u4").tobytes(), 4 * np.concatenate([[0], np.cumsum(left.sum(axis=1))])
    return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def encoder(vocabulary: Vocabulary) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their tokens, each as four bytes, the lowest first."""
    v, table, known = vocabulary, PairTable(vocabulary.pairs, vocabulary.merged), {}
    special = {text: np.array([i], "<u4").tobytes() for text, i in v.special.items()}
    parts = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def pieces_of(text: str) -> list[str]:
        if parts is None or not any(s in text for s in special):
            return PIECES.findall(text)
        return [piece for k, part in enumerate(parts.split(text)) for piece in ([part] if k % 2 else PIECES.findall(part))]

    def learn(new: list[str]) -> dict[str, bytes]:
        """Tokens of new pieces; those of the long ones are returned instead of remembered."""
        by_size, alone = {}, {}
        for piece in new:
            tokens = [v.single[b] for b in piece.encode()]
            if len(tokens) < SIDE_BY_SIDE:
                by_size.setdefault(max(2, 1 << len(tokens).bit_length()), []).append((piece, tokens))
            else:
                alone[piece] = np.array(merge_pairs(tokens, v.pairs, v.merged), "<u4").tobytes()
        for size, group in by_size.items():
            for at in range(0, len(group), _AT_ONCE):
                names, tokens = zip(*group[at:at + _AT_ONCE])
                known.update(zip(names, merge_side_by_side(list(tokens), table, size)))
        return alone

    def encode(texts: list[str]) -> list[bytes]:
        split = [pieces_of(text) for text in texts]
        if len(known) > REMEMBERED:
            known.clear()
        known.update(special)
        alone = learn(list(set().union(*split).difference(known)))
        of = (known | alone if alone else known).__getitem__
        return [b"".join(map(of, pieces)) for pieces in split]

    return encode


def _with_column(docs: DataFrame, source: str, name: str, kind: T.DataType, function: Callable[[], Callable[[list], list]],
                 arrow: pa.DataType) -> DataFrame:
    """The rows with a column worked out from another, in place of one of that name; a few texts at a time."""
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(name, kind)])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = function()
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(source)), 0).to_numpy(zero_copy_only=False))
            for at in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(size // tb.BLOCK_BYTES)) + 1):
                if len(at):
                    rows = batch.slice(at[0], len(at))
                    yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(of(rows.column(source).to_pylist()), arrow)],
                                                     names=[*kept, name])

    return docs.mapInArrow(add, schema)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """The documents with their tokens in ``tokens``: four bytes each, the lowest first, as training files store them.

    The vocabulary is sent to the executors once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def function():
        tokens_of = encoder(shared.value)
        return lambda texts: tokens_of([t or "" for t in texts])

    return _with_column(docs, text, "tokens", T.BinaryType(), function, pa.binary())


def decode(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens") -> DataFrame:
    """The documents with the text that ``tokens`` stand for in ``decoded``, special tokens included.

    Bytes that are not UTF-8, as when tokens were cut off, become replacement characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.bytes_of)

    def function():
        of = shared.value.__getitem__
        return lambda packed: [b"".join(map(of, np.frombuffer(t or b"", "<u4").tolist())).decode("utf-8", "replace") for t in packed]

    return _with_column(docs, tokens, "decoded", T.StringType(), function, pa.string())
