"""Toxicity: a support vector machine on a gapped-subsequence string kernel.

Insults are recognised by their letters in order, with gaps allowed, so inserted or changed
characters ("id-iot", "i d i o t", "idxiot") cost similarity instead of hiding the word.

Every word, with a mark for its beginning, is cut into overlapping pieces of six symbols.
The kernel compares a piece with a few dozen landmark pieces (Nystroem approximation), and
a linear machine scores the result. A text is as toxic as its worst piece. Labels mark whole
texts, so training takes the pieces that toxic texts have far more often than clean ones.

Null and empty texts have no pieces and get the lowest score. Each task scores a different
piece once, so the kernel's cost follows the vocabulary, not the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreline.llm import textblocks as tb
from scoreline.llm.labelled import labelled_sample

SAMPLE = 8000
PIECE = 6
STEP = 3
LANDMARKS = 64
DECAY = 0.6
ORDER = 3
SHARPNESS = 3
CACHED_PIECES = 1 << 20
PLACES = np.array(list(combinations(range(PIECE), ORDER)))
COST = (DECAY ** (PLACES[:, -1] - PLACES[:, 0] + 1)).astype(np.float32)
_BEGIN = 1
_LETTER = tb.LOWER.copy()
_LETTER[:0x30] = 0
_LETTER[0x3A:0x41] = 0
_LETTER[0x5B:0x61] = 0
_LETTER[0x7B:0x80] = 0
_LETTER[0xC0:] = 0  # lead bytes: the following byte tells letters of one script apart


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float


def pieces(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all words of a block, six symbols packed in one number, and their rows.

    Punctuation inside a word is dropped, and single letters in a row are read as one word.
    """
    data = block.data
    symbol = _LETTER[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    symbol = symbol + np.uint8(0x20) * accented
    start, end, row = tb.runs(block, ~tb.BLANK[data])
    at = np.flatnonzero(symbol)
    word = np.searchsorted(start, at, "right") - 1
    letters = np.bincount(word, minlength=len(start))
    full = np.flatnonzero(letters)
    letters, row = letters[full], row[full]
    if not len(full):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    opens = np.ones(len(full), bool)
    opens[1:] = (letters[1:] > 1) | (letters[:-1] > 1) | (row[1:] != row[:-1])
    first = np.flatnonzero(opens)
    length, row = np.add.reduceat(letters, first) + 1, row[first]

    stream = np.zeros(int(length.sum()) + PIECE, np.uint8)
    begin = np.concatenate([[0], np.cumsum(length)[:-1]])
    is_letter = np.ones(len(stream) - PIECE, bool)
    is_letter[begin] = False
    stream[begin] = _BEGIN
    stream[:-PIECE][is_letter] = symbol[at]
    count = np.maximum(1, -(-(length - PIECE) // STEP) + 1)
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place = np.repeat(begin, count) + STEP * inner
    size = np.minimum(PIECE, np.repeat(begin + length, count) - place)
    packed = np.zeros(len(place), np.uint64)
    for k in range(PIECE):
        packed |= np.where(k < size, stream[place + k], 0).astype(np.uint64) << np.uint64(8 * k)
    return packed, np.repeat(row, count)


def subsequences(piece: np.ndarray) -> np.ndarray:
    """The symbols at each of ``PLACES`` of each piece as one number (0 beyond the piece's end)."""
    symbol = piece.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.uint64)
    key = np.zeros((len(piece), len(PLACES)), np.uint64)
    for k in range(ORDER):
        key |= symbol[:, PLACES[:, k]] << np.uint64(8 * k)
    key[symbol[:, PLACES[:, -1]] == 0] = 0
    return key


def kernel(piece: np.ndarray, landmark: np.ndarray) -> np.ndarray:
    """Weight of the subsequences of ``ORDER`` symbols that each piece shares with each landmark.

    Every symbol that a subsequence spans, in either string, costs a factor ``DECAY``. Pieces
    are short, so their subsequences are listed and looked up among those of the landmarks.
    """
    theirs = subsequences(landmark)
    known, number = np.unique(np.append(theirs, 0), return_inverse=True)
    table = np.zeros((len(known), len(landmark)), np.float32)
    np.add.at(table, (number[:-1], np.repeat(np.arange(len(landmark)), len(PLACES))), np.tile(COST, len(landmark)))
    table[0] = 0
    total = np.zeros((len(piece), len(landmark)), np.float32)
    for key, cost in zip(subsequences(piece).T, COST, strict=True):
        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
        shared = np.flatnonzero((known[at] == key) & (key > 0))
        total[shared] += cost * table[at[shared]]
    return total


def norm(piece: np.ndarray) -> np.ndarray:
    """Square root of the kernel of each piece with itself."""
    key, total = subsequences(piece), np.zeros(len(piece), np.float32)
    for i, cost in enumerate(COST):
        total += cost * (((key == key[:, i:i + 1]) & (key > 0)) @ COST)
    return np.sqrt(np.maximum(total, 1e-9))


def similarity(piece: np.ndarray, landmark: np.ndarray) -> np.ndarray:
    """The kernel scaled so that a piece has similarity 1 with itself (0 for very short ones).

    A power of a kernel is a kernel; it keeps words apart that share only some letters.
    """
    return (kernel(piece, landmark) / np.outer(norm(piece), norm(landmark))) ** SHARPNESS


def _margins(piece: np.ndarray, model: ToxicityModel) -> np.ndarray:
    out = [similarity(piece[i:i + 8192], model.landmarks) @ model.weights for i in range(0, len(piece), 8192)]
    return np.concatenate([*out, np.zeros(0)]) + model.intercept


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the primal."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        s = x[inside] * weight[inside, None]
        new = np.linalg.solve(s.T @ x[inside] + ridge * np.eye(len(w)), s.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(piece: np.ndarray, text: np.ndarray, label: np.ndarray) -> ToxicityModel:
    """Train on distinct pieces of texts: ``piece[i]`` occurs in text ``text[i]`` with label ``label[text[i]]``."""
    nothing = ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -1.0, 1.0, 0.0)
    toxic, clean = max(1, int(label.sum())), max(1, int((1 - label).sum()))
    if not label.any() or not len(piece):
        return nothing
    vocabulary, number = np.unique(piece, return_inverse=True)
    seen = np.bincount(number, label[text], len(vocabulary))
    other = np.bincount(number, 1 - label[text], len(vocabulary))
    odds = np.log((seen + 0.5) / (toxic + 1)) - np.log((other + 0.5) / (clean + 1))
    evidence = seen * np.maximum(odds, 0)

    landmarks = list(np.argsort(-other, kind="stable")[:LANDMARKS // 4])
    for k in np.argsort(-evidence, kind="stable")[:2000]:
        if len(landmarks) < LANDMARKS and similarity(vocabulary[k:k + 1], vocabulary[landmarks]).max() < 0.5:
            landmarks.append(k)
    landmark = vocabulary[landmarks]
    values, vectors = np.linalg.eigh(similarity(landmark, landmark).astype(float))
    good = values > 1e-3
    project = vectors[:, good] / np.sqrt(values[good])
    mapped = np.concatenate([similarity(vocabulary[i:i + 8192], landmark) @ project for i in range(0, len(vocabulary), 8192)])

    # A label marks a whole text. The pieces that bear it are those that toxic texts have eight
    # times as often as clean ones; what clean texts have is clean, more surely the more have it.
    chance = other * toxic / clean
    bearing = np.where(seen > np.maximum(8 * chance, 2), seen - chance, 0.0)
    y = np.repeat([1.0, -1.0], len(vocabulary))
    weight = np.concatenate([bearing / toxic, other / clean])
    used = weight > 0
    w = _machine(np.vstack([mapped, mapped])[used], y[used], weight[used])
    worth = mapped @ w[:-1] + w[-1]
    worst = np.full(len(label), worth.min())
    np.maximum.at(worst, text, worth[number])
    slope, offset = _logistic(worst, label)
    return ToxicityModel(landmark, project @ w[:-1], float(w[-1]), slope, offset)


def _logistic(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities."""
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / (len(label) - label.sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
    return max(float(w[0]), 1e-3), float(w[1])


def _labelled_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        piece, row = pieces(block)
        order = np.lexsort((piece, row))
        piece, row = piece[order], row[order]
        new = np.ones(len(piece), bool)
        new[1:] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), block.rows.column("label"),
             tb.as_lists(piece[new].view(np.int64), row[new], len(block.starts) - 1, pa.int64())],
            names=["doc_id", "label", "piece"])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit the machine on at most ``sample`` labelled documents."""
    rows = labelled_sample(docs, labels, label, sample).mapInArrow(
        _labelled_pieces, "doc_id long, label int, piece array<long>").toArrow().sort_by("doc_id")
    found = rows["piece"].combine_chunks()
    sizes = np.array([len(x) for x in found], np.int64)
    return fit(found.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes),
               rows["label"].to_numpy().astype(int))


class _Scored:
    """Margins of the pieces seen lately, at most ``CACHED_PIECES``."""

    def __init__(self, model: ToxicityModel):
        self.model, self.piece, self.margin = model, np.zeros(0, np.uint64), np.zeros(0)

    def __call__(self, piece: np.ndarray) -> np.ndarray:
        wanted, back = np.unique(piece, return_inverse=True)
        at = np.minimum(np.searchsorted(self.piece, wanted), max(0, len(self.piece) - 1))
        known = self.piece[at] == wanted if len(self.piece) else np.zeros(len(wanted), bool)
        margin = np.empty(len(wanted))
        margin[known] = self.margin[at[known]]
        margin[~known] = _margins(wanted[~known], self.model)
        if len(self.piece) > CACHED_PIECES:
            self.piece, self.margin = wanted, margin
        else:
            both = np.concatenate([self.piece, wanted[~known]])
            order = np.argsort(both, kind="stable")
            self.piece, self.margin = both[order], np.concatenate([self.margin, margin[~known]])[order]
        return margin[back]


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the probability of being toxic for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins, m = _Scored(shared.value), shared.value
        for block in tb.blocks(batches):
            piece, row = pieces(block)
            worst = np.full(len(block.starts) - 1, -2.0)
            np.maximum.at(worst, row, margins(piece))
            p = 1 / (1 + np.exp(-np.clip(m.slope * worst + m.offset, -35, 35)))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(p)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
