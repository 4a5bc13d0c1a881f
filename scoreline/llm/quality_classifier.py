"""Quality classifier: logistic regression on hashed word n-grams.

A text is cut into words and runs of punctuation; single tokens and pairs of neighbours are
hashed to ``2 ** BITS`` features weighted by their share of the text. The weights are fitted
on a bounded labelled sample with follow-the-regularised-leader updates, one example at a
time, which leaves most of them at zero. A document's score is the logistic function of one
sparse dot product over its whole text.

Null and empty texts have no features and get the score of the intercept alone. With no
labelled rows, or labels of one kind, every score leans to what was seen (0.5 for nothing).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreline.llm import textblocks as tb
from scoreline.llm.labelled import labelled_sample

BITS = 18
SAMPLE = 8000
EPOCHS = 4
SCALE = 20.0


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    intercept: float


def features(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of a block's tokens and token pairs, their rows, and the tokens of each row.

    A token followed by itself is one feature whatever the token is: repetition looks alike
    in every vocabulary.
    """
    letters = tb.LETTER_OR_DIGIT[block.data]
    words, marks = tb.runs(block, letters), tb.runs(block, ~letters & ~tb.BLANK[block.data])
    start, end, row = (np.concatenate(x) for x in zip(words, marks, strict=True))
    order = np.argsort(start)
    row = row[order]
    token = tb.byte_hashes(block.data, start[order], end[order])
    pair, at = tb.grams(token, row, 2)
    pair[token[at] == token[at + 1]] = 1
    number = (np.concatenate([token, pair]) >> np.uint64(64 - BITS)).astype(np.int64)
    return number, np.concatenate([row, row[at]]), block.count(row)


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        number, row, tokens = features(block)
        key, count = np.unique(row * (1 << BITS) + number, return_counts=True)
        row = key >> BITS
        share = SCALE * count / np.maximum(tokens, 1)[row]
        n = len(block.starts) - 1
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), block.rows.column("label"),
             tb.as_lists((key & ((1 << BITS) - 1)).astype(np.int32), row, n, pa.int32()),
             tb.as_lists(share.astype(np.float32), row, n, pa.float32())],
            names=["doc_id", "label", "feature", "value"])


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int, epochs: int = EPOCHS, alpha: float = 0.2,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """Weights after following the regularised leader through the examples ``epochs`` times.

    Feature number ``size`` is the intercept, which is not drawn to zero.
    """
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def leader(at: np.ndarray) -> np.ndarray:
        pull = np.where(at == size, 0.0, l1)
        w = (np.sign(z[at]) * pull - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= pull, 0.0, w)

    shuffle = np.random.default_rng(7)
    for _ in range(epochs):
        for k in shuffle.permutation(len(examples)):
            feature, value, label = examples[k]
            at, x = np.append(feature, size), np.append(value, 1.0)
            w = leader(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = leader(np.arange(size + 1))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit the classifier on at most ``sample`` labelled documents, featurised by the tasks."""
    rows = labelled_sample(docs, labels, label, sample).mapInArrow(
        _examples, "doc_id long, label int, feature array<int>, value array<float>").toArrow().sort_by("doc_id")
    examples = [(f.values.to_numpy(), v.values.to_numpy(), y.as_py()) for f, v, y in
                zip(rows["feature"], rows["value"], rows["label"], strict=True)]
    return fit_ftrl(examples, 1 << BITS)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the probability of good quality for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tb.blocks(batches):
            number, row, tokens = features(block)
            total = np.bincount(row, shared.value.weights[number], len(tokens))
            margin = SCALE * total / np.maximum(tokens, 1) + shared.value.intercept
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
