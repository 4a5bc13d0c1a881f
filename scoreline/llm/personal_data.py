"""Personal data: exact patterns, extended by a skip-chain conditional random field.

E-mail addresses, IP addresses, payment card and phone numbers in their plain forms are
found by patterns. Other tokens with digits or an at sign are labelled by a random field
over each document: neighbouring tokens and repeated tokens (the same last digits, or the same
word) share potentials, and loopy message passing carries a label from one writing of a value to
the others. Its weights are fitted on a bounded sample of whole documents, with the patterns'
matches as labels and some of them repeated in other forms. Pattern matches always stay; the
field only adds spans it is sure of.

Spans count code points; a null text has none. Repeated rows get equal spans.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm import textblocks as tb

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 2000
SURE = 0.95
ROUNDS = 8
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# An address with or without blanks around its sign; digit groups parted by blanks, dots, dashes or
# brackets, 24 digits at most; any other word with a digit or an at sign.
_TOKEN = re.compile(r"[\w.%+-]+\x20?@\x20?[\w.-]+|(?<![\w@.-])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){0,23}(?![0-9A-Za-z_@])|"
                    r"[^\s\"'<>,;=]*[0-9@][^\s\"'<>,;=]*")
_ADDRESS = re.compile(r"[\w.%+-]+\x20?@\x20?[\w-]+(?:\.[\w-]+)+")
_OUTER = ".:!?*#$%&|()[]{}"

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with a domain after it and letters before it that no earlier match has."""
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """Check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Matches of the patterns, by kind and start."""
    found = [("email", s, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


@dataclass
class Tokens:
    """Tokens with digits or an at sign: place, features, pattern label (0: none) and links."""

    place: list[tuple[int, int]]
    features: np.ndarray
    label: np.ndarray
    links: np.ndarray  # rows: token, token, 0 for neighbours or 1 for repeated tokens


def same_value(word: str, digits: str) -> str:
    """What different writings of one value have in common: the last digits of a number, which a
    country code or a leading zero doesn't change, or the word without blanks and capitals."""
    if "@" in word or len(digits) < 7:
        return word.lower().replace(" ", "")
    return digits[-7:]


def other_writing(kind: str, value: str, rng: random.Random) -> str:
    """The value in a form that the patterns don't match."""
    groups = re.findall("[0-9]+", value)
    if kind == "email":
        return value.replace("@", " @ ")
    if kind == "phone":
        digits = "".join(groups)
        local = "0" + digits[2:]
        return rng.choice([" ".join(groups), digits, f"{local[:3]}-{local[3:6]}-{local[6:]}", f"({local[:4]}) {local[4:]}"])
    return rng.choice([".", ". ", "--"] if kind == "card" else ["-", " . "]).join(groups)


def with_other_writings(text: str, rng: random.Random) -> tuple[str, list[Span]]:
    """The text followed by its matches in other forms, which keep their label, and by equally written
    values that no match has, which have none: only the link between the writings tells them apart.
    Both stand there twice and in any order, so their neighbours say little."""
    spans = plain_spans(text)
    for kind, start, end in rng.sample(spans, min(len(spans), 4)):
        value = text[start:end]
        strange = "".join(rng.choice("0123456789") if c.isdigit() else rng.choice("abcdefghij") if c.isalpha() else c for c in value)
        for same, shown in rng.sample([(True, value), (False, strange)] * 2, 4):
            text += "\n" + (written := other_writing(kind, shown, rng))
            if same:
                spans.append((kind, len(text) - len(written), len(text)))
    return text, spans


def tokens_of(text: str, spans: list[Span]) -> Tokens:
    place, features, links, last = [], [], [], {}
    for m in _TOKEN.finditer(text):
        word = m[0].rstrip(_OUTER)
        start = m.start() + len(word) - len(word := word.lstrip(_OUTER))
        if not word:
            continue
        digits = "".join(c for c in word if "0" <= c <= "9")
        letters = sum(c.isalpha() for c in word)
        key = same_value(word, digits)
        if place:
            links.append((len(place) - 1, len(place), 0))
        if key in last and len(key) >= 6:
            links.append((last[key], len(place), 1))
        last[key] = len(place)
        place.append((start, start + len(word)))
        row = np.zeros(32)
        row[[0, 1 + min(len(digits), 19) // 2, 11 + min(letters, 8) // 2, 16 + min(word.count("."), 4), 21 + min(word.count("-"), 3)]] = 1
        row[30] = _ADDRESS.fullmatch(word) is not None
        row[25:30] = "@" in word, word[0] == "+", "(" in word, letters == 0, text[max(0, start - 3):start].endswith(("+", ") "))
        features.append(row)
    label = np.zeros(len(place), np.int64)
    starts = np.array([s for s, _ in place], np.int64)
    for kind, start, end in spans:
        first = np.searchsorted(starts, start)
        first -= first > 0 and place[first - 1][1] > start
        label[first:np.searchsorted(starts, end)] = KINDS.index(kind) + 1
    return Tokens(place, np.array(features).reshape(-1, 32), label, np.array(links, np.int64).reshape(-1, 3))


@dataclass(frozen=True)
class FieldModel:
    unary: np.ndarray      # feature x label
    pair: np.ndarray       # kind of link x label x label


def fit(documents: list[Tokens], steps: int = 600, rate: float = 0.3, ridge: float = 1e-5) -> FieldModel:
    """Weights of the largest pseudo-likelihood: every token is predicted from its features and its links' labels."""
    n, base, links = len(KINDS) + 1, 0, []
    for d in documents:
        links.append(d.links + [base, base, 0])
        base += len(d.place)
    unary, pair = np.zeros((32, n)), np.zeros((2, n, n))
    if not base:
        return FieldModel(unary, pair)
    x, y = np.vstack([d.features for d in documents]), np.concatenate([d.label for d in documents])
    links = np.vstack(links)
    near = np.zeros((base, 2, n))
    np.add.at(near, (links[:, 0], links[:, 2], y[links[:, 1]]), 1)
    np.add.at(near, (links[:, 1], links[:, 2], y[links[:, 0]]), 1)
    target, seen = np.eye(n)[y], (np.zeros_like(unary), np.zeros_like(pair))
    for _ in range(steps):
        score = x @ unary + np.einsum("tkl,kml->tm", near, pair)
        p = np.exp(score - score.max(1, keepdims=True))
        wrong = (target - p / p.sum(1, keepdims=True)) / base
        step = np.einsum("tm,tkl->kml", wrong, near)
        # Steps are scaled by each weight's own history, so rare kinds learn as fast as common ones.
        for weights, change, past in ((unary, x.T @ wrong, seen[0]), (pair, (step + step.transpose(0, 2, 1)) / 2, seen[1])):
            change -= ridge * weights
            past += change * change
            weights += rate * change / np.sqrt(past + 1e-12)
    return FieldModel(unary, pair)


def marginals(t: Tokens, model: FieldModel, rounds: int = ROUNDS) -> np.ndarray:
    """Label probabilities of each token after loopy message passing; pattern labels are fixed."""
    own = np.exp(np.clip(t.features @ model.unary, -30, 30))
    own[t.label > 0] = np.eye(own.shape[1])[t.label[t.label > 0]]
    a, b, kind = np.vstack([t.links, t.links[:, [1, 0, 2]]]).T
    back = np.roll(np.arange(len(a)), len(t.links))
    message = np.ones((len(a), own.shape[1])) / own.shape[1]
    bond = np.exp(np.clip(model.pair, -30, 30))
    for _ in range(rounds):
        belief = np.log(own + 1e-30)
        np.add.at(belief, b, np.log(message))
        out = belief[a] - np.log(message[back])
        out = np.einsum("el,elm->em", np.exp(out - out.max(1, keepdims=True)), bond[kind]) + 1e-12
        message = out / out.sum(1, keepdims=True)
    belief = np.log(own + 1e-30)
    np.add.at(belief, b, np.log(message))
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True)


def added_spans(text: str, spans: list[Span], model: FieldModel) -> list[Span]:
    """Spans the random field adds to those of the patterns."""
    t = tokens_of(text, spans)
    if not (t.label == 0).any():
        return []
    # Only values that a match stands for somewhere: a label has to come from one.
    reached = t.label > 0
    again = t.links[t.links[:, 2] == 1, :2].tolist()
    for a, b in again + again[::-1]:
        reached[a] = reached[b] = reached[a] or reached[b]
    if not (reached & (t.label == 0)).any():
        return []
    p = marginals(t, model)
    sure = np.flatnonzero(reached & (t.label == 0) & (p[:, 1:].max(1) >= SURE))
    return [(KINDS[int(p[i, 1:].argmax())], *t.place[i]) for i in sure]


def _texts(block: tb.Block) -> Iterator[tuple[int, str]]:
    """Rows that have a digit or an at sign, the only ones with anything to find."""
    for i in np.flatnonzero(block.per_row(_MARKED[block.data])):
        yield int(i), block.data[block.starts[i]:block.starts[i + 1]].tobytes().decode()


_MARKED = tb.byte_table(b"0123456789@")


def train(docs: DataFrame, sample: int = SAMPLE) -> FieldModel:
    """Fit the field on the ``sample`` documents with the smallest hashes that have digits or an at sign."""
    order = F.xxhash64("text")
    marked = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    last = marked.select(order.alias("order")).orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    texts = sorted({r.text for r in marked.where(order <= last).dropDuplicates().collect()}) if last is not None else []
    rng = random.Random(0)
    return fit([tokens_of(*with_other_writings(text, rng)) for text in texts])


def find_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """Per document: ``doc_id``, ``plain`` (pattern matches) and ``spans`` (all), as ``kind:start:end``
    ordered by kind and start."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written_out(spans: list[Span]) -> list[str]:
            return [f"{k}:{s}:{e}" for k, s, e in sorted(set(spans), key=lambda x: (KINDS.index(x[0]), *x[1:]))]

        for block in tb.blocks(batches):
            plain: list[list[str]] = [[] for _ in range(len(block.starts) - 1)]
            spans = list(plain)
            for i, text in _texts(block):
                base = plain_spans(text)
                plain[i], spans[i] = written_out(base), written_out(base + added_spans(text, base, shared.value))
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(plain, kind), pa.array(spans, kind)],
                                             names=["doc_id", "plain", "spans"])

    return docs.select("doc_id", "text").mapInArrow(found, "doc_id long, plain array<string>, spans array<string>")
