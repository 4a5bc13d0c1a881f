"""Exact repeats: every byte covered by a long string that an earlier document has too.

Strings of ``LENGTH`` bytes are compared wherever they start. Each text is cut into pieces
of consecutive strings that share their smallest ``GRAM``-byte hash, the anchor; equal
strings always have equal anchors, so all places of a string meet in the same bucket. There
the Burrows-Wheeler transform of the pieces is built column by column, and neighbours in
it with a common prefix of ``LENGTH`` bytes are places of one string. Pieces that share no
surroundings of their anchor with another document's are left out before. Equal pieces are
found by hash: near each other before the shuffle, so that common passages and copied
documents shrink, and again in the bucket. Matches never cross documents.

A null text is empty; a missing id comes after all others. Rows with the same id never cover
each other; if their texts have the same length too, they share what is removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm import collection_bwt
from scoreline.llm import textblocks as tb
from scoreline.llm.shared import text_key
from scoreline.llm.text_spans import LAST_ID, text_mark, without_spans

LENGTH = 50
GRAM = 8  # as many as fit one 64-bit value
SENT_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
PIECE_STRINGS = LENGTH - GRAM + 1
AROUND = (LENGTH - GRAM) // 2  # each string has so many bytes before or after its anchor
PART_BYTES = 1 << 17  # hashed at a time, to stay in the processor's cache
PART_PIECES = 1 << 11
SORTED_TOGETHER = 2048  # pieces, or all of one anchor
_CODEC = pa.Codec("zstd", compression_level=5)


def _packed(values: np.ndarray) -> bytes:
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + _CODEC.compress(raw, asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(_CODEC.decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True), kind)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on."""
    return tb.mix(np.ndarray(max(0, len(data) - GRAM + 1), "<u8", np.ascontiguousarray(data), strides=(1,)))


def smallest_hashes(data: np.ndarray) -> np.ndarray:
    """For each string of ``LENGTH`` bytes, the smallest hash of the ``GRAM``-byte strings in it."""
    found = []
    for low in range(0, len(data) - LENGTH + 1, PART_BYTES):
        least, have, want = _grams(data[low:low + PART_BYTES + LENGTH - 1]), 1, LENGTH - GRAM + 1
        while have < want:
            step = min(have, want - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        found.append(least)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of pieces ordered by place."""
    parts = [slice(k, k + PART_PIECES) for k in range(0, len(start), PART_PIECES)]
    found = [tb.byte_hashes(data[start[p][0]:end[p][-1]], start[p] - start[p][0], end[p] - start[p][0]) for p in parts]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def pieces(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of up to ``PIECE_STRINGS`` consecutive strings with one smallest hash: first byte, end, row, hash."""
    least = smallest_hashes(block.data)
    row = np.repeat(np.arange(len(block.starts) - 1), np.diff(block.starts))[:len(least)]
    inside = np.arange(len(least)) + LENGTH <= block.starts[row + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(least))
    first, last = first[inside[first]], last[inside[first]]
    run, part = _counted(-(-(last - first) // PIECE_STRINGS))
    first = first[run] + part * PIECE_STRINGS
    return first, np.minimum(last[run], first + PIECE_STRINGS) - 1 + LENGTH, row[first], least[first]


def _counted(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, the group of each member and its number in the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _earliest(name: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the smallest owner of its name and the first entry with both."""
    order = np.lexsort((owner, name))
    new = np.ones(len(order), bool)
    new[1:] = name[order][1:] != name[order][:-1]
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return owner[first], first


def _send(buckets: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces by bucket, and under negative buckets the spans already known to stand in an earlier document."""
    for block in tb.blocks(batches, size=SENT_BYTES):
        ids = block.rows.column("doc_id").fill_null(LAST_ID).to_numpy()
        start, end, row, least = pieces(block)
        size = block.rows.column("mark").to_numpy()
        known = ids[row] > _earliest(_names(block.data, start, end), ids[row])[0]
        out = []

        def place(first: np.ndarray, last: np.ndarray, row: np.ndarray, block=block, ids=ids, size=size) -> bytes:
            columns = np.stack([ids[row], size[row], first - block.starts[row], last - first])
            return _packed(np.diff(columns, prepend=0).astype(np.int64))

        if known.any():
            first, last, of = start[known], end[known], row[known]
            new = np.append(True, (of[1:] != of[:-1]) | (first[1:] > last[:-1]))
            out.append((-1 - int(ids[0] % buckets), place(first[new], last[np.append(new[1:], True)], of[new]), None))
        start, end, row, bucket = start[~known], end[~known], row[~known], (least[~known] % np.uint64(buckets)).astype(np.int64)
        by = np.argsort(bucket, kind="stable")
        cut = np.searchsorted(bucket[by], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cut)):
            mine = by[cut[b]:cut[b + 1]]
            piece, inner = _counted(end[mine] - start[mine])
            out.append((int(b), place(start[mine], end[mine], row[mine]), _packed(block.data[start[mine][piece] + inner])))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            zip(*out, strict=True) if out else ([], [], []), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
            names=["bucket", "place", "data"])


def _may_share(data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces whose anchor has the same bytes before or after it in another document, ordered by anchor; and the anchors.

    A string holds its anchor and ``AROUND`` bytes on one side of it at least, so pieces
    that share a string are always among them.
    """
    anchor, names, pieces = np.zeros(len(start), np.uint64), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low in range(0, len(start), PART_PIECES):
        part = slice(low, low + PART_PIECES)
        here, first, last = data[start[part][0]:end[part][-1]], start[part] - start[part][0], end[part] - start[part][0]
        piece, inner = _counted(last - first - GRAM + 1)
        at = first[piece] + inner
        gram = _grams(here)[at]
        anchor[part] = np.minimum.reduceat(gram, np.flatnonzero(inner == 0))
        held = np.flatnonzero(gram == anchor[part][piece])
        piece, at = piece[held], at[held]
        before, after = at - AROUND >= first[piece], at + GRAM + AROUND <= last[piece]
        at = np.concatenate([at[before] - AROUND, at[after]])
        names.append(tb.byte_hashes(here, at, at + GRAM + AROUND))
        pieces.append(low + np.concatenate([piece[before], piece[after]]))
    name, piece = np.concatenate(names), np.concatenate(pieces)
    order = np.argsort(name, kind="stable")
    name, piece = name[order], piece[order]
    new = np.flatnonzero(np.append(True, name[1:] != name[:-1])[:len(name)])
    if not len(new):
        return new, anchor[new]
    several = np.minimum.reduceat(owner[piece], new) < np.maximum.reduceat(owner[piece], new)
    found = np.unique(piece[np.repeat(several, np.diff(np.append(new, len(name))))])
    found = found[np.argsort(anchor[found], kind="stable")]
    return found, anchor[found]


def shared_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that a smaller owner's piece has too: piece, first and last string of the run."""
    before, common = collection_bwt.build(data, start, end, LENGTH)
    longest = int((end - start).max())
    place = collection_bwt.places(before, len(start), longest)
    held = place >= 0
    owners = np.empty(len(before), np.int64)
    owners[place[held]] = np.broadcast_to(owner[:, None], place.shape)[held]
    new = common < LENGTH
    least = np.minimum.reduceat(owners, np.flatnonzero(new))[np.cumsum(new) - 1]
    hit = np.zeros((len(start), longest - LENGTH + 3), np.int8)
    hit[:, 1:-1] = ((owners > least)[place] & held)[:, :LENGTH - 1:-1]
    edge = np.diff(hit, axis=1)
    piece, first = np.nonzero(edge == 1)
    last = np.nonzero(edge == -1)[1] - 1
    skipped = longest - (end - start)[piece]  # a shorter piece begins further right
    return piece, first - skipped, last - skipped


def _covered(rows: pa.Table) -> pa.Table:
    """Spans in a bucket whose strings an earlier document has."""
    place = np.concatenate([np.cumsum(_unpacked(x, np.int64).reshape(4, -1), axis=1) for x in rows["place"].to_pylist()], 1)
    if rows["bucket"][0].as_py() < 0:
        return _spans(place[0], place[1], place[2], place[2] + place[3])
    data = np.concatenate([_unpacked(x, np.uint8) for x in rows["data"].to_pylist()])
    owner, end = place[0], np.cumsum(place[3])
    start = end - place[3]
    earliest, first = _earliest(_names(data, start, end), owner)
    whole = np.flatnonzero(owner > earliest)
    alone = np.flatnonzero(first == np.arange(len(first)))
    found, anchor = _may_share(data, start[alone], end[alone], owner[alone])
    found = alone[found]
    runs = [(whole, np.zeros(len(whole), np.int64), place[3][whole] - LENGTH)]
    cuts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
    cuts = np.append(cuts[np.unique(cuts // SORTED_TOGETHER, return_index=True)[1]], len(found))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        mine = found[low:high]
        piece, begin, last = shared_strings(data, start[mine], end[mine], owner[mine])
        runs.append((mine[piece], begin, last))
    # What holds for a piece holds for the equal ones of its document.
    again = np.flatnonzero((owner == earliest) & (first != np.arange(len(first))))
    again = again[np.argsort(first[again], kind="stable")]
    piece, begin, last = (np.concatenate(x) for x in zip(*runs, strict=True))
    low, high = np.searchsorted(first[again], piece), np.searchsorted(first[again], piece, "right")
    run, k = _counted(high - low)
    piece, begin, last = (np.concatenate(x) for x in ((piece, again[low[run] + k]), (begin, begin[run]), (last, last[run])))
    at = place[2][piece]
    return _spans(owner[piece], place[1][piece], at + begin, at + last + LENGTH)


def _spans(*columns: np.ndarray) -> pa.Table:
    return pa.table(list(columns), names=["id", "size", "start", "stop"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that earlier ones have; see :func:`scoreline.llm.text_spans.without_spans`."""
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    found = (named.select("doc_id", text_mark().alias("mark"), "text").mapInArrow(lambda b: _send(buckets, b), "bucket int, place binary, data binary")
             .groupBy("bucket").applyInArrow(_covered, "id long, size long, start long, stop long"))
    return without_spans(named, found)
