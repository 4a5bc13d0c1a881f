"""Near-duplicate documents: MinHash signatures joined by Hamming distance, links confirmed exactly.

A text is its set of word shingles. Each different set gets a signature of ``VALUES``
16-bit minima; two sets with similarity s differ in about (1 - s) of the values. The
signature is split into chunks so that any two signatures within ``DISTANCE`` differences
have a chunk with at most one (pigeonhole), and every set is filed under the chunk's values
with one left out. Sets under one key are compared with the key's hub and the links joined to
components; the few sets that their hub's component leaves out are then compared with all
members of the hub, in blocks. So a group of many copies costs a few comparisons each, not
all pairs, and every link is confirmed on the full shingle sets.

Texts without words are linked with nothing. A missing id never names a component while
another id is there. Equal rows get equal results. Sets are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm import textblocks as tb
from scoreline.llm.components import connected_components
from scoreline.llm.shared import text_key, with_others_apart, written

SHINGLE = 5
SIMILARITY = 80  # percent
VALUES = 32
DISTANCE = 15
BLOCK = 500
CHUNKS = [np.arange(VALUES)[k::DISTANCE // 2 + 1] for k in range(DISTANCE // 2 + 1)]
_FLIP, _STEP = tb.mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).reshape(2, -1)


def shingle_sets(block: tb.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row, ordered by row and hash; a shorter text is one shingle."""
    start, end, row = tb.runs(block, ~tb.BLANK[block.data])
    word = tb.byte_hashes(tb.LOWER[block.data], start, end)
    words = block.count(row)
    shingle, at = tb.grams(word, row, size)
    found, rows = [shingle], [row[at]]
    for n in range(1, size):
        short, at = tb.grams(word, row, n)
        whole = words[row[at]] == n
        found.append(short[whole])
        rows.append(row[at][whole])
    shingle, row = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[new], row[new]


def set_names(shingle: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """One number per shingle set, 0 for an empty one."""
    cut = np.searchsorted(row, np.arange(rows + 1))
    name = tb.sequence_hashes(shingle, cut[:-1], cut[1:])
    name[cut[:-1] == cut[1:]] = 0
    return name.view(np.int64)


def signature_keys(shingle: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row with shingles, one key per signature value: its chunk without that value."""
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)])
    values = np.zeros((VALUES, len(first)), np.uint64)
    for k in range(VALUES if len(first) else 0):
        values[k] = np.minimum.reduceat((shingle ^ _FLIP[k]) * _STEP[k], first) & np.uint64(0xFFFF)
    keys = np.zeros((len(first), VALUES), np.uint64)
    for chunk in CHUNKS:
        for left_out in chunk:
            key = np.full(len(first), left_out + 1, np.uint64)
            for k in chunk[chunk != left_out]:
                key = tb.mix(key * np.uint64(1 << 16) + values[k])
            keys[:, left_out] = key
    return keys.view(np.int64), row[first]


def _profiles(size: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        n = len(block.starts) - 1
        shingle, row = shingle_sets(block, size)
        keys, filled = signature_keys(shingle, row)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), block.rows.column("text_key"), pa.array(set_names(shingle, row, n)),
             pa.array(block.count(row)), tb.as_lists(keys.ravel(), np.repeat(filled, VALUES), n, pa.int64())],
            names=["doc_id", "text_key", "node", "n_shingles", "keys"])


def _sets(size: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        n = len(block.starts) - 1
        shingle, row = shingle_sets(block, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(set_names(shingle, row, n)), tb.as_lists(shingle.view(np.int64), row, n, pa.int64())],
            names=["node", "shingles"])


def key_hubs(nodes: DataFrame) -> DataFrame:
    """Distinct pairs of a node and the hub of a key that both are filed under.

    The hub is the member that shares its keys with the most others, which of a group of
    edited copies is the one nearest to the original.
    """
    filed = nodes.select("node", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = written(filed.join(shared, "key"), "key-members")
    central = members.groupBy("node").agg(F.round(F.sum(F.log("members")), 6).alias("central"))
    members = members.select("key", "node").join(central, "node")
    hubs = members.groupBy(F.col("key").alias("k")).agg(F.max(F.struct("central", "node")).alias("hub"))
    return written(members.join(hubs, F.col("key") == F.col("k")).select("node", F.col("hub.node").alias("hub"))
                   .distinct(), "hub-members")


def shingle_table(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the nodes, made anew from their texts."""
    wanted = nodes.select(F.col("owner").alias("wanted_id")).distinct()
    return written(docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
                   .mapInArrow(lambda batches: _sets(size, batches), "node long, shingles array<long>")
                   .dropDuplicates(["node"]), "shingle-sets")


def hub_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between hubs and their members, confirmed on the full sets."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in ("node", "hub"))
    both, sizes = F.size(F.array_intersect("of_node", "of_hub")), F.size("of_node") + F.size("of_hub")
    return written(members.where("node <> hub").join(a, "node").join(b, "hub")
                   .where(100 * both >= percent * (sizes - both)).select(F.col("node").alias("a"), F.col("hub").alias("b")), "links")


def _first_links(percent: int, targets: pa.Table, queries: pa.Table) -> pa.Table:
    """For each query set, one target of every other component that is similar enough."""
    found: list[tuple[int, int]] = []
    if len(targets) and len(queries):
        lists = targets["shingles"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        node, part = targets["node"].to_numpy(), targets["component"].to_numpy()
        own = zip(queries["node"].to_pylist(), queries["component"].to_pylist(), queries["shingles"], strict=True)
        for name, component, shingles in own:
            mine = shingles.values.to_numpy()
            low, high = np.searchsorted(values, mine), np.searchsorted(values, mine, "right")
            width = high - low
            at = np.repeat(low - (np.cumsum(width) - width), width) + np.arange(width.sum())
            both = np.bincount(owner[at], minlength=len(sizes))
            close = np.flatnonzero((100 * both >= percent * (sizes + len(mine) - both)) & (part != component))
            found += [(name, int(node[close[k]])) for k in np.unique(part[close], return_index=True)[1]]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def links_past_hubs(members: DataFrame, sets: DataFrame, part: DataFrame, percent: int) -> DataFrame:
    """Links between members of one hub that are still in different components.

    At least one end of such a link is not in the hub's component. Those nodes are compared
    with all members of the hub, ``BLOCK`` against ``BLOCK`` at a time; only links come out.
    """
    placed = members.join(part, "node", "left").withColumn("component", F.coalesce("component", "node"))
    centre = placed.where("node = hub").select(F.col("hub").alias("h"), F.col("component").alias("centre"))
    placed = placed.join(centre, F.col("hub") == F.col("h")).drop("h")
    sizes = (placed.groupBy(F.col("hub").alias("h")).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count(F.when(F.col("component") != F.col("centre"), 1)) / BLOCK).cast("int").alias("query_blocks"))
        .where("query_blocks > 0"))
    placed = written(placed.join(sizes, F.col("hub") == F.col("h")).drop("h"), "open-hubs")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(own)
        spread = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        rows = rows.select("hub", "node", "component", block, spread).join(sets, "node")
        return rows.toDF(*rows.columns)  # columns of its own: both sides come from one table

    keys = ("hub", "blocks", "query_blocks")
    targets = dealt(placed, "blocks", "query_blocks").groupBy(*keys)
    queries = dealt(placed.where("component <> centre"), "query_blocks", "blocks").groupBy(*keys)
    return written(targets.cogroup(queries).applyInArrow(lambda t, q: _first_links(percent, t, q), "a long, b long"), "links")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """Per document: ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id``, the smallest id
    among the documents that links of at least ``percent`` similarity lead to."""
    return linked_documents(docs, size, percent).drop("component")


def linked_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """As :func:`near_duplicates`, with the ``component`` itself, which tells groups apart whose ids are
    equal or missing; it is null for texts without words."""
    profiles = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
                       .mapInArrow(lambda batches: _profiles(size, batches),
                                   "doc_id long, text_key binary, node long, n_shingles long, keys array<long>"),
                       "shingle-profiles")
    nodes = profiles.where("node <> 0").groupBy("node").agg(F.min("doc_id").alias("owner"), F.first("keys").alias("keys"))
    members = key_hubs(nodes)
    sets = shingle_table(docs, profiles.join(members.select("node").distinct(), "node", "left_semi")
                         .groupBy("node").agg(F.min("doc_id").alias("owner")), size)
    links = hub_links(members, sets, percent)
    part = connected_components(links)
    more = links_past_hubs(members, sets, part, percent)
    part = connected_components(links.union(more))

    named = profiles.where("node <> 0").groupBy("node").agg(F.min("doc_id").alias("owner")).join(part, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("owner").alias("component_id"))
    found = named.join(smallest, "component").select("node", "component", "component_id")
    return profiles.join(found, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component")


def is_kept() -> Column:
    """True for the documents that stand for their component."""
    return F.col("doc_id").eqNullSafe(F.col("component_id"))


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """One document of each group of near copies, with its own columns: that of the smallest id.

    Equal rows, and different texts with the same id in one group, leave one row. Texts that are
    not alike all stay, also if their ids are equal or missing.
    """
    def first_of_each(docs: DataFrame) -> DataFrame:
        alone = F.when(F.col("component").isNull(), F.struct("doc_id", "text_key"))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
        kept = (linked_documents(docs, size, percent).groupBy("component", alone.alias("alone")).agg(first)
                .select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")))
        rows = docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")))
        return rows.dropDuplicates(["_id", "_key"]).drop("_id", "_key")

    return with_others_apart(docs, ("doc_id", "text"), first_of_each)
