"""Substring dedup: repeated passages found as content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends where its top bits are zero.
The place of a cut depends on the bytes just before it only, so a passage has the same
chunks inside wherever it stands and whatever was inserted before it. Chunks are compared
by 128-bit digests; the one in the smallest document id stays, the others are removed.

Null and empty texts have no chunks. Chunks repeated within one document count as copies of
the first. Equal rows with equal ids keep the same chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm import textblocks as tb
from scoreline.llm.shared import text_key, written
from scoreline.llm.text_spans import LAST_ID, text_mark, without_spans

CUT_BITS = 5
LEAST, MOST = 24, 1024
_GEAR = (tb.mix(np.arange(257, 513, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(text: np.ndarray, cut_bits: int = CUT_BITS, least: int = LEAST, most: int = MOST) -> list[int]:
    """Ends of the chunks of one text: about ``least + 2 ** cut_bits`` bytes each."""
    gear = _GEAR[text]
    for step in (1, 2, 4, 8, 16):  # the hash of the last 32 bytes, shifted left by one for each byte
        gear[step:] = gear[step:] + (gear[:-step] << np.uint32(step))
    ends, at = [], 0
    for end in (np.flatnonzero(gear >> np.uint32(32 - cut_bits) == 0) + 1).tolist():
        while end - at > most:
            at += most
            ends.append(at)
        if end - at >= least:
            ends.append(end)
            at = end
    while len(text) - at > most:
        at += most
        ends.append(at)
    return ends + [len(text)] * (at < len(text))


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        digests, start, stop, row = [], [], [], []
        for i, (a, b) in enumerate(zip(block.starts[:-1], block.starts[1:], strict=True)):
            at, raw = 0, block.data[a:b].tobytes()
            for end in chunk_ends(block.data[a:b]):
                digests.append(hashlib.blake2b(raw[at:end], digest_size=16).digest())
                start.append(at)
                stop.append(end)
                row.append(i)
                at = end
        half = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        place = pa.array(row, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(half[:, 0]), pa.array(half[:, 1]), block.rows.column("doc_id").take(place),
             block.rows.column("text_key").take(place), block.rows.column("mark").take(place),
             pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
            names=["high", "low", "doc_id", "text_key", "size", "start", "stop"])


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of each document that an earlier place has too: ``id``, ``size`` (the text's mark), ``start``, ``stop``."""
    chunks = written(docs.withColumn("mark", text_mark()).mapInArrow(_chunks, "high long, low long, doc_id long, text_key binary, size long, start long, stop long"), "chunks")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "start")
    # Most chunks occur once: only the digests that repeat are joined back.
    more = (chunks.groupBy(F.col("high").alias("h"), F.col("low").alias("l")).agg(F.count("*").alias("n")).where("n > 1"))
    again = written(chunks.join(more.select("h", "l"), (F.col("high") == F.col("h")) & (F.col("low") == F.col("l"))).drop("h", "l"), "repeated-chunks")
    first = again.groupBy(F.col("high").alias("h"), F.col("low").alias("l")).agg(F.min(order).alias("first"))
    return (again.join(first, (F.col("high") == F.col("h")) & (F.col("low") == F.col("l"))).where(order != F.col("first"))
            .select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "size", "start", "stop").distinct())


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Each document without its repeated chunks; see :func:`scoreline.llm.text_spans.without_spans`."""
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return without_spans(named, repeated_chunks(named))
