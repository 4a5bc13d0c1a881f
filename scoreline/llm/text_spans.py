"""Cutting byte ranges out of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm import textblocks as tb

LAST_ID = (1 << 63) - 1
CUT_COLUMNS = "doc_id long, text_key binary, n_bytes long, n_removed long, n_spans long, kept binary"


def text_mark() -> Column:
    """What tells texts of one id apart: their size, or for texts without an id, of which there
    can be many, a hash."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text_key")).otherwise(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        starts, stops = block.rows.column("starts"), block.rows.column("stops")
        size = np.diff(block.starts)
        removed, spans, kept = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64), []
        for i, n in enumerate(size):
            text = block.data[block.starts[i]:block.starts[i + 1]]
            if starts[i].is_valid:
                edge = np.zeros(n + 1, np.int64)
                np.add.at(edge, starts[i].values.to_numpy(), 1)
                np.add.at(edge, stops[i].values.to_numpy(), -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed[i], spans[i] = gone.sum(), np.count_nonzero(gone & ~np.append(False, gone[:-1]))
                text = text[~gone]
            kept.append(text.tobytes())
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), block.rows.column("text_key"), pa.array(size), pa.array(removed), pa.array(spans),
             pa.array(kept, pa.binary())], names=["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept"])


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document (``doc_id``, ``text_key``, ``text``) without the bytes of ``spans``.

    ``spans`` has rows of ``id`` (a document's, ``LAST_ID`` for a missing one), ``size`` (its
    :func:`text_mark`), ``start`` and ``stop``; they may overlap. ``kept`` is the rest of the text as bytes, since a cut may fall inside a letter.
    """
    gathered = spans.groupBy("id", "size").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    me = (F.coalesce("doc_id", F.lit(LAST_ID)) == F.col("id")) & (text_mark() == F.col("size"))
    return docs.join(gathered, me, "left").drop("id", "size").mapInArrow(_cut, CUT_COLUMNS)
