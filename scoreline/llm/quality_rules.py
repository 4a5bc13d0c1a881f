"""Quality rules: boilerplate lines found by how many documents of a host share them.

Every line is normalised (case, digits and punctuation do not count) and hashed. Lines
that more than ``max_documents`` different texts of one host contain are boilerplate: they
are removed from every document of the host but the first, so no passage disappears
altogether. A document that loses more than ``max_removed_share`` of its words is rejected,
as is one that fails the rules on its own text (too short, or mostly repeated phrases).

Null or empty texts have no words and are rejected; lines without a letter or digit are
never boilerplate; a null host is a host of its own. Equal copies of a text count once, and
equal rows get equal results. Only line hashes and counts are shuffled for the statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm import textblocks as tb
from scoreline.llm.shared import text_key, with_others_apart, written

MIN_WORDS = 50
MAX_DOCUMENTS = 100
MAX_REMOVED_SHARE = 0.5

_SYMBOL = tb.byte_table(b"#*$%&|<>")
_FOLD = tb.LOWER.copy()
_FOLD[0x30:0x3A] = 0x30

PROFILE_COLUMNS = """doc_id long, host string, text_key binary, n_words long, word_chars long, n_symbols long,
    n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<long>"""


def normalised_lines(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of a block with the hash of their normalised words (0: no word): start, end, row, hash, words."""
    start, end, row = tb.lines(block)
    s, e, _ = tb.runs(block, tb.LETTER_OR_DIGIT[block.data])
    word = tb.byte_hashes(_FOLD[block.data], s, e)
    first, last = np.searchsorted(s, start), np.searchsorted(s, end)
    key = tb.sequence_hashes(word, first, last)
    key[first == last] = 0
    return start, end, row, key, last - first


def profile_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        n = len(block.starts) - 1
        member = ~tb.BLANK[block.data]
        start, end, row = tb.runs(block, member)
        word = tb.byte_hashes(block.data, start, end)
        more, _ = (x := tb.grams(word, row, 3)) and tb.repeated(x[0], row[x[1]])
        repeats = np.zeros(len(word), bool)
        for k in range(3):
            repeats[x[1][more] + k] = True

        line_start, line_end, line_row, key, words = normalised_lines(block)
        filled = np.searchsorted(start, line_start) < np.searchsorted(start, line_end)
        raw = tb.byte_hashes(block.data, line_start[filled], line_end[filled])
        _, again = tb.repeated(raw, line_row[filled])

        # One entry per different normalised line of a document, with all words it stands for.
        used = np.flatnonzero(key)
        order = used[np.lexsort((key[used], line_row[used]))]
        new = np.ones(len(order), bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (line_row[order][1:] != line_row[order][:-1])
        at = np.flatnonzero(new)
        total = np.add.reduceat(words[order], at) if len(at) else np.zeros(0, np.int64)
        columns = {
            "doc_id": block.rows.column("doc_id"), "host": block.rows.column("host"),
            "text_key": block.rows.column("text_key"), "n_words": block.count(row),
            "word_chars": block.per_row(member & ((block.data & 0xC0) != 0x80)),
            "n_symbols": block.per_row(_SYMBOL[block.data]),
            "n_dup_lines": block.count(line_row[filled][again]), "n_repeat_words": block.count(row[repeats]),
            "lines": tb.as_lists(key[order][at].view(np.int64), line_row[order][at], n, pa.int64()),
            "line_words": tb.as_lists(total, line_row[order][at], n, pa.int64()),
        }
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                         names=list(columns))


def document_profiles(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts of every document and its normalised lines, written as a table."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                       text_key().alias("text_key"), "text")
    return written(rows.mapInArrow(profile_blocks, PROFILE_COLUMNS), "document-profiles")


def boilerplate(profiles: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Per document: its boilerplate lines and the words in them.

    Copies of a text merge before lines are counted, and counts are summed before they are
    shuffled, so neither a common line nor a large host gathers in one task.
    """
    texts = profiles.groupBy("host", "text_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"), F.first("line_words").alias("line_words"))
    found = (texts.select("host", "text_key", "doc_id", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
             .select("host", "text_key", F.struct("doc_id", "text_key").alias("owner"), F.col("l.lines").alias("line"),
                     F.col("l.line_words").alias("words")))
    common = (found.groupBy(F.col("host").alias("h"), F.col("line").alias("common"))
              .agg(F.count("*").alias("n"), F.min("owner").alias("first"))
              .where(F.col("n") > max_documents))
    return (found.join(common, F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("common")))
            .where(F.col("owner") != F.col("first")).groupBy("host", "text_key")
            .agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines")))


def judge(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
          max_removed_share: float = MAX_REMOVED_SHARE, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: its counts, its boilerplate lines and whether it is kept."""
    profiles = document_profiles(docs, host)
    found = boilerplate(profiles, max_documents).withColumnsRenamed({"host": "h", "text_key": "k"})
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    removed = F.coalesce(F.col("removed_words"), F.lit(0))
    total = F.aggregate("line_words", F.lit(0).cast("long"), lambda a, b: a + b)
    return (profiles.join(found, F.col("host").eqNullSafe(F.col("h")) & (F.col("text_key") == F.col("k")), "left")
            .withColumn("base_failed", failed).withColumn("removed_words", removed)
            .withColumn("kept", ~failed & (removed <= max_removed_share * total))
            .drop("h", "k", "lines", "line_words"))


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in tb.blocks(batches):
        texts = block.rows.column("text").to_pylist()
        drops = block.rows.column("removed_lines")
        start, end, row, key, _ = normalised_lines(block)
        for i in np.flatnonzero(drops.is_valid().to_numpy(zero_copy_only=False)):
            a, b = np.searchsorted(row, i), np.searchsorted(row, i, "right")
            stay = ~np.isin(key[a:b].view(np.int64), drops[int(i)].values.to_numpy())
            raw = block.data
            texts[i] = b"\n".join(raw[s:e].tobytes() for s, e in zip(start[a:b][stay], end[a:b][stay], strict=True)).decode()
        yield tb.replaced(block.rows, "text", texts).drop_columns(["removed_lines"])


def apply_quality_rules(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that are kept, with their own columns, without their boilerplate lines."""
    def apply(docs: DataFrame) -> DataFrame:
        verdict = (judge(docs, host, **limits).where("kept").groupBy(F.col("host").alias("_host"), F.col("text_key").alias("_key"))
                   .agg(F.first("removed_lines").alias("removed_lines")))
        return (docs.join(verdict, F.col(host).cast("string").eqNullSafe(F.col("_host")) & (text_key() == F.col("_key")))
                .drop("_host", "_key").mapInArrow(_without_lines, docs.schema))

    return with_others_apart(docs, ("doc_id", "text", host), apply)
