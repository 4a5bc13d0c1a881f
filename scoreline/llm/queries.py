"""Jobs over the stored document tables: ``job(spark, tables_folder) -> DataFrame``.

Each job runs one operator over the whole table and reports its decisions per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import (
    byte_pairs,
    chunk_dedup,
    decontamination,
    filter_audit,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_strings,
    toxicity,
    whitening,
)
from scoreline.sources.tables import read_table


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words")


def held_out() -> Column:
    """True for the fifth of the ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0)) == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a document is toxic, learned from the labels that are not held out."""
    docs = read_table(spark, base, "documents")
    model = toxicity.train(docs, read_table(spark, base, "labels").where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a document is of good quality, learned from the labels that are not held out."""
    docs = read_table(spark, base, "documents")
    model = quality_classifier.train(docs, read_table(spark, base, "labels").where(~held_out()))
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, read_table(spark, base, "benchmark"))
    return found.select("doc_id", F.col("hit_of").alias("n_words"), decontamination.n_hit().alias("n_hit"),
                        F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("hit_items"), ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_start") > 0).alias("contaminated"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of each document, and the one that stands for it.

    Documents are linked when their sets of three-word shingles are 85 % alike.
    """
    found = near_duplicates.near_duplicates(read_table(spark, base, "documents"), size=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", near_duplicates.is_kept().alias("kept"))


def document_repeated_chunks(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats passages of others, and a digest of the rest."""
    return chunk_dedup.remove_repeated_chunks(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_batches(spark: SparkSession, base: str) -> DataFrame:
    """Length bucket and training batch of each document."""
    return packing.pack(read_table(spark, base, "documents"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the plain matches and all spans."""
    docs = read_table(spark, base, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))

    def count(kind: str) -> Column:
        # A second parameter of the function would be the place in the array.
        return F.size(F.filter("plain", lambda x: x.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join("plain", ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))


def document_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of each document nearly repeat a line before them, and the length of the rest."""
    return line_dedup.mark_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.size("removed_places"), F.lit(0)).cast("long").alias("n_removed_lines"),
        F.length("text").cast("long").alias("n_chars_kept"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of each document stand in a 50-byte string of an earlier one, and a digest of the rest."""
    return repeated_strings.remove_repeated_strings(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates of every embedding on the first principal components, scaled to unit variance."""
    vectors = read_table(spark, base, "embeddings")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return whitening.whiten(vectors.select("vec_id", "embedding"), model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they decode to.

    ``vocabulary`` is a byte-level BPE tokenizer file; without one, the 50,257-token file in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    words = byte_pairs.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = byte_pairs.encode(read_table(spark, base, "documents").select("doc_id", "text"), words).drop("text")
    return byte_pairs.decode(tokens, words).select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could be applied in."""
    return filter_audit.audit(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
