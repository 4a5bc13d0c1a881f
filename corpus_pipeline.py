"""Corpus pipeline: from raw documents to training batches.

``run(spark, tables_folder)`` applies the stages in order to the ``documents`` table. Every
stage works on all that the one before kept; its result is written as Parquet and read
again, so each stage starts from files that any executor can read.

    python corpus_pipeline.py <tables folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from scoreline.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules
from scoreline.llm.shared import written
from scoreline.session import build_session
from scoreline.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their host."""
    return quality_rules.apply_quality_rules(docs)


def different_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; those with no line left go."""
    return line_dedup.remove_repeated_lines(docs).where(r"text rlike '\\S'")


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the words of benchmark items; those that consist of them go."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The length bucket and batch of every document that is left."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", different_lines),
    ("near-duplicate documents", different_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("packing", training_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
