"""Bounded samples of labelled documents that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Text and label (0 or 1) of at most ``most`` labelled documents.

    The sample is the labelled ids with the smallest hashes, so it is the same in every run
    and does not depend on how the tables are partitioned. Ids without a label, a text or a
    document are left out; an id with several labels counts as the larger one.
    """
    ids = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
           .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(label).cast("int").alias("label"))
           .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most))
    return (docs.join(F.broadcast(ids), F.col("doc_id") == F.col("labelled_id"))
            .where(F.col("text").isNotNull()).select("doc_id", "text", "label"))
