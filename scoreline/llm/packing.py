"""Packing: length buckets with the least padding, filled with batches of a token budget.

The lengths of all documents are counted in a histogram; dynamic programming over it picks
the bucket limits that pad the fewest tokens in total. Inside a bucket, documents are
numbered across all tasks and cut into batches whose padded size fits the token budget.

Every row is placed once. Documents without tokens go to the smallest bucket; a document
longer than the budget has a batch of its own. Repeated ids are separate rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.shared import written

BUCKETS = 16
BATCH_TOKENS = 65_536
EXACT_LENGTHS = 2048
SLICES = 512


def word_tokens(text: str = "text") -> Column:
    """Number of words and punctuation marks, the default measure of length."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("long")


def limit_of(tokens: Column) -> Column:
    """Length as the histogram has it: exact up to ``EXACT_LENGTHS``, then rounded up by less than 1 in 512.

    That leaves a few thousand different lengths however long documents get.
    """
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(tokens, F.lit(EXACT_LENGTHS)) / EXACT_LENGTHS)) + 2)
    return F.when(tokens <= EXACT_LENGTHS, F.greatest(tokens, F.lit(1))).otherwise((F.ceil(tokens / step) * step).cast("long"))


def best_limits(length: np.ndarray, count: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Limits of at most ``buckets`` buckets that give the smallest padded total."""
    order = np.argsort(length)
    length, total = length[order].astype(float), np.concatenate([[0], np.cumsum(count[order])]).astype(float)
    best = np.concatenate([[0.0], np.full(len(length), np.inf)])
    cuts = []
    for _ in range(min(buckets, len(length))):
        new, cut = best.copy(), np.arange(len(best))
        for j in range(1, len(best)):
            cost = best[:j] + length[j - 1] * (total[j] - total[:j])
            k = int(np.argmin(cost))
            if cost[k] < new[j]:
                new[j], cut[j] = cost[k], k
        best = new
        cuts.append(cut)
    limits, j = [], len(length)
    for cut in reversed(cuts):
        if cut[j] < j:
            limits.append(int(length[j - 1]))
            j = cut[j]
    return sorted(limits)


def pack(docs: DataFrame, tokens: Column | None = None, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``bucket`` (its length limit), ``batch`` (a number within the bucket)
    and ``place`` (within the batch) of every document."""
    tokens = word_tokens() if tokens is None else F.coalesce(tokens, F.lit(0)).cast("long")
    sized = written(docs.select("doc_id", tokens.alias("n_tokens")), "document-lengths")
    histogram = sized.groupBy(limit_of(F.col("n_tokens")).alias("length")).count().toPandas()
    limits = best_limits(histogram["length"].to_numpy(), histogram["count"].to_numpy(), buckets) or [1]

    bucket = F.element_at(F.filter(F.array(*map(F.lit, limits)), lambda x: x >= F.col("n_tokens")), 1).cast("long")
    dealt = sized.withColumn("bucket", bucket).withColumn("slice", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(SLICES)))
    slices = dealt.groupBy(F.col("bucket").alias("b"), F.col("slice").alias("s")).count()
    before = F.sum("count").over(Window.partitionBy("b").orderBy("s")) - F.col("count")
    local = F.row_number().over(Window.partitionBy("bucket", "slice").orderBy("doc_id", "n_tokens")) - 1
    size = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket")))
    return (dealt.withColumn("local", local)
            .join(slices.select("b", "s", before.alias("before")), (F.col("bucket") == F.col("b")) & (F.col("slice") == F.col("s")))
            .withColumn("number", F.col("before") + F.col("local"))
            .select("doc_id", "n_tokens", "bucket", F.floor(F.col("number") / size).alias("batch"), (F.col("number") % size).alias("place")))
