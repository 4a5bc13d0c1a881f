"""Weekly leaderboard statistics maintained while result rows arrive as a stream.

The stream keeps the score histogram per (venue, week, score) as Spark-managed,
checkpointed state (update mode). Each micro-batch writes the histogram rows it changed
under its batch id; the final statistics are computed from the newest value of every
histogram row, with the same code as the batch job, so they equal the batch result.
Late rows simply update their group's histogram whenever they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import leaderboard as L
from scoreline.plans.results_jobs import WEEK_META_SQL
from scoreline.session import fresh_dir
from scoreline.streaming.common import run_until_done, stream_table, write_batch

KEYS = ["venue_id", "quiz_week", "score"]
# The streamed statistics equal the batch ones.
WEEK_META_STREAM_SQL = WEEK_META_SQL


def start_histogram_stream(results_stream: DataFrame, out: str, checkpoint: str):
    hist = L.score_histogram(L.with_week_key(results_stream))
    return (hist.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
            .trigger(availableNow=True).start())


def latest_histogram(spark: SparkSession, out: str) -> DataFrame:
    """Newest value of every histogram row over all written batches (partial aggregate)."""
    batches = spark.read.parquet(out)
    newest = batches.groupBy(*KEYS).agg(
        F.max_by(F.struct("n", "first_date", "first_update"), "batch_id").alias("v"))
    return newest.select(*KEYS, "v.n", "v.first_date", "v.first_update")


def week_meta_from_stream(spark: SparkSession, results_stream: DataFrame, root: str) -> DataFrame:
    """Run (or resume) the histogram stream kept under ``root``; statistics of all rows seen."""
    out, checkpoint = f"{root}/histogram", f"{root}/checkpoint"
    run_until_done(start_histogram_stream(results_stream, out, checkpoint))
    return L.stats_from_histogram(latest_histogram(spark, out))


def week_meta_stream(spark: SparkSession, base: str) -> DataFrame:
    return week_meta_from_stream(spark, stream_table(spark, base, "quiz_results"),
                                 fresh_dir(spark, "week_meta_stream"))
