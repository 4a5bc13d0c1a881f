"""Listing runs as a stream, applied to the roster with the first-seen upsert.

Each micro-batch stores the time of its captures and their venue links under its batch
id. The roster is then made from the starting roster and the links stored so far, once for
each listing run the batch reaches, and written as a new version per run. Applying runs in date order has a
closed form that does not depend on how captures were split into batches:

* a run is the set of captures of one ``run_at`` date, its time ``t`` the greatest
  ``run_at`` among them (repeated captures count once);
* an id listed by some run gets ``updated_at`` = ``t`` of the latest such run;
* an id new to the roster takes its attributes from the earliest run listing it
  (lowest capture, first link) and ``created_at`` = that run's ``t``;
* every other column and every id not listed stays as it was.

So a restart that replays a batch, or a run split over two batches, gives the same
final roster as one uninterrupted pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.operators import extract as X
from scoreline.operators import roster as V
from scoreline.session import fresh_dir
from scoreline.sources import tables as S
from scoreline.streaming.common import run_until_done, stream_table, write_batch

ATTRS = ["url", "lat", "lon", "name", "address"]


def apply_runs(start: DataFrame, links: DataFrame, captures: DataFrame | None = None) -> DataFrame:
    """Roster after applying every listing run found in ``links`` in run order.

    ``captures`` has the ``run_at`` of every capture, also of those that list no venue;
    without it, the times of the links stand for those of the runs.
    """
    links = (links.where(F.col("venue_id").isNotNull())
             .dropDuplicates(["capture_id", "position"])
             .withColumn("run", F.to_date("run_at")))
    run_time = ((links if captures is None else captures).groupBy(F.to_date("run_at").alias("run"))
                .agg(F.max("run_at").alias("t")))
    timed = links.join(F.broadcast(run_time), "run")  # one row per listing run
    first = Window.partitionBy("venue_id").orderBy("run", "capture_id", "position")
    per_id = (timed.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
              .select("venue_id", *ATTRS, F.col("t").alias("first_t")))
    last_seen = timed.groupBy("venue_id").agg(F.max("t").alias("last_t"))
    seen = per_id.join(last_seen, "venue_id")
    known = (start.join(seen.select("venue_id", "last_t"), "venue_id", "left")
             .withColumn("updated_at", F.coalesce(F.col("last_t"), F.col("updated_at")))
             .select(*V.ROSTER_COLUMNS))
    added = (seen.join(start.select("venue_id"), "venue_id", "left_anti")
             .select("venue_id", *ATTRS, F.col("first_t").alias("created_at"),
                     F.col("last_t").alias("updated_at")))
    return known.unionByName(added)


def upsert_listing_stream(spark: SparkSession, captures: DataFrame, start: DataFrame, root: str) -> DataFrame:
    """Run (or resume) the listing stream kept under ``root``; the roster after the last run."""
    start_dir, roster_dir = f"{root}/start", f"{root}/roster"
    links_path, times_path = f"{root}/links", f"{root}/captures"
    start_path = S.latest_version(spark, start_dir) or S.write_version(start.select(*V.ROSTER_COLUMNS), start_dir)
    start = spark.read.schema(S.ROSTER_SCHEMA).parquet(start_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        found = X.listing_venues(batch)
        write_batch(found, links_path, batch_id)
        write_batch(batch.select("run_at"), times_path, batch_id)
        links = spark.read.schema(found.schema).parquet(links_path)
        times = spark.read.schema(batch.select("run_at").schema).parquet(times_path)
        reached = batch.agg(F.min(F.to_date("run_at"))).first()[0]
        runs = times.select(F.to_date("run_at").alias("run")).where(F.col("run") >= F.lit(reached)).distinct()
        for run in sorted(r.run for r in runs.collect()):
            until = F.to_date("run_at") <= F.lit(run)
            S.write_version(apply_runs(start, links.where(until), times.where(until)), roster_dir)

    query = (captures.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(on_batch).trigger(availableNow=True).start())
    run_until_done(query)
    latest = S.latest_version(spark, roster_dir)
    return spark.read.schema(S.ROSTER_SCHEMA).parquet(latest) if latest else start


def roster_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    start = V.dedupe_keep_first(S.read_table(spark, base, "venue_roster"))
    return upsert_listing_stream(spark, stream_table(spark, base, "listing_pages"), start,
                                 fresh_dir(spark, "roster_stream"))
