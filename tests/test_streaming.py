"""Streaming jobs resumed from their checkpoints end where one batch pass over all input ends."""

import datetime as dt

from pyspark.sql import functions as F

from scoreline.operators import extract as X
from scoreline.operators import roster as V
from scoreline.streaming import roster_stream, week_meta_stream
from tests.frames import as_multiset


def source(spark, df, folder):
    """A file-stream source over ``folder/part-*/``, fed by :func:`feed`."""
    return spark.readStream.schema(df.schema).parquet(f"{folder}/part-*/")


def feed(df, folder, n):
    df.write.parquet(f"{folder}/part-{n}")


def sequential_upserts(start, links):
    """Apply each listing run in date order with the batch upsert (reference for the stream)."""
    links = links.where(F.col("venue_id").isNotNull()).withColumn("run", F.to_date("run_at"))
    state = start
    for row in links.groupBy("run").agg(F.max("run_at").alias("t")).orderBy("run").collect():
        run_links = links.where(F.col("run") == F.lit(row.run))
        state = V.upsert_first_seen(state, V.listing_feed(run_links), row.t.isoformat(sep=" ")).checkpoint()
    return state


def test_roster_stream_matches_runs_applied_in_order(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet")
    start = V.dedupe_keep_first(spark.read.parquet(f"{sf001}/venue_roster.parquet"))
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    runs = sorted(r[0] for r in pages.select(F.to_date("run_at")).distinct().collect())
    feed(pages.where(F.to_date("run_at") == F.lit(runs[0])), src, 1)
    roster_stream.upsert_listing_stream(spark, source(spark, pages, src), start, root)
    feed(pages.where(F.to_date("run_at") > F.lit(runs[0])), src, 2)
    final = roster_stream.upsert_listing_stream(spark, source(spark, pages, src), start, root)
    want = sequential_upserts(start, X.listing_venues(pages).checkpoint())
    assert as_multiset(final.collect()) == as_multiset(want.collect())
    assert final.select("venue_id").distinct().count() == final.count()
