"""Overlapping updates of one table."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.operators import extract as X
from scoreline.plans import roster_jobs
from scoreline.session import fresh_dir
from scoreline.sources import shared_tables as SH
from scoreline.sources.tables import read_table

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("a", T.StringType()), T.StructField("a_at", T.IntegerType()),
                       T.StructField("b", T.StringType()), T.StructField("b_at", T.IntegerType())])


def rows(spark, table):
    return sorted(map(tuple, SH.read_shared(spark, table, SCHEMA).collect()))


def test_updates_that_begin_from_one_version_both_survive(spark):
    table, together, calls = fresh_dir(spark, "shared"), threading.Barrier(2), []
    a = spark.createDataFrame([(1, "x", 5), (2, None, 5)], "k long, a string, a_at int")
    b = spark.createDataFrame([(2, "y", 7), (3, "z", 7)], "k long, b string, b_at int")

    def overlapping(rule):
        first = []

        def merge(current):
            calls.append(1)
            if not first:
                first.append(1)
                together.wait(60)
            return rule(current)

        return merge

    rules = [overlapping(SH.set_columns(a, "k", "a_at")), overlapping(SH.set_columns(b, "k", "b_at"))]
    with ThreadPoolExecutor(2) as pool:
        versions = [f.result() for f in [pool.submit(SH.update_shared, spark, table, SCHEMA, r) for r in rules]]
    want = [(1, "x", 5, None, None), (2, None, 5, "y", 7), (3, None, None, "z", 7)]
    assert sorted(versions) == [1, 2] and len(calls) == 3 and rows(spark, table) == want

    # The same update again, and an older one, change nothing.
    SH.update_shared(spark, table, SCHEMA, SH.set_columns(a, "k", "a_at"))
    SH.update_shared(spark, table, SCHEMA, SH.set_columns(a.withColumns({"a": F.lit("old"), "a_at": F.lit(4)}), "k", "a_at"))
    assert rows(spark, table) == want
    with pytest.raises(ZeroDivisionError):
        SH.update_shared(spark, table, SCHEMA, lambda current: 1 / 0)
    with pytest.raises(Exception, match="made up"):
        SH.update_shared(spark, table, SCHEMA, lambda current: current.withColumn("a", F.raise_error(F.lit("made up"))))
    assert rows(spark, table) == want
    assert [d for d in os.listdir(table.removeprefix("file:")) if d.startswith("data-")] == [SH.newest_version(spark, table)[1].rsplit("/", 1)[1]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_venue_facts_of_listing_and_pages(spark, data_root, folder):
    base, want = os.path.join(data_root, folder), {}
    listed = [r for r in X.listing_venues(read_table(spark, base, "listing_pages")).collect() if r.venue_id is not None]
    for r in sorted(listed, key=lambda r: (r.run_at, r.capture_id, -r.position)):
        want[r.venue_id] = (r.name, r.address, r.lat, r.lon, r.run_at, None, None, None)
    blocks = X.address_block(X.venue_page_digests(read_table(spark, base, "venue_pages"))).collect()
    for r in sorted(blocks, key=lambda r: r.captured_at):
        want[r.venue_id] = (*want.get(r.venue_id, (None,) * 5)[:5], r.venue_address, r.venue_link, r.captured_at)
    got = roster_jobs.shared_venue_table(spark, base).collect()
    assert len(got) == len(want) and {r.venue_id: tuple(r)[1:] for r in got} == want
