"""The weekly collection against a plain replay in Python over the same extracted rows."""

import datetime as dt
import json
import os

import pytest

from scoreline.operators import extract as X
from scoreline.plans import weekly_collection as W
from scoreline.session import fresh_dir
from scoreline.sources.tables import read_table
from tests.frames import as_multiset


def plain_replay(spark, base):
    """Stored rows and empty venues after all runs, one venue after the other."""
    runs = {}
    for r in X.listing_venues(read_table(spark, base, "listing_pages")).collect():
        day = runs.setdefault(r.run_at.date(), [r.run_at, set()])
        day[0] = max(day[0], r.run_at)
        day[1] |= {r.venue_id} - {None}
    digests = X.result_page_digests(read_table(spark, base, "result_pages")).cache()
    pages = {(r.venue_id, r.page) for r in X.page_prefix(X.page_status(digests)).collect()}
    rows = {}
    for r in X.clean_result_rows(X.raw_result_rows(digests)).collect():
        if (r.venue_id, r.page) in pages:
            rows.setdefault(r.venue_id, []).append(r)
    stored, read, empty = {}, {}, set()
    for _, (at, venues) in sorted(runs.items()):
        for v in venues - empty:
            first = v not in read
            midnight = dt.datetime.combine(at.date() - dt.timedelta(days=7), dt.time())
            if not first and read[v] >= midnight:
                continue
            mine, old = stored.setdefault(v, []), {r[2] for r in stored.get(v, [])}
            new = [(v, r.quiz_week, r.quiz_date, r.placing, r.team, r.score, at) for r in rows.get(v, [])
                   if (first or r.page <= 2) and (r.quiz_date is None or r.quiz_date <= at.date()) and r.quiz_date not in old]
            mine += new
            read[v] = at
            if first and not new:
                empty.add(v)
    digests.unpersist()
    return [r for mine in stored.values() for r in mine], empty, read


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_equal_a_plain_replay(spark, data_root, folder):
    base, state = os.path.join(data_root, folder), fresh_dir(spark, "state")
    want, empty, read = plain_replay(spark, base)
    got = W.weekly_runs_replay(spark, base, state)
    assert got.columns == W.S.QUIZ_RESULTS_SCHEMA.fieldNames()
    assert as_multiset(tuple(r) for r in got.collect()) == as_multiset(want) and want
    readings = spark.read.parquet(f"{state}/readings").collect()
    assert {r.venue_id for r in readings if r.is_empty} == empty
    documents = {r.venue_id: json.loads(r.doc) for r in W.FS.read_documents(spark, f"{state}/documents").collect()}
    assert set(documents) == set(read)
    teams = sum(len(week["results"]) for doc in documents.values() for week in doc.values())
    assert teams == sum(r[2] is not None for r in want)
    # Repeating the runs over the same state replaces each run's part by the same rows.
    assert as_multiset(tuple(r) for r in W.weekly_runs_replay(spark, base, state).collect()) == as_multiset(want)


def test_what_a_run_reads(spark):
    days = {k: dt.datetime(2026, 3, k, 6) for k in (1, 8, 15)}
    readings = spark.createDataFrame([(1, days[1], False), (2, days[8], False), (3, days[1], True), (4, days[1], False), (4, days[8], False)],
                                     W.READINGS_SCHEMA)
    listed = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5)], "venue_id bigint")
    got = W.venues_to_read(listed, readings, "2026-03-15 06:00:00").collect()
    assert sorted((r.venue_id, r.known, r.max_pages) for r in got) == [(1, True, 2), (5, False, None)]


def test_a_run_reports_what_it_did(spark, sf001):
    listed, pages = (read_table(spark, sf001, "result_pages").select("venue_id").distinct(), read_table(spark, sf001, "result_pages"))
    state = fresh_dir(spark, "state")
    listed = listed.union(spark.createDataFrame([(-1,)], "venue_id bigint"))
    counts = W.collect_week(spark, state, listed, pages, "2027-01-03 06:00:00")
    assert counts["rows_added"] == W.stored_results(spark, state).count() > 0
    assert counts["venues_read"] == listed.count() and counts["venues_empty"] >= 1
    later = W.collect_week(spark, state, listed, pages, "2027-01-04 06:00:00")
    assert later == {"rows_added": 0, "venues_read": 0, "venues_empty": 0}
