"""Listing periods and missing weeks against going through each venue's weeks one by one."""

import datetime as dt
import os

import pytest

from scoreline.operators import extract as X
from scoreline.operators import history as H
from scoreline.plans import roster_jobs
from scoreline.sources.tables import read_table

LISTED = "capture_id long, run_at timestamp_ntz, position int, venue_id long, url string, lat double, lon double, name string, address string"


def plain_history(listed):
    runs, entries = sorted({r.run_at.date() for r in listed}), {}
    for r in sorted(listed, key=lambda r: (r.capture_id, r.position), reverse=True):
        entries[r.venue_id, r.run_at.date()] = (r.url, r.name, r.address, r.lat, r.lon)
    out = set()
    for venue in {r.venue_id for r in listed} - {None}:
        row = [entries.get((venue, run)) for run in runs] + [None]
        start = 0
        for k in range(1, len(row)):
            if row[k] != row[k - 1] or k == len(runs):
                if row[k - 1]:
                    ended = None if k == len(runs) else "changed" if row[k] else "gone"
                    out.add((venue, runs[start], runs[k - 1], k - start, *row[k - 1], ended))
                start = k
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_of_captured_listings(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = plain_history(X.listing_venues(read_table(spark, base, "listing_pages")).collect())
    got = roster_jobs.venue_history(spark, base).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_changes_gaps_and_returns(spark):
    # Made up: which of two names, if any, each of six runs lists a venue under.
    weeks = {1: "AAAAAA", 2: "AABB  ", 3: "A A BA", 4: "     B", 5: "N NNN "}
    rows = [(10 * k + copy, dt.datetime(2026, 1, 1, 6) + dt.timedelta(days=7 * k), copy, v, "u", 1.0, None, None if name == "N" else name, "x")
            for v, names in weeks.items() for k, name in enumerate(names) if name != " " for copy in (1, 2)]
    frame = spark.createDataFrame(rows, LISTED)
    got = H.venue_history(frame).collect()
    assert set(map(tuple, got)) == plain_history(frame.collect()) and len(got) == 10
