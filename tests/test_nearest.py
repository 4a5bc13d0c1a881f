"""The nearest open venue against comparing all pairs."""

import math
import os
import random

import pytest

from scoreline.operators import nearest as N
from scoreline.operators import roster as V
from scoreline.plans import roster_jobs
from scoreline.sources.tables import read_table

SCHEMA = "id long, lat double, lon double"


def km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def valid(place):
    return place[1] is not None and place[2] is not None and abs(place[1]) <= 90 and abs(place[2]) <= 180


def all_pairs(places, targets):
    return {a[0]: min((round(km(a, b), 6), b[0]) for b in filter(valid, targets)) for a in filter(valid, places)}


def test_places_anywhere_on_the_sphere(spark):
    rng = random.Random(7)
    spots = [(90.0, 12.0), (90.0, -50.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0), (9.99, 179.99), (0.0, 0.0), (None, 3.0),
             (91.0, 0.0), (0.0, 200.0), (float("nan"), 1.0)]
    spots += [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(60)]
    places = [(k, *s) for k, s in enumerate(spots)]
    for targets in ([(100 + k, *s) for k, s in enumerate(rng.sample(spots, 30))], [(7, 1.0, 1.0)], [(9, 10.0, -180.0), (8, 10.0, 180.0)]):
        got = N.nearest(spark.createDataFrame(places, SCHEMA), spark.createDataFrame(targets, SCHEMA)).collect()
        want = all_pairs(places, targets)
        assert {r.id: r.nearest_id for r in got} == {k: v[1] for k, v in want.items()} and len(got) == len(want)
        assert all(r.distance_km == pytest.approx(want[r.id][0], abs=1e-3) for r in got)
    assert N.nearest(spark.createDataFrame(places, SCHEMA), spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closed_venues_of_the_roster(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    roster = read_table(spark, base, "venue_roster")
    active = {r.venue_id for r in V.active_ids(roster).collect()}
    venues = [(r.venue_id, r.lat, r.lon, r.name) for r in V.dedupe_keep_first(roster).collect()]
    want = all_pairs([v for v in venues if v[0] not in active], [v for v in venues if v[0] in active])
    names = {v[0]: v[3] for v in venues}
    got = roster_jobs.nearest_open_venue(spark, base).collect()
    assert {r.venue_id: r.open_venue_id for r in got} == {k: v[1] for k, v in want.items()} and len(got) == len(want)
    assert all(r.open_name == names[r.open_venue_id] and r.distance_km == pytest.approx(want[r.venue_id][0], abs=1e-5) for r in got)
