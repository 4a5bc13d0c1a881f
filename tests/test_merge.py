import datetime as dt

from scoreline.operators import merge as M
from scoreline.operators import roster as V

SCHEMA = "venue_id bigint, quiz_week string, quiz_date date, placing int, team string, score int, updated_at timestamp_ntz"
D1, D2 = dt.date(2026, 3, 4), dt.date(2026, 3, 11)
T1, T2 = dt.datetime(2026, 3, 5, 10), dt.datetime(2026, 3, 9, 8)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_first_write_wins(spark):
    data = [
        (1, "2026-W10", D1, 1, "A", 90, T1), (1, "2026-W10", D1, 1, "A", 90, T1),   # repeated, kept
        (1, "2026-W10", D1, 2, "B", 80, T2),                                       # later capture: dropped
        (1, "2026-W10", D1, 3, "C", 70, None),                                     # unstamped: dropped
        (1, "2026-W11", D2, 1, "A", 60, None), (1, "2026-W11", D2, 2, "B", 50, None),  # all unstamped: kept
        (1, "NA-WNA", None, 1, "X", 1, T2), (1, "NA-WNA", None, 2, "Y", 2, T1),     # undated: one group
        (2, "2026-W10", D1, 1, "Z", 10, T2),
    ]
    df = spark.createDataFrame(data, SCHEMA)
    got = M.first_write_wins(df)
    want = [data[0], data[1], data[4], data[5], data[7], data[8]]
    assert rows(got) == sorted(want)
    assert rows(M.first_write_wins(got)) == rows(got)


def test_replace_and_append_refresh(spark):
    stored = spark.createDataFrame([(1, "2026-W10", D1, 1, "A", 90, T2), (2, "2026-W10", D1, 1, "B", 5, T1),
                                    (2, "2026-W10", D1, 1, "B", 5, T1)], SCHEMA)
    new = spark.createDataFrame([(1, "2026-W10", D1, 1, "A2", 91, T1), (1, "2026-W11", D2, 1, "C", 3, T2)], SCHEMA)
    replaced = rows(M.replace_by_venue(stored, new))
    assert replaced == sorted([(1, "2026-W10", D1, 1, "A2", 91, T1), (1, "2026-W11", D2, 1, "C", 3, T2),
                               (2, "2026-W10", D1, 1, "B", 5, T1), (2, "2026-W10", D1, 1, "B", 5, T1)])
    appended = rows(M.append_refresh(stored, new))
    assert len(appended) == 3 + 2


ROSTER = "venue_id bigint, url string, lat double, lon double, name string, address string, created_at timestamp_ntz, updated_at timestamp_ntz"


def test_dedupe_keep_first_and_upsert(spark):
    c0, c1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 12, 20)
    roster = spark.createDataFrame([
        (10, "u10", 1.0, 2.0, "Ten", "a", c0, c1), (10, "u10", 1.0, 2.0, "TEN", "a", c0, None),
        (9, "u9", None, None, "Nine", "b", c0, c0), (9, "u9", None, None, "Nine", "b", c0, c0),
        (4294967296, "ubig", 0.0, 0.0, "Big", "c", None, c1),
    ], ROSTER)
    first = V.dedupe_keep_first(roster)
    assert sorted((r.venue_id, r.name) for r in first.collect()) == [(9, "Nine"), (10, "Ten"), (4294967296, "Big")]
    feed = spark.createDataFrame([(10, "new-url", 5.0, 5.0, "Renamed", "z"), (100, "u100", 3.0, 4.0, "Hundred", "d")],
                                 "venue_id bigint, url string, lat double, lon double, name string, address string")
    up = {r.venue_id: r for r in V.upsert_first_seen(first, feed, "2027-01-05 06:00:00").collect()}
    stamp = dt.datetime(2027, 1, 5, 6)
    assert up[10].name == "Ten" and up[10].url == "u10" and up[10].updated_at == stamp and up[10].created_at == c0
    assert up[100].created_at == stamp and up[100].updated_at == stamp and up[100].name == "Hundred"
    assert up[9].updated_at == c0 and up[4294967296].updated_at == c1
    assert len(up) == 4


def test_latest_snapshot_keeps_ties_and_fails_when_empty(spark):
    c1 = dt.datetime(2026, 12, 20)
    roster = spark.createDataFrame([(1, "u", None, None, "a", "x", None, c1), (1, "u", None, None, "a", "x", None, c1),
                                    (2, "v", None, None, "b", "y", None, None)], ROSTER)
    assert V.latest_snapshot(roster).count() == 2
    empty = spark.createDataFrame([(3, "w", None, None, "c", "z", None, None)], ROSTER)
    try:
        V.latest_snapshot(empty)
    except V.EmptySnapshotError:
        pass
    else:
        raise AssertionError("a roster without stamps must not give a snapshot")
