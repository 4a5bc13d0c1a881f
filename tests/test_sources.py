"""Stores and file exports: partition folders, per-key files and round trips."""

import datetime as dt
import json

import pyarrow as pa

from scoreline.session import fresh_dir
from scoreline.sources import tables as S

ROWS = [
    (9, "2026-W10", dt.date(2026, 3, 4), 1, "A", 90, dt.datetime(2026, 3, 5, 1, 2, 3, 4)),
    (10, "2026-W10", dt.date(2026, 3, 4), 2, 'Quote " and \\ back', None, None),
    (100, None, None, None, None, None, dt.datetime(2026, 3, 5)),
    (100, None, None, None, None, None, dt.datetime(2026, 3, 5)),
    (2**33, "2026-W11", dt.date(2026, 3, 11), 1, "Ünïcode\nline", 70, dt.datetime(2026, 3, 12)),
]


def results(spark):
    return spark.createDataFrame(ROWS, S.QUIZ_RESULTS_SCHEMA)


def test_partitioned_store_replaces_only_updated_venues(spark):
    store = fresh_dir(spark, "store")
    S.write_partitioned(results(spark), store)
    update = results(spark).where("venue_id = 100").distinct()
    S.overwrite_partitions(update, store)
    S.overwrite_partitions(update, store)
    back = sorted(S.read_partitioned(spark, store, S.QUIZ_RESULTS_SCHEMA).collect(), key=repr)
    want = sorted([r for r in ROWS if r[0] != 100] + [ROWS[2]], key=repr)
    assert [tuple(r) for r in back] == want


def test_new_store_is_written_without_a_check_sum_file_per_venue(spark, tmp_path):
    store = tmp_path / "store"
    rows = [*ROWS, (None, *ROWS[0][1:])]
    S.write_partitioned(spark.createDataFrame(rows, S.QUIZ_RESULTS_SCHEMA), str(store))
    assert len(list(store.rglob("*.parquet"))) == 5 and not list(store.rglob(".*"))
    back = S.read_partitioned(spark, str(store), S.QUIZ_RESULTS_SCHEMA).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_listing_setting_is_restored(spark):
    key = S.LISTING_PARALLELISM
    spark.conf.set(key, "123")
    store = fresh_dir(spark, "store")
    S.write_partitioned(results(spark), store)
    assert S.read_partitioned(spark, store, S.QUIZ_RESULTS_SCHEMA).count() == len(ROWS)
    assert spark.conf.get(key) == "123"
    spark.conf.unset(key)
    S.read_partitioned(spark, store, S.QUIZ_RESULTS_SCHEMA)
    assert spark.conf.get(key, None) in (None, "10000")
