"""Venue roster operators: latest snapshot, deterministic dedupe, id set algebra, upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions import columns as C

ROSTER_COLUMNS = ["venue_id", "url", "lat", "lon", "name", "address", "created_at", "updated_at"]


class EmptySnapshotError(RuntimeError):
    """The roster has no stamped row, so there is no active venue set to work from."""


def latest_stamp(roster: DataFrame, ts: str = "updated_at"):
    """Greatest non-null stamp of the table (one partial aggregate, a single value)."""
    value = roster.agg(F.max(ts)).first()[0]
    if value is None:
        raise EmptySnapshotError(f"no row of the roster has a non-null {ts}")
    return value


def _stamp_literal(value) -> F.Column:
    if isinstance(value, dt.datetime):
        return C.ntz(value.isoformat(sep=" "))
    return F.lit(value)


def latest_snapshot(roster: DataFrame, ts: str = "updated_at") -> DataFrame:
    """Rows stamped by the latest listing run, ties and repeats kept.

    The stamp is resolved first, so the filter is an equality on a literal that reaches
    the parquet scan as a pushed filter.
    """
    latest = latest_stamp(roster, ts)
    return roster.where(F.col(ts) == _stamp_literal(latest))


def active_ids(roster: DataFrame) -> DataFrame:
    return latest_snapshot(roster).select("venue_id").distinct()


def keep_first_order():
    """Survivor order for repeated ids: latest stamp, earliest creation, then text."""
    return [F.col("updated_at").desc_nulls_last(), F.col("created_at").asc_nulls_first(),
            F.col("name").asc_nulls_last(), F.col("url").asc_nulls_last(),
            F.col("address").asc_nulls_last(), F.col("lat").asc_nulls_last(),
            F.col("lon").asc_nulls_last()]


def dedupe_keep_first(roster: DataFrame, key: str = "venue_id", order=None) -> DataFrame:
    """One row per key, the first under ``order``.

    ``row_number() = 1`` is planned with a partial WindowGroupLimit before the shuffle,
    so a key stored many times costs one row per map task, not all its rows.
    """
    w = Window.partitionBy(key).orderBy(*(order or keep_first_order()))
    return (roster.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def upsert_first_seen(existing: DataFrame, feed: DataFrame, as_of: str) -> DataFrame:
    """Merge a listing feed into the roster, first-seen attributes winning.

    ``existing`` and ``feed`` hold one row per venue_id. Known ids keep every attribute
    and creation stamp and get ``updated_at = as_of`` when the feed lists them; ids
    absent from the feed stay as stored; feed-only ids are added with both stamps set
    to ``as_of``.
    """
    stamp = C.ntz(as_of)
    seen = feed.select("venue_id").withColumn("_seen", F.lit(True))
    known = (existing.join(seen, "venue_id", "left")
             .withColumn("updated_at", F.when(F.col("_seen"), stamp).otherwise(F.col("updated_at")))
             .select(*ROSTER_COLUMNS))
    added = (feed.join(existing.select("venue_id"), "venue_id", "left_anti")
             .withColumn("created_at", stamp).withColumn("updated_at", stamp)
             .select(*ROSTER_COLUMNS))
    return known.unionByName(added)


def listing_feed(listing_rows: DataFrame) -> DataFrame:
    """One feed row per venue id from extracted listing links: lowest capture, first link."""
    w = Window.partitionBy("venue_id").orderBy("capture_id", "position")
    return (listing_rows.where(F.col("venue_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("venue_id", "url", "lat", "lon", "name", "address"))
