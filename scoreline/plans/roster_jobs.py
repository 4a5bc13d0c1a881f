"""Jobs over the venue roster: active set, survivors, id set algebra, upsert, metrics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.operators import dashboard as D
from scoreline.operators import extract as X
from scoreline.operators import history as H
from scoreline.operators import nearest as N
from scoreline.operators import refresh as R
from scoreline.operators import roster as V
from scoreline.plans.common import (AS_OF, SQL_ACTIVE, SQL_DEDUPE, SQL_STORED, pages, table)
from scoreline.session import fresh_dir
from scoreline.sources import shared_tables as SH
from scoreline.sources import tables as S

STALE_CUTOFF = "2026-12-29 00:00:00"  # midnight of AS_OF's date minus 7 days


def latest_venue_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Roster rows stamped by the latest listing run; fails when no row is stamped."""
    return V.latest_snapshot(table(spark, base, "venue_roster"))


LATEST_VENUE_SNAPSHOT_SQL = """
SELECT * FROM venue_roster WHERE updated_at = (SELECT max(updated_at) FROM venue_roster)
"""


def roster_dedupe_keep_first(spark: SparkSession, base: str) -> DataFrame:
    return V.dedupe_keep_first(table(spark, base, "venue_roster"))


ROSTER_DEDUPE_KEEP_FIRST_SQL = SQL_DEDUPE


def new_venue_ids(spark: SparkSession, base: str) -> DataFrame:
    """Active venues without a stored result document."""
    active = V.active_ids(table(spark, base, "venue_roster"))
    return R.new_ids(active, table(spark, base, "result_docs").select("file_name"))


NEW_VENUE_IDS_SQL = f"{SQL_ACTIVE} EXCEPT {SQL_STORED}"


def stale_venue_ids(spark: SparkSession, base: str, as_of: str = AS_OF, stale_days: int = R.STALE_DAYS) -> DataFrame:
    active = V.active_ids(table(spark, base, "venue_roster"))
    docs = table(spark, base, "result_docs").select("file_name", "modified_at")
    return R.stale_ids(active, docs, as_of, stale_days)


STALE_VENUE_IDS_SQL = f"""
SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '^([0-9]+)\\.json$', 1) AS BIGINT) AS venue_id
FROM result_docs
WHERE regexp_matches(file_name, '^[0-9]+\\.json$') AND modified_at < TIMESTAMP '{STALE_CUTOFF}'
INTERSECT {SQL_ACTIVE}
"""


def _state(spark: SparkSession, base: str) -> DataFrame:
    active = V.active_ids(table(spark, base, "venue_roster"))
    results = table(spark, base, "quiz_results").select("venue_id", "updated_at")
    return R.store_state(active, table(spark, base, "result_docs"), results)


def venue_store_state(spark: SparkSession, base: str) -> DataFrame:
    """Per active venue: document present / empty, its time, stored rows, latest capture."""
    return _state(spark, base)


VENUE_STORE_STATE_SQL = f"""
WITH active AS ({SQL_ACTIVE}),
r AS (SELECT venue_id, count(*) AS n_rows,
             max(coalesce(updated_at, TIMESTAMP '1970-01-01 00:00:00')) AS last_update
      FROM quiz_results GROUP BY venue_id)
SELECT a.venue_id, d.file_name IS NOT NULL AS has_doc,
       coalesce(trim(d.doc) IN ('{{}}', '[]'), false) AS doc_empty,
       d.modified_at AS doc_modified_at, coalesce(r.n_rows, 0) AS n_rows, r.last_update
FROM active a
LEFT JOIN result_docs d ON d.file_name = CAST(a.venue_id AS VARCHAR) || '.json'
LEFT JOIN r ON r.venue_id = a.venue_id
"""


def refresh_action(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Action of the weekly refresh for every active venue."""
    return R.refresh_action(_state(spark, base), as_of)


REFRESH_ACTION_SQL = f"""
WITH s AS ({VENUE_STORE_STATE_SQL}),
a AS (SELECT venue_id, coalesce(last_update, TIMESTAMP '1970-01-01 00:00:00') AS last_update,
             CASE WHEN NOT has_doc THEN 'scrape_all'
                  WHEN doc_empty THEN 'skip_empty'
                  WHEN coalesce(last_update, TIMESTAMP '1970-01-01 00:00:00') + INTERVAL 1 DAY
                       >= TIMESTAMP '{AS_OF}' THEN 'skip_recent'
                  ELSE 'scrape_lookback' END AS action
      FROM s)
SELECT venue_id, action, last_update,
       CAST(CASE WHEN action = 'scrape_all' THEN NULL WHEN action = 'scrape_lookback' THEN 2 ELSE 0 END AS INTEGER)
       AS max_pages
FROM a
"""


def venue_info_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Venues needing an address record: with results, without record, active."""
    active = V.active_ids(table(spark, base, "venue_roster"))
    with_results = table(spark, base, "quiz_results").select("venue_id").distinct()
    return (with_results.join(table(spark, base, "venue_info").select("venue_id"), "venue_id", "left_anti")
            .join(active, "venue_id", "left_semi"))


VENUE_INFO_CANDIDATES_SQL = f"""
SELECT DISTINCT venue_id FROM quiz_results
WHERE venue_id NOT IN (SELECT venue_id FROM venue_info) AND venue_id IN ({SQL_ACTIVE})
"""


def run_metrics(spark: SparkSession, base: str, as_of: str = AS_OF, stale_days: int = R.STALE_DAYS) -> DataFrame:
    """Counts a refresh run reports, as one row of scalar subqueries (no driver loop)."""
    roster = table(spark, base, "venue_roster")
    docs = table(spark, base, "result_docs").select("file_name", "modified_at")
    results = table(spark, base, "quiz_results").select("venue_id")
    active = V.active_ids(roster)
    stored = R.stored_ids(docs)
    info = table(spark, base, "venue_info").select("venue_id")
    candidates = (results.distinct().join(info, "venue_id", "left_anti").join(active, "venue_id", "left_semi"))

    def n(df):
        return df.select(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        n(active).alias("n_active"), n(stored).alias("n_stored"),
        n(R.new_ids(active, docs)).alias("n_new"),
        n(R.stale_ids(active, docs, as_of, stale_days)).alias("n_stale"),
        n(candidates).alias("n_info_candidates"), n(results).alias("n_result_rows"))


RUN_METRICS_SQL = f"""
SELECT
  (SELECT count(*) FROM ({SQL_ACTIVE})) AS n_active,
  (SELECT count(*) FROM ({SQL_STORED})) AS n_stored,
  (SELECT count(*) FROM ({NEW_VENUE_IDS_SQL})) AS n_new,
  (SELECT count(*) FROM ({STALE_VENUE_IDS_SQL})) AS n_stale,
  (SELECT count(*) FROM ({VENUE_INFO_CANDIDATES_SQL})) AS n_info_candidates,
  (SELECT count(*) FROM quiz_results) AS n_result_rows
"""


def map_points(spark: SparkSession, base: str) -> DataFrame:
    return D.map_points(table(spark, base, "venue_roster"))


MAP_POINTS_SQL = f"""
SELECT venue_id, lon, lat, name,
       lon BETWEEN -127.44 AND -65.30 AND lat BETWEEN 24.05 AND 50.35 AS in_view
FROM ({SQL_DEDUPE}) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def directory_page(spark: SparkSession, base: str, q: str = "", page_no: int = 1) -> DataFrame:
    """Page ``page_no`` of the venue directory filtered by ``q``."""
    return D.directory_page(table(spark, base, "venue_roster"), q, page_no)


DIRECTORY_PAGE_SQL = f"""
WITH v AS ({SQL_DEDUPE}),
s AS (SELECT venue_id, name, address,
             CASE WHEN regexp_matches(address, ', ([A-Z]{{2}}) [0-9]+(-[0-9]{{4}})?$')
                  THEN regexp_extract(address, ', ([A-Z]{{2}}) [0-9]+(-[0-9]{{4}})?$', 1) END AS state
      FROM v)
SELECT row_number() OVER (ORDER BY state ASC NULLS LAST, name ASC NULLS LAST, venue_id ASC) AS row_no,
       venue_id, name, address, state
FROM s QUALIFY row_no BETWEEN 1 AND 10
"""


def nearest_open_venue(spark: SparkSession, base: str) -> DataFrame:
    """For every venue that dropped out of the latest listing, the nearest one still listed."""
    roster = table(spark, base, "venue_roster")
    venues = V.dedupe_keep_first(roster).select(F.col("venue_id").alias("id"), "name", "lat", "lon").checkpoint()
    active = V.active_ids(roster).withColumnRenamed("venue_id", "id")
    found = N.nearest(venues.join(active, "id", "left_anti"), venues.join(active, "id", "left_semi"))
    names = venues.select(F.col("id").alias("nearest_id"), F.col("name").alias("open_name"))
    return found.join(names, "nearest_id").select(
        F.col("id").alias("venue_id"), F.col("nearest_id").alias("open_venue_id"), "open_name", "distance_km")


SHARED_VENUES_SCHEMA = T.StructType([
    T.StructField("venue_id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()), T.StructField("listed_at", T.TimestampNTZType()),
    T.StructField("venue_address", T.StringType()), T.StructField("venue_link", T.StringType()), T.StructField("page_at", T.TimestampNTZType())])


def _newest(rows: DataFrame, order: list) -> DataFrame:
    """One row per venue, the first in ``order``."""
    return V.dedupe_keep_first(rows.where("venue_id is not null"), order=order)


def listing_facts(listing_rows: DataFrame) -> DataFrame:
    """What the listing says of each venue: the facts of its newest link."""
    newest = _newest(listing_rows, [F.desc("run_at"), F.desc("capture_id"), F.asc("position")])
    return newest.select("venue_id", "name", "address", "lat", "lon", F.col("run_at").alias("listed_at"))


def page_facts(address_blocks: DataFrame) -> DataFrame:
    """What each venue's newest page says of it, also if it has no address."""
    newest = _newest(address_blocks, [F.desc("captured_at"), F.desc("has_block"), F.asc_nulls_last("venue_address"), F.asc_nulls_last("venue_link")])
    return newest.select("venue_id", "venue_address", "venue_link", F.col("captured_at").alias("page_at"))


def shared_venue_table(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Update the table of current venue facts from the listing and from venue pages at the same time."""
    folder = folder or fresh_dir(spark, "shared_venues")
    listed = listing_facts(_listing_rows(spark, base)).checkpoint()
    on_page = page_facts(X.address_block(X.venue_page_digests(pages(spark, base, "venue_pages")))).checkpoint()
    rules = (SH.set_columns(listed, "venue_id", "listed_at"), SH.set_columns(on_page, "venue_id", "page_at"))
    with ThreadPoolExecutor(len(rules)) as both:
        for update in [both.submit(SH.update_shared, spark, folder, SHARED_VENUES_SCHEMA, rule) for rule in rules]:
            update.result()
    return SH.read_shared(spark, folder, SHARED_VENUES_SCHEMA)


# ---------------------------------------------------------------- listing runs

def _listing_rows(spark: SparkSession, base: str) -> DataFrame:
    return X.listing_venues(pages(spark, base, "listing_pages"))


def listing_venue_extract(spark: SparkSession, base: str) -> DataFrame:
    """Every venue link of the list column of each distinct listing capture."""
    return _listing_rows(spark, base)


def venue_history(spark: SparkSession, base: str) -> DataFrame:
    """How each venue was listed over all runs: names, moves, closures and returns."""
    return H.venue_history(_listing_rows(spark, base))


def _run_dates(spark: SparkSession, base: str, n: int) -> list:
    """The ``n`` latest listing run dates (a scan of one column, at most n values back)."""
    runs = table(spark, base, "listing_pages").select(F.to_date("run_at").alias("run")).distinct()
    return [r[0] for r in runs.orderBy(F.col("run").desc()).limit(n).collect()]


def _run_pages(spark: SparkSession, base: str, run) -> DataFrame:
    """Listing pages of one run date; the filter is applied before any page is parsed."""
    return pages(spark, base, "listing_pages", where=F.to_date("run_at") == F.lit(run))


def listing_run_diff(spark: SparkSession, base: str) -> DataFrame:
    """Venues new, gone or kept between the two latest listing runs."""
    last_two = _run_dates(spark, base, 2)
    if not last_two:
        return spark.createDataFrame([], "venue_id bigint, status string")

    def venues(run):
        return (X.listing_venues(_run_pages(spark, base, run))
                .where(F.col("venue_id").isNotNull()).select("venue_id").distinct())

    latest = venues(last_two[0]).withColumn("_l", F.lit(True))
    if len(last_two) < 2:
        return latest.select("venue_id", F.lit("new").alias("status"))
    both = latest.join(venues(last_two[1]).withColumn("_p", F.lit(True)), "venue_id", "full")
    status = F.when(F.col("_l") & F.col("_p"), "kept").when(F.col("_l"), "new").otherwise("gone")
    return both.select("venue_id", status.alias("status"))


def venue_listing_upsert(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Merge the latest listing run into the roster and store it as a new version.

    Known ids are only stamped as seen, unseen ids are appended with first-seen stamps,
    ids missing from the feed are kept. An empty feed stops the job before anything is
    written. Returns the new version read back.
    """
    last = _run_dates(spark, base, 1)
    if not last:
        raise V.EmptySnapshotError("no listing run captured; roster left unchanged")
    feed = V.listing_feed(X.listing_venues(_run_pages(spark, base, last[0]))).cache()
    if feed.isEmpty():
        feed.unpersist()
        raise V.EmptySnapshotError("the latest listing run lists no venue; roster left unchanged")
    existing = V.dedupe_keep_first(table(spark, base, "venue_roster"))
    merged = V.upsert_first_seen(existing, feed, as_of)
    path = S.write_version(merged, fresh_dir(spark, "venue_roster"))
    feed.unpersist()
    return spark.read.schema(S.ROSTER_SCHEMA).parquet(path)
