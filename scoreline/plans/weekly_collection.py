"""The weekly collection with all it remembers, so that each run knows what earlier runs did.

A state folder holds three things, each written by the runs themselves:

* ``results``: the result rows each run added. Rows once stored are never changed, so a run only
  adds a folder of its own and no stored row is written again.
* ``readings``: the venues each run read, and whether they turned out to be empty.
* ``documents``: the result document of every venue, rewritten whenever the venue is read.

A run only looks at what runs before it left, and replaces its own part if it is repeated; a run
that was cut off is simply run again. ``readings`` is written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoreline.functions import columns as C
from scoreline.operators import extract as X
from scoreline.operators import leaderboard as L
from scoreline.operators import merge as M
from scoreline.operators import refresh as R
from scoreline.plans.common import spread_pages, table
from scoreline.session import fresh_dir
from scoreline.sources import files as FS
from scoreline.sources import tables as S

READINGS_SCHEMA = "venue_id bigint, read_at timestamp_ntz, is_empty boolean"


def _before(spark: SparkSession, state: str, part: str, schema: str, run: str) -> DataFrame:
    """What earlier runs left in one part of the state; nothing before the first run."""
    return S.read_or_empty(spark, f"{state}/{part}", f"{schema}, run string").where(F.col("run") < run).drop("run")


def venues_to_read(listed: DataFrame, readings: DataFrame, as_of: str, stale_days: int = R.STALE_DAYS,
                   lookback_pages: int = R.LOOKBACK_PAGES) -> DataFrame:
    """``venue_id``, ``known`` and ``max_pages`` (null: all) of the listed venues that a run reads.

    A venue never read before is read in full. One that was empty is left alone for good; any
    other is read again, only its newest pages, when its last reading is older than ``stale_days``.
    """
    past = readings.groupBy("venue_id").agg(F.max("read_at").alias("last"), F.max("is_empty").alias("is_empty"))
    known = F.col("last").isNotNull()
    due = ~F.col("is_empty") & (F.col("last") < R.stale_cutoff(as_of, stale_days))
    return (listed.join(past, "venue_id", "left").where(~known | due)
            .select("venue_id", known.alias("known"), F.when(known, F.lit(lookback_pages)).alias("max_pages")))


def collect_week(spark: SparkSession, state: str, listed: DataFrame, result_pages: DataFrame, as_of: str) -> dict[str, int]:
    """One run at ``as_of`` over the venues it lists: read those that are due and store what is new.

    Returns how many venues were read and were empty, and how many rows were added, as counted
    while they were written; after a lost executor, repeated tasks may count twice.

    Quiz dates already stored for a venue keep their rows; other dates add all theirs, repeats
    included. Rows dated after the run are not seen yet. Rows without a date count as one date.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.QUIZ_RESULTS_SCHEMA)
    stored = _before(spark, state, "results", columns, as_of)
    reading = venues_to_read(listed, _before(spark, state, "readings", READINGS_SCHEMA, as_of), as_of).checkpoint()
    pages = (result_pages.select("venue_id", "page", "captured_at", "html").join(reading, "venue_id")
             .where(F.col("max_pages").isNull() | (F.col("page") <= F.col("max_pages"))).drop("known", "max_pages"))
    # The prefix rule reads the parsed pages twice, so they are parsed once and kept.
    digests = X.result_page_digests(spread_pages(spark, pages)).checkpoint()
    seen = (R.new_result_rows(digests).withColumn("updated_at", C.ntz(as_of))
            .where(F.col("quiz_date").isNull() | (F.col("quiz_date") <= F.to_date(C.ntz(as_of)))))
    dates = stored.select("venue_id", "quiz_date").distinct()
    same = (F.col("n.venue_id") == F.col("s.venue_id")) & F.col("n.quiz_date").eqNullSafe(F.col("s.quiz_date"))
    new = seen.alias("n").join(dates.alias("s"), same, "left_anti").select(*M.RESULT_COLUMNS)
    added, read = Observation(), Observation()
    S.replace_part(new.observe(added, F.count("*").alias("rows")), f"{state}/results", "run", as_of)

    new = S.read_part(spark, f"{state}/results", S.QUIZ_RESULTS_SCHEMA, "run", as_of)
    whole = stored.join(reading, "venue_id", "left_semi").unionByName(new)
    documents = (reading.select("venue_id").join(L.venue_documents(whole), "venue_id", "left")
                 .select("venue_id", F.coalesce("doc", F.lit("{}")).alias("doc")))
    FS.write_documents(documents, f"{state}/documents")

    found = new.select("venue_id").distinct().withColumn("found", F.lit(True))
    readings = reading.join(found, "venue_id", "left").select(
        "venue_id", C.ntz(as_of).alias("read_at"), (~F.col("known") & F.col("found").isNull()).alias("is_empty"))
    readings = readings.observe(read, F.count("*").alias("venues"), F.count_if("is_empty").alias("empty"))
    S.replace_part(readings, f"{state}/readings", "run", as_of)
    return {"rows_added": added.get["rows"], "venues_read": read.get["venues"], "venues_empty": read.get["empty"]}


def stored_results(spark: SparkSession, state: str) -> DataFrame:
    """All rows that the runs stored."""
    return S.read_or_empty(spark, f"{state}/results", S.QUIZ_RESULTS_SCHEMA).select(*M.RESULT_COLUMNS)


def weekly_runs_replay(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Run the collection once for every captured listing run, oldest first, and return the stored results.

    Without ``state`` it starts from nothing. There is one run a week, so the loop is over a few
    dates; the work of a run is spread over its venues.
    """
    state = state or fresh_dir(spark, "weekly-collection")
    listing = table(spark, base, "listing_pages")
    runs = listing.groupBy(F.to_date("run_at").alias("day")).agg(F.max("run_at").alias("at")).orderBy("day").collect()
    for run in runs:
        listed = X.listing_venues(spread_pages(spark, listing.where(F.to_date("run_at") == F.lit(run["day"]))))
        listed = listed.where("venue_id is not null").select("venue_id").distinct()
        collect_week(spark, state, listed, table(spark, base, "result_pages"), run["at"].isoformat(sep=" "))
    return stored_results(spark, state)
