"""What changed from week to week: periods of a venue's listing and holes in its stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTS = ("url", "name", "address", "lat", "lon")


def venue_history(listing_rows: DataFrame) -> DataFrame:
    """One row per venue and period: the longest series of successive runs that list it with the same facts.

    A venue's rows are first reduced to one per run, so its window is as long as there were runs.
    """
    rows = listing_rows.where("venue_id is not null").withColumn("run", F.to_date("run_at"))
    # There is one run a week, so all of them are a short list.
    runs = listing_rows.select(F.to_date("run_at").alias("run")).distinct()
    numbers = F.broadcast(runs.select("run", F.row_number().over(Window.orderBy("run")).alias("no"), F.count("*").over(Window.partitionBy()).alias("runs")))
    first = F.min_by(F.struct(*FACTS), F.struct("capture_id", "position"))
    seen = rows.groupBy("venue_id", "run").agg(first.alias("facts")).join(numbers, "run")
    venue = Window.partitionBy("venue_id").orderBy("no")
    begins = ~((F.lag("no").over(venue) == F.col("no") - 1) & F.lag("facts").over(venue).eqNullSafe(F.col("facts")))
    seen = seen.select("*", F.coalesce(begins, F.lit(True)).cast("int").alias("begins"), F.lead("no").over(venue).alias("next"))
    seen = seen.withColumn("period", F.sum("begins").over(venue))
    last = F.max_by(F.struct("no", "next", "runs"), "no").alias("last")
    ended = F.when(F.col("last.no") < F.col("last.runs"), F.when(F.col("last.next") == F.col("last.no") + 1, "changed").otherwise("gone"))
    return (seen.groupBy("venue_id", "period").agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"), F.count("*").alias("n_runs"),
                                                   F.min_by("facts", "no").alias("facts"), last)
            .select("venue_id", "first_run", "last_run", "n_runs", *(f"facts.{c}" for c in FACTS), ended.alias("ended_by")))


def missing_weeks(stored: DataFrame, others: DataFrame) -> DataFrame:
    """Per venue the holes between its stored weeks, and how many of their weeks ``others`` could fill.

    Both tables have ``venue_id`` and ``quiz_date``. Rows are reduced to one per venue and week first.
    """
    def weeks(rows: DataFrame) -> DataFrame:
        return rows.where("quiz_date is not null").select("venue_id", F.date_trunc("week", "quiz_date").cast("date").alias("week"))

    found = (weeks(stored).withColumn("here", F.lit(True)).union(weeks(others).withColumn("here", F.lit(False)))
             .groupBy("venue_id", "week").agg(F.max("here").alias("here")))
    venue = Window.partitionBy("venue_id").orderBy("week")
    held = F.when(F.col("here"), F.col("week"))
    before = F.last(held, ignorenulls=True).over(venue)
    after = F.first(held, ignorenulls=True).over(venue.rowsBetween(1, Window.unboundedFollowing))
    holes = found.select("venue_id", "here", before.alias("before"), after.alias("after")).where("before is not null and after is not null")
    return (holes.groupBy("venue_id", "before", "after").agg(F.count_if(~F.col("here")).alias("n_recoverable"))
            .where(F.date_diff("after", "before") > 7)
            .select("venue_id", F.date_add("before", 7).alias("first_week"), F.date_sub("after", 7).alias("last_week"),
                    (F.floor(F.date_diff("after", "before") / 7) - 1).alias("n_weeks"), "n_recoverable"))
