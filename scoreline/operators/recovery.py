"""Rebuilding the consolidated results from several copies, any of which may be lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions import columns as C

KEYS = ["venue_id", "quiz_date"]
VALUES = ["placing", "team", "score", "updated_at"]


def recover(copies: dict[str, DataFrame | None]) -> DataFrame:
    """The distinct rows of the winning capture of every venue and quiz date, with the copy it came from.

    ``copies`` names them in order of trust; None stands for a lost one. The earliest capture
    wins, an unstamped one is the latest, and at the same time the more trusted copy goes first.
    The winner is a minimum per venue and date, combined before it is shuffled, and joined back.
    """
    kept = [(rank, name, rows) for rank, (name, rows) in enumerate(copies.items()) if rows is not None]
    if not kept:
        raise ValueError("every copy of the results is lost")
    rows = None
    for rank, name, copy in kept:
        copy = copy.select(*KEYS, *VALUES, F.lit(rank).alias("rank"), F.lit(name).alias("source"))
        rows = copy if rows is None else rows.unionByName(copy)
    capture = F.struct(F.col("updated_at").isNull().alias("unstamped"), "updated_at", "rank")
    first = rows.groupBy(*(F.col(k).alias(f"{k}_of") for k in KEYS)).agg(F.min(capture).alias("first"))
    mine = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in KEYS]
    return (rows.join(first, mine).where(capture.eqNullSafe(F.col("first")))
            .select("venue_id", C.week_key("quiz_date").alias("quiz_week"), "quiz_date", *VALUES, "source").distinct())
