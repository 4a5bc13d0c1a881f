"""Incremental maintenance of the consolidated results table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["venue_id", "quiz_week", "quiz_date", "placing", "team", "score", "updated_at"]


def first_write_wins(results: DataFrame, keys=("venue_id", "quiz_date"),
                     ts: str = "updated_at") -> DataFrame:
    """Keep, per key, only the rows of the earliest capture; later captures are dropped.

    A null key value is a group of its own; rows with a null stamp survive only when the
    whole group is unstamped. The earliest stamp per key is a partial aggregate and the
    join back is null-safe on the keys, so a huge group (a hot venue's undated rows)
    never has to sit in one task: AQE splits the skewed side of the join.
    Idempotent, associative and independent of arrival order.
    """
    keys = list(keys)
    first = results.groupBy(*keys).agg(F.min(ts).alias("_first"))
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return (results.alias("r").join(first.alias("f"), cond, "inner")
            .where((F.col(f"r.{ts}") == F.col("f._first")) | F.col("f._first").isNull())
            .select("r.*"))


def refreshed_ids(new_rows: DataFrame) -> DataFrame:
    return new_rows.select("venue_id").distinct()


def replace_by_venue(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Venues with new rows: stored plus new rows merged first-write-wins; others unchanged."""
    touched = refreshed_ids(new_rows)
    new_rows = new_rows.select(*RESULT_COLUMNS)
    merged = first_write_wins(
        stored.join(touched, "venue_id", "left_semi").select(*RESULT_COLUMNS).unionByName(new_rows))
    untouched = stored.join(touched, "venue_id", "left_anti").select(*RESULT_COLUMNS)
    return merged.unionByName(untouched)


def append_refresh(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The original job's refresh: stored rows plus the merged rows of refreshed venues."""
    touched = refreshed_ids(new_rows)
    merged = first_write_wins(
        stored.join(touched, "venue_id", "left_semi").select(*RESULT_COLUMNS)
        .unionByName(new_rows.select(*RESULT_COLUMNS)))
    return stored.select(*RESULT_COLUMNS).unionByName(merged)
