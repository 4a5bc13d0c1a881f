"""Extraction jobs: captured pages in, typed rows out.

Each job calls one page digest (a pandas UDF, see :mod:`html_digest`) once per page and
derives everything else with Spark expressions. Pages are independent rows, so the work
spreads over all tasks however the pages are partitioned; no page is ever grouped with
another before it is parsed, and the HTML column is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.functions import columns as C
from scoreline.operators import html_digest as H


def _size(arr):
    return F.when(arr.isNotNull(), F.size(arr))


# ---------------------------------------------------------------- listing pages

def listing_venues(listing_pages: DataFrame) -> DataFrame:
    """Every venue link of the list column of each distinct capture.

    Columns: capture_id, run_at, position, venue_id, url, lat, lon, name, address.
    A capture delivered twice yields the same rows twice; those collapse on
    (capture_id, position), so only the small extracted rows are shuffled, never HTML.
    """
    links = (listing_pages
             .select("capture_id", "run_at", H.listing_digest("html").alias("d"))
             .select("capture_id", "run_at", F.explode("d.links").alias("l")))
    return (links
            .select(
                "capture_id", "run_at",
                F.col("l.position").alias("position"),
                C.strict_long("l.podio").alias("venue_id"),
                F.col("l.href").alias("url"),
                C.as_decimal_double("l.lat").alias("lat"),
                C.as_decimal_double("l.lon").alias("lon"),
                F.col("l.title").alias("name"),
                F.col("l.address").alias("address"))
            .dropDuplicates(["capture_id", "position"]))


# ---------------------------------------------------------------- result pages

def result_page_digests(result_pages: DataFrame) -> DataFrame:
    """One row per captured result page with its digest and extraction status.

    Columns: venue_id, page, captured_at, dates, tables, pagination, n_dates, n_tables,
    ok, error. A page fails when it has no result table or fewer dates than tables.
    """
    d = result_pages.select("venue_id", "page", "captured_at",
                            H.result_page_digest("html").alias("d"))
    n_dates = _size(F.col("d.dates"))
    n_tables = _size(F.col("d.tables"))
    error = (F.when(F.col("d.error").isNotNull(), F.col("d.error"))
             .when(n_tables == 0, F.lit("no_tables"))
             .when(n_dates < n_tables, F.lit("fewer_dates_than_tables")))
    return d.select(
        "venue_id", "page", "captured_at",
        F.col("d.dates").alias("dates"), F.col("d.tables").alias("tables"),
        F.col("d.pagination").alias("pagination"),
        n_dates.cast("int").alias("n_dates"), n_tables.cast("int").alias("n_tables"),
        error.isNull().alias("ok"), error.alias("error"))


def page_status(digests: DataFrame) -> DataFrame:
    """Per page: ok, error, n_dates, n_tables and whether extra dates were dropped."""
    return digests.select(
        "venue_id", "page", "ok", "error", "n_dates", "n_tables",
        ((F.col("n_dates") > F.col("n_tables")) & (F.col("n_tables") > 0)).alias("dates_truncated"))


def raw_result_rows(digests: DataFrame, keep=("captured_at",)) -> DataFrame:
    """Leaderboard cells of every result table of pages that do not fail.

    Table k of a page is paired with its k-th date. Columns: venue_id, page, table_no,
    row_no, quiz_date_text, place_text, team, score_text plus the ``keep`` columns.
    """
    keep = list(keep)
    tables = (digests.where("ok")
              .select("venue_id", "page", *keep, "dates", F.explode("tables").alias("t"))
              .select("venue_id", "page", *keep,
                      F.col("t.table_no").alias("table_no"),
                      F.get(F.col("dates"), F.col("t.table_no") - 1).alias("quiz_date_text"),
                      F.col("t.rows").alias("rows")))
    rows = tables.select("venue_id", "page", *keep, "table_no", "quiz_date_text",
                         F.posexplode("rows").alias("pos", "cells"))
    return rows.select(
        "venue_id", "page", "table_no", (F.col("pos") + 1).cast("int").alias("row_no"),
        "quiz_date_text",
        F.get("cells", 0).alias("place_text"),
        F.get("cells", 1).alias("team"),
        F.get("cells", 2).alias("score_text"),
        *keep)


def clean_result_rows(raw: DataFrame, keep=()) -> DataFrame:
    """Typed result rows from extracted cells: date, week key, integer placing and score."""
    quiz_date = C.parse_mdy("quiz_date_text")
    return (raw
            .withColumn("quiz_date", quiz_date)
            .select("venue_id", "page", "table_no", "row_no",
                    C.week_key("quiz_date").alias("quiz_week"),
                    "quiz_date",
                    C.lenient_int("place_text").alias("placing"),
                    F.when(F.col("team") != "", F.col("team")).alias("team"),
                    C.lenient_int("score_text").alias("score"),
                    *keep))


def last_page(digests: DataFrame) -> DataFrame:
    """Last page number from the pagination: second child from the end, as an integer."""
    p = F.col("pagination")
    n = _size(p)
    value = F.when(n >= 2, C.lenient_int(F.get(p, n - 2)))
    return digests.select("venue_id", "page", value.isNotNull().alias("ok"),
                          value.alias("last_page"))


def page_prefix(status: DataFrame) -> DataFrame:
    """Pages of each venue before its first failing page (all pages when none fails).

    The first failing page per venue is a partial aggregate (skew-proof); joining it
    back is a key lookup that AQE may broadcast or split for a hot venue.
    """
    first_fail = (status.where(~F.col("ok"))
                  .groupBy("venue_id").agg(F.min("page").alias("first_fail")))
    return (status.join(first_fail, "venue_id", "left")
            .where(F.col("first_fail").isNull() | (F.col("page") < F.col("first_fail")))
            .drop("first_fail"))


def unusable_pages(listing_pages: DataFrame, result_pages: DataFrame, venue_pages: DataFrame) -> DataFrame:
    """Captured pages of every kind that gave nothing, and why: ``kind``, ``url``, ``captured_at``, ``error``.

    ``no_links``: a listing without venues; ``no_address``: a venue page without address block;
    the rest as in :func:`result_page_digests`. A capture delivered twice is listed once.
    """
    def of(kind: str, pages: DataFrame, at: str, digest, reason) -> DataFrame:
        parsed = pages.select("url", F.col(at).alias("captured_at"), digest.alias("d"))
        error = F.coalesce(F.col("d.error"), reason)
        return parsed.select(F.lit(kind).alias("kind"), "url", "captured_at", error.alias("error"))

    no_table = F.when(F.size("d.tables") == 0, "no_tables").when(F.size("d.dates") < F.size("d.tables"), "fewer_dates_than_tables")
    found = (of("listing", listing_pages, "run_at", H.listing_digest("html"), F.when(F.size("d.links") == 0, "no_links"))
             .union(of("result", result_pages, "captured_at", H.result_page_digest("html"), no_table))
             .union(of("venue", venue_pages, "captured_at", H.venue_page_digest("html"), F.when(~F.col("d.has_block"), "no_address"))))
    return found.where("error is not null").distinct()


# ---------------------------------------------------------------- venue pages

def venue_page_digests(venue_pages: DataFrame) -> DataFrame:
    return venue_pages.select("venue_id", "captured_at", H.venue_page_digest("html").alias("d"))


def address_block(digests: DataFrame) -> DataFrame:
    """Address lines, combined address and website link of the address block."""
    lines = F.col("d.lines")
    line_1 = F.get(lines, 0)
    line_2 = F.replace(F.get(lines, 1), F.lit(" Map It"), F.lit(""))
    combined = (F.when(line_1.isNull() & line_2.isNull(), F.lit(None).cast(T.StringType()))
                .when(line_2.isNull(), line_1)
                .otherwise(F.concat_ws("\n", line_1, line_2)))
    return digests.select(
        "venue_id", "captured_at",
        F.coalesce(F.col("d.has_block"), F.lit(False)).alias("has_block"),
        line_1.alias("venue_address_line_1"),
        line_2.alias("venue_address_line_2"),
        combined.alias("venue_address"),
        F.get(F.col("d.hrefs"), 1).alias("venue_link"))


def venue_title(digests: DataFrame) -> DataFrame:
    return digests.select("venue_id", "captured_at", F.col("d.title").alias("title"))
