"""The venue dashboard: cleaned address records joined to the roster, address parts,
HTML snippets, the directory view and the map markers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions import columns as C
from scoreline.operators.roster import dedupe_keep_first

VIEW_BOX = {"lon": (-127.44, -65.30), "lat": (24.05, 50.35)}  # default map viewport
DIRECTORY_PAGE_SIZE = 10
# Two capital letters of a final ", XX 99999[-9999]".
STATE_RE = r", ([A-Z]{2}) [0-9]+(-[0-9]{4})?\z"


def clean_venue_info(venue_info: DataFrame) -> DataFrame:
    """Five-digit ZIP on line 2, the missing-address sentinel as null."""
    return venue_info.select(
        "venue_id", "venue_address_line_1",
        C.zip5("venue_address_line_2").alias("venue_address_line_2"),
        F.when(F.col("venue_address") != C.NA_ADDRESS, F.col("venue_address")).alias("venue_address"),
        "venue_link", F.col("updated_at").alias("info_updated_at"))


def roster_with_info(roster: DataFrame, venue_info: DataFrame) -> DataFrame:
    """Every roster row left-joined to every cleaned record of its venue (fan-out kept).

    Both sides are dimension tables (one row per venue, give or take repeats); Spark
    broadcasts the record side when its measured size is under the broadcast threshold
    and sort-merges otherwise.
    """
    return roster.join(clean_venue_info(venue_info), "venue_id", "left")


def with_address_parts(joined: DataFrame) -> DataFrame:
    a = C.zip5("address")
    l2 = F.col("venue_address_line_2")
    full = F.coalesce(F.col("venue_address"), a)
    return joined.select(
        "*",
        full.alias("full_address"),
        F.coalesce(F.col("venue_address_line_1"), C.strip_address_suffix(a)).alias("address_line_1"),
        C.address_group(l2, 1).alias("city"),
        F.coalesce(C.address_group(l2, 2), C.address_group(a, 2)).alias("state"),
        F.coalesce(C.address_group(l2, 3), C.address_group(full, 3)).alias("zip"))


def with_html(df: DataFrame, venue_base_url: str) -> DataFrame:
    """Linked venue id, linked name and the popup label; nulls print as NA, no escaping."""
    vid = C.na_text("venue_id")
    html_venue_id = F.concat(F.lit(f"<a href='{venue_base_url}"), vid, F.lit("' target='_blank'>"),
                             vid, F.lit("</a>"))
    name = C.na_text("name")
    html_name = F.when(F.col("venue_link").isNotNull(),
                       F.concat(F.lit("<a href='"), F.col("venue_link"), F.lit("' target='_blank'>"),
                                name, F.lit("</a>"))).otherwise(name)
    df = df.withColumns({"html_venue_id": html_venue_id, "html_name": html_name})
    label = F.concat(
        F.lit("<strong>"), F.col("html_name"), F.lit("</strong><br/><br/>"),
        C.na_text("address_line_1"), F.lit("<br/>"), C.na_text("state"), F.lit(", "),
        C.na_text("zip"), F.lit("<br/><br/><i>Venue ID: "), F.col("html_venue_id"), F.lit("</i>"))
    return df.withColumn("label", label)


DASHBOARD_COLUMNS = ["venue_id", "html_venue_id", "name", "html_name", "has_results", "venue_link",
                     "full_address", "address_line_1", "city", "state", "zip", "lat", "lon", "label"]


def dashboard_table(roster: DataFrame, venue_info: DataFrame, venue_base_url: str) -> DataFrame:
    joined = with_address_parts(roster_with_info(roster, venue_info))
    joined = joined.withColumn("has_results", F.col("info_updated_at").isNotNull())
    return (with_html(joined, venue_base_url).select(*DASHBOARD_COLUMNS)
            .orderBy(F.col("state").asc_nulls_last(), F.col("name").asc_nulls_last()))


def listed_state(address: str = "address") -> Column:
    """The state at the end of a listing address, or null."""
    return F.when(F.col(address).rlike(STATE_RE), F.regexp_extract(address, STATE_RE, 1))


def directory_page(roster: DataFrame, q: str = "", page_no: int = 1,
                   page_size: int = DIRECTORY_PAGE_SIZE) -> DataFrame:
    """One page of the searchable directory.

    The sort is a top-k of ``page_no * page_size`` rows (TakeOrderedAndProject: a
    bounded heap per task, then a merge of at most k rows per task), never a global sort.
    """
    if page_no < 1:
        raise ValueError("page_no starts at 1")
    venues = dedupe_keep_first(roster).select(
        "venue_id", "name", "address",
        listed_state().alias("state"))
    if q:
        needle = F.lit(q.lower())
        hit = (F.coalesce(F.contains(F.lower("name"), needle), F.lit(False))
               | F.coalesce(F.contains(F.lower("address"), needle), F.lit(False)))
        venues = venues.where(hit)
    order = [F.col("state").asc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("venue_id").asc_nulls_last()]
    top = venues.orderBy(*order).limit(page_no * page_size)
    w = Window.orderBy(*order)
    return (top.withColumn("row_no", F.row_number().over(w).cast("bigint"))
            .where(F.col("row_no") > (page_no - 1) * page_size)
            .select("row_no", "venue_id", "name", "address", "state"))


def map_points(roster: DataFrame) -> DataFrame:
    (lon_lo, lon_hi), (lat_lo, lat_hi) = VIEW_BOX["lon"], VIEW_BOX["lat"]
    venues = dedupe_keep_first(roster).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    in_view = F.col("lon").between(lon_lo, lon_hi) & F.col("lat").between(lat_lo, lat_hi)
    return venues.select("venue_id", "lon", "lat", "name", in_view.alias("in_view"))
