"""Settings and readers shared by the registered jobs.

Each job takes the folder holding the tables and returns a lazy DataFrame. Jobs that
write (exports, stores, logs) write into a fresh folder under the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.sources.tables import read_table

# The weekly run these jobs model: the Tuesday after the last listing run, 06:00 UTC.
AS_OF = "2027-01-05 06:00:00"
# Venue pages of the quiz organiser's site, as linked from the dashboard.
VENUE_BASE_URL = "https://quizhub.example.net/venues/"
EPOCH = "1970-01-01 00:00:00"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread rows round-robin over every core when a scan has fewer partitions.

    Tables stored as a few files scan as a few partitions, while the per-row work after
    the scan (nesting results into documents) is the costly step; a large table scanned
    from many files already has enough partitions and is not shuffled.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Deal captured pages evenly over several tasks per core before they are parsed.

    The partitions of a scan say little about its rows: a file written as one row group is read
    by a single task, however many partitions it is cut into. Parsing a page takes far longer
    than moving it.
    """
    setting, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    return pages.repartition(max(int(setting) if setting.isdigit() else 0, 4 * cores))


def pages(spark: SparkSession, base: str, name: str, columns=None, where=None) -> DataFrame:
    """Captured pages, filtered and pruned at the scan, spread before the per-page parse."""
    df = read_table(spark, base, name)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return spread_pages(spark, df)


# DuckDB spellings shared by the reference SQL.
SQL_WEEK = ("CASE WHEN quiz_date IS NULL THEN NULL "
            "ELSE strftime(quiz_date, '%Y') || '-W' || strftime(quiz_date, '%V') END")
SQL_ACTIVE = ("SELECT DISTINCT venue_id FROM venue_roster "
              "WHERE updated_at = (SELECT max(updated_at) FROM venue_roster)")
SQL_STORED = ("SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '^([0-9]+)\\.json$', 1) AS BIGINT) AS venue_id "
              "FROM result_docs WHERE regexp_matches(file_name, '^[0-9]+\\.json$')")
SQL_DEDUPE = """
    SELECT venue_id, url, lat, lon, name, address, created_at, updated_at FROM venue_roster
    QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY updated_at DESC NULLS LAST,
        created_at ASC NULLS FIRST, name ASC NULLS LAST, url ASC NULLS LAST,
        address ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) = 1"""


def sql_lenient_int(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
            f"THEN TRY_CAST(trunc(TRY_CAST(trim({expr}) AS DOUBLE)) AS INTEGER) END")
