"""Column -> Column building blocks shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH_NTZ = "1970-01-01 00:00:00"

# A plain decimal number as written on a page or in a document: optional sign,
# digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Digits only: venue ids in attributes and file names.
DIGITS_RE = r"^[0-9]+\z"
# A stored venue document name: digits, then ".json".
VENUE_FILE_RE = r"^[0-9]+\.json\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str) -> Column:
    """A TIMESTAMP_NTZ literal (the test tables store wall-clock UTC without zone)."""
    return F.lit(value).cast(T.TimestampNTZType())


def epoch_ntz() -> Column:
    return ntz(EPOCH_NTZ)


def week_key(date, mode: str = "calendar") -> Column:
    """Week key 'YYYY-Www' of a date; null for a null date.

    ``calendar`` (the stored key) pairs the calendar year with the ISO week number, so
    2021-01-01 gives 2021-W53 and 2024-12-30 gives 2024-W01. ``iso`` uses the ISO
    week-numbering year instead (2020-W53, 2025-W01).
    """
    d = col(date)
    if mode == "calendar":
        year = F.year(d)
    elif mode == "iso":
        year = F.extract(F.lit("YEAROFWEEK"), d)
    else:
        raise ValueError(f"unknown week key mode {mode!r}")
    return F.when(d.isNotNull(), F.format_string("%d-W%02d", year, F.weekofyear(d)))


def as_decimal_double(text) -> Column:
    """Text read as a double when it is a plain decimal number, else null."""
    t = col(text)
    return F.when(t.rlike(DECIMAL_RE), F.trim(t).try_cast(T.DoubleType()))


def lenient_int(text) -> Column:
    """Text read as a decimal number truncated toward zero ('91.5' -> 91); junk -> null."""
    return as_decimal_double(text).try_cast(T.IntegerType())


def strict_long(text) -> Column:
    """Text of digits only (an id) as BIGINT, else null."""
    t = col(text)
    return F.when(t.rlike(DIGITS_RE), t.try_cast(T.LongType()))


def parse_mdy(text) -> Column:
    """Month-day-year dates: 'March 4, 2026', 'Mar 4, 2026' (any case) or '3/4/2026'."""
    t = F.trim(col(text))
    full = F.initcap(F.lower(t))
    return F.coalesce(
        F.when(t.rlike(r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"),
               F.coalesce(F.try_to_date(full, "MMMM d, yyyy"),
                          F.try_to_date(full, "MMM d, yyyy"))),
        F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(t, "M/d/yyyy")),
    )


def parse_ymd(text) -> Column:
    t = col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_ymd_hms(text) -> Column:
    t = col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                  F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).cast(T.TimestampNTZType()))


def venue_id_from_file(file_name) -> Column:
    """Venue id of a stored document: digits + '.json' only, else null."""
    f = col(file_name)
    return F.when(f.rlike(VENUE_FILE_RE), F.regexp_extract(f, r"^([0-9]+)", 1).try_cast(T.LongType()))


def id_from_file_stem(file_name) -> Column:
    """File name without its last extension, as an id when only digits remain."""
    stem = F.regexp_replace(col(file_name), r"\.[^.]*\z", "")
    return strict_long(stem)


def is_empty_doc(doc) -> Column:
    return F.btrim(col(doc), F.lit(" \t\n\r\f\v")).isin("{}", "[]")


# ------------------------------------------------------------ addresses

# State and ZIP after a comma and a blank close an address; the text before them is one line.
_STATE_ZIP = r", ([A-Z]{2})\s([0-9]+)\z"
ADDRESS_RE = r"\A([^\n]*)" + _STATE_ZIP
ADDRESS_SUFFIX_RE = _STATE_ZIP
# Four-digit ZIP extension at the very end.
ZIP4_RE = r"-[0-9]{4}\z"
NA_ADDRESS = "NA\nNA"


def zip5(text) -> Column:
    """'Ridge, CO 80202-1234' -> 'Ridge, CO 80202'; other text unchanged."""
    return F.regexp_replace(col(text), ZIP4_RE, "")


def address_group(text, i: int) -> Column:
    """Group i of the address pattern, or the text itself when it does not match."""
    t = col(text)
    return F.when(t.rlike(ADDRESS_RE), F.regexp_extract(t, ADDRESS_RE, i)).otherwise(t)


def strip_address_suffix(text) -> Column:
    return F.regexp_replace(col(text), ADDRESS_SUFFIX_RE, "")


def na_text(c) -> Column:
    """Text for templates: null prints as NA."""
    return F.coalesce(col(c).cast(T.StringType()), F.lit("NA"))
