import datetime as dt

from pyspark.sql import functions as F

from scoreline.functions import columns as C


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_week_keys_calendar_and_iso(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),), (dt.date(2024, 1, 1),),
                                (None,)], "d date")
    rows = df.select(C.week_key("d").alias("c"), C.week_key("d", "iso").alias("i")).collect()
    assert [(r.c, r.i) for r in rows] == [("2021-W53", "2020-W53"), ("2024-W01", "2025-W01"),
                                          ("2024-W01", "2024-W01"), (None, None)]


def test_parse_mdy(spark):
    cases = {"March 4, 2026": dt.date(2026, 3, 4), "Mar 4, 2026": dt.date(2026, 3, 4),
             "mar 4, 2026": dt.date(2026, 3, 4), "3/4/2026": dt.date(2026, 3, 4),
             "December 16, 2026": dt.date(2026, 12, 16), "Sept 4, 2026": None, "": None,
             "2026-03-04": None, "Feb 30, 2026": None}
    for text, want in cases.items():
        assert one(spark, C.parse_mdy("s"), text) == want, text


def test_lenient_int(spark):
    cases = {"91": 91, "91.5": 91, " 7 ": 7, "-2.9": -2, "n/a": None, "": None, "NA": None, "1e2": 100}
    for text, want in cases.items():
        assert one(spark, C.lenient_int("s"), text) == want, text


def test_ids_from_file_names(spark):
    assert one(spark, C.venue_id_from_file("s"), "4400000123.json") == 4400000123
    assert one(spark, C.venue_id_from_file("s"), "123.json.bak") is None
    assert one(spark, C.id_from_file_stem("s"), "123.json.bak") is None
    assert one(spark, C.id_from_file_stem("s"), "notes-1.txt") is None
    assert one(spark, C.id_from_file_stem("s"), "9.json") == 9


def test_address_patterns(spark):
    assert one(spark, C.zip5("s"), "Ridge, CO 80202-1234") == "Ridge, CO 80202"
    assert one(spark, C.zip5("s"), "Ridge, CO 80202-12345") == "Ridge, CO 80202-12345"
    assert one(spark, C.address_group("s", 1), "1 Main St, Town, AZ 12345") == "1 Main St, Town"
    assert one(spark, C.address_group("s", 2), "1 Main St, Town, AZ 12345") == "AZ"
    # no match, lower-case state or a line break before the suffix: the text comes back
    assert one(spark, C.address_group("s", 2), "1 Main St, Town, az 12345") == "1 Main St, Town, az 12345"
    assert one(spark, C.address_group("s", 3), "1 Main St\nTown, AZ 12345") == "1 Main St\nTown, AZ 12345"
    assert one(spark, C.strip_address_suffix("s"), "1 Main St, Town, AZ 12345") == "1 Main St, Town"
    assert one(spark, C.na_text("s"), None) == "NA"


def test_decimal_double(spark):
    assert one(spark, C.as_decimal_double("s"), "46.479458") == 46.479458
    assert one(spark, C.as_decimal_double("s"), "n/a") is None
    assert one(spark, C.as_decimal_double("s"), "NaN") is None


def test_ntz_literal(spark):
    v = spark.range(1).select(C.ntz("2027-01-05 06:00:00").alias("t")).first()["t"]
    assert v == dt.datetime(2027, 1, 5, 6, 0)
    assert spark.range(1).select(C.epoch_ntz().alias("t")).schema["t"].dataType.typeName() == "timestamp_ntz"
    assert spark.range(1).select(F.lit(1)).count() == 1
